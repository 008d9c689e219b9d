"""Tests that the transducer's token counts match SentencePiece."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from shelfcast.errors import InputError
from shelfcast.llm import queries, token_counts
from shelfcast.llm.token_counts import TokenCounter, count_tokens
from shelfcast.llm.token_ids import tokenizer_path
from shelfcast.llm.transducer import Vocabulary
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    " ",
    " " * 15,
    "a",
    "ab",
    "-",
    "=",
    ".",
    "tion",
    "the",
    "▁",
    "\n",
    "\r",
    "0",
    "é",
    "ж",
    "語",
    "😀",
    "<s>",
]
FRAGMENT_RUN_STRATEGY = st.tuples(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3),
    st.sampled_from([1, 1, 1, 2, 3, 17, 300]),
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(Vocabulary(Path(model_file).read_bytes()))


def compute_expected_rows(tokenizer, rows):
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENT_RUN_STRATEGY, max_size=10), max_size=3))
def test_counts_match_reference_on_repetitive_and_unusual_texts(
    counter, library, runs_per_text
):
    texts = [
        "".join(fragment * repeats for fragment, repeats in runs)
        for runs in runs_per_text
    ]
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_reference_on_concatenated_vocabulary(counter, library):
    pieces = [library.id_to_piece(i * 7919 % len(library)) for i in range(len(library))]
    texts = ["".join(pieces[start : start + 40]) for start in range(0, len(pieces), 40)]
    assert counter.count(texts).tolist() == [len(ids) for ids in library.encode(texts)]


def test_state_is_preserved_across_blocks_and_table_resets(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "BLOCK_CHARACTERS", 701)
    monkeypatch.setattr(token_counts, "MAX_STATES", 10)
    texts = [generate_text(2, 1000), "", "x", " " * 1402, "a" * 3001]
    assert counter.count(texts).tolist() == [len(ids) for ids in library.encode(texts)]


def test_counts_match_reference_on_sample_corpus(spark, medium_data, library):
    expected = compute_expected_rows(
        library, read_sample_rows(medium_data, "documents", "doc_id", "text")
    )
    assert sort_rows(queries.token_counts(spark, medium_data)) == sort_rows(
        (*row, row[2] > 4096) for row in expected
    )


def test_handles_edge_cases_and_empty_input(spark, model_file, library):
    rows = make_edge_case_documents()
    assert sort_rows(count_tokens(documents(spark, rows), model_file)) == sort_rows(
        compute_expected_rows(library, rows)
    )
    assert count_tokens(documents(spark, []), model_file).collect() == []


def test_rejects_non_bpe_model(model_file):
    model = proto.ModelProto.FromString(Path(model_file).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(InputError, match="only BPE"):
        Vocabulary(model.SerializeToString())
