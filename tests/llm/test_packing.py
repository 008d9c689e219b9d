"""Tests that sequence packing preserves each document's token IDs and groups related documents."""

import math
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.token_ids import TextEncoder, tokenizer_path
from tests.llm.corpus import documents, generate_text

WHITESPACE = [" ", "  ", "\n", "\t", " ", " ", "\x1c"]
FRAGMENTS = [*WHITESPACE, "'s", "'", "the", "É", "12", "<|endoftext|>", "<", "語", "×"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


def get_validated_sequence_lengths(segments):
    """Return the token count per sequence, asserting that its segments are contiguous."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return lengths


def compute_reference_bm25_scores(texts):
    """Return the pairwise BM25 score matrix, with texts as queries (rows) and documents (columns)."""
    term_counts = [Counter(re.findall(r"\w+", text)) for text in texts]
    terms = sorted(set().union(*term_counts))
    tf = np.array(
        [[counts.get(term, 0) for term in terms] for counts in term_counts], float
    )
    doc_freqs = (tf > 0).sum(axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(term_counts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (tf > 0) @ (
        idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    ).T


def make_trilingual_texts(count):
    """Generate texts in three synthetic languages, each with its own stop word and vocabulary plus a few shared words."""
    monolingual_texts = (
        re.sub(r"\w+", rf"\g<0>{n % 3}", "the " * 5 + generate_text(n, 15 + n % 40))
        for n in range(count)
    )
    return [
        f"{text} {generate_text(count + n, 3)}"
        for n, text in enumerate(monolingual_texts)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    ids, _ = TextEncoder(path).encode([b"Two  Words"])
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
