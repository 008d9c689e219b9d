"""Test the FM-index against naive search, and decontamination against a word n-gram reference implementation."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.decontamination import OverlapRules, decontaminate, find_overlap
from shelfcast.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

BENCHMARK_ITEMS = [
    (2, generate_text(100, 30)),
    (10, generate_text(100, 30)),
    (10, generate_text(100, 30)),
    (3, "Short, ITEM!"),
    (None, "nameless item"),
    (4, None),
    (5, " ... "),
    (6, generate_text(101, 14)),
]


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def overlaps(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(positions), sorted(
            map(str, matched_ids - {None})
        ), bool(positions) and 20 * len(positions) >= len(words)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_fm_index_finds_all_occurrences(text, phrase):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FmIndex(np.array(text, np.int32))
    [first_row], [count] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, medium_data):
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    items = read_sample_rows(medium_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, num_words, num_matched, item_ids, contaminated in overlaps(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.benchmark_overlap(spark, medium_data)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "rules", [OverlapRules(), OverlapRules(shard_bytes=500, benchmark_block_bytes=400)]
)
def test_handles_edge_cases_across_shard_and_block_sizes(spark, rules):
    rows = [
        *make_edge_case_documents(),
        (
            20,
            f"{generate_text(1, 20)} {generate_text(100, 30).replace(' ', ' - ')} short item short item",
        ),
        (21, "this one ends with short"),
        (22, "item begins this one, a NAMELESS item"),
        (23, "short item" + " x" * 38),
        (24, "short item" + " x" * 39),
    ]
    overlap_df = find_overlap(
        documents(spark, rows),
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string"),
        rules,
    )
    assert sort_rows(overlap_df.drop("spans")) == sort_rows(
        overlaps(rows, BENCHMARK_ITEMS)
    )


def test_drops_contaminated_documents_and_removes_minor_overlap(spark):
    clean = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (1, generate_text(100, 30)),
            (2, f"é {clean} Short item. {clean}"),
            (3, clean),
            (4, None),
        ],
    )
    result_df = decontaminate(
        docs_df, spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )
    assert result_df.columns == docs_df.columns
    redacted = f"é {clean} . {clean}"
    expected = [
        (2, redacted, len(redacted), "mine"),
        (3, clean, len(clean), "mine"),
        (4, None, None, "mine"),
    ]
    assert sort_rows(result_df.select("doc_id", "text", "n_chars", "found")) == expected


def test_handles_empty_inputs(spark):
    empty_items_df = spark.createDataFrame([], "item_id long, text string")
    assert sort_rows(find_overlap(documents(spark, [(1, "a b")]), empty_items_df)) == [
        (1, 2, 0, [], [], False)
    ]
    assert find_overlap(documents(spark, []), empty_items_df).collect() == []
