"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries, substring_dedup
from shelfcast.llm.arrays import PADDING, lengths_to_offsets
from shelfcast.llm.string_sort import multikey_quicksort
from shelfcast.llm.substring_dedup import SubstringDedupOptions, deduplicate_substrings
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def compute_reference_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def run_substring_dedup(spark, rows, options):
    results = deduplicate_substrings(documents(spark, rows), options).collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in results
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\xff", b"abcdefgh"]), max_size=5).map(
            b"".join
        ),
        max_size=40,
    )
)
def test_multikey_quicksort_is_a_stable_sort(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    data = np.frombuffer(b"".join([*strings, bytes(PADDING)]), np.uint8)
    order, is_group_start = multikey_quicksort(
        data, lengths_to_offsets(lengths)[:-1], lengths
    )
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    assert [strings[i] for i in order[is_group_start]] == sorted(set(strings))


def test_dedup_matches_reference_on_sample_corpus(spark, small_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in compute_reference_dedup(
            read_sample_rows(small_data, "documents", "doc_id", "text"), 100
        )
    ]
    assert any(row[3] for row in expected)
    assert sort_rows(queries.repeated_substrings(spark, small_data)) == sort_rows(
        expected
    )


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark):
    passage = "".join(random.Random(7).choices("abcdefgh", k=100))
    rows = [
        *make_edge_case_documents(),
        (20, passage[:50]),
        (21, passage[50:]),
        (22, f"<{passage}>"),
        (23, f"[{passage[:99]}]"),
        (24, f"({passage})"),
        (25, generate_text(9, 110_000)[400_000:]),
    ]
    assert run_substring_dedup(spark, rows, SubstringDedupOptions()) == sort_rows(
        compute_reference_dedup(rows, 100)
    )


def test_removes_duplicate_windows_in_different_contexts(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=300)))
        for doc_id in rng.sample(range(500), 100)
    ]
    assert run_substring_dedup(
        spark, rows, SubstringDedupOptions(length=20)
    ) == sort_rows(compute_reference_dedup(rows, 20))


@pytest.mark.parametrize("length", [3, 12])
def test_skewed_key_is_split_and_deduplicated_across_bucket_boundaries(
    spark, as_on_a_cluster, monkeypatch, length
):
    range_partition = substring_dedup._range_partition
    bucket_sizes = []

    def range_partition_spy(bundles, options):
        partitioned_df = range_partition(bundles, options)
        bucket_sizes.extend(
            row[1]
            for row in partitioned_df.selectExpr("spark_partition_id() AS n")
            .groupBy("n")
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(substring_dedup, "_range_partition", range_partition_spy)
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    options = SubstringDedupOptions(length, bucket_bundles=2 if length == 3 else 24)
    assert run_substring_dedup(spark, rows, options) == sort_rows(
        compute_reference_dedup(rows, length)
    )
    assert len(bucket_sizes) > 5 and max(bucket_sizes) <= 2 * options.bucket_bundles


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
