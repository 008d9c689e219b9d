"""Tests for quality metrics against a reference implementation, and verdicts against held-out labels."""

import re
from collections import Counter

import numpy as np

from shelfcast.llm import queries
from shelfcast.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_sample_rows,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_sample_corpus(spark, small_data):
    expected = [
        compute_reference_metrics(*row)
        for row in read_sample_rows(small_data, "documents", "doc_id", "text")
    ]
    assert sort_rows(
        queries.quality_verdicts(spark, small_data).select(METRIC_COLUMNS)
    ) == sort_rows(expected)


def test_handles_edge_cases_and_threshold_boundaries(spark):
    filler = " ".join(f"w{i}" for i in range(40))
    at_threshold = f"a b c d e {filler} a b c d e"
    above_threshold = f"a b c d e {filler[3:]} a b c d e"
    rows = [
        *make_edge_case_documents(),
        (20, at_threshold),
        (21, above_threshold),
        (22, "x\n \nx\n \nx \n<#>\n<#>"),
    ]
    docs_df = documents(spark, rows)
    log_ratios = fit_log_ratios(
        docs_df,
        spark.sql("SELECT * FROM VALUES (9), (9), (20), (NULL), (404) AS ids(doc_id)"),
    )
    verdicts = evaluate_quality(docs_df, log_ratios).collect()
    assert sort_rows(row[: len(METRIC_COLUMNS)] for row in verdicts) == sort_rows(
        compute_reference_metrics(*row) for row in rows
    )
    assert [
        row.base_failed
        for row in sorted(row for row in verdicts if row.doc_id in (20, 21))
    ] == [False, True]
    assert all(
        row.kept == (not row.base_failed and row.score >= QualityRules.min_score)
        for row in verdicts
    )

    filtered_df = drop_low_quality(docs_df, log_ratios)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        [row.doc_id] for row in verdicts if row.kept
    )


def test_score_generalizes_to_held_out_documents(spark, medium_data):
    docs_df = queries.read_table(spark, medium_data, "documents")
    log_ratios = fit_log_ratios(
        docs_df,
        queries.read_trusted_doc_ids(spark, medium_data).filter("doc_id % 2 = 0"),
    )
    held_out_df = queries.read_table(spark, medium_data, "labels").filter(
        "doc_id % 2 = 1"
    )
    verdicts = (
        evaluate_quality(docs_df, log_ratios)
        .filter("NOT base_failed")
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in verdicts if row.quality == 1]) >= 0.98
    assert np.mean([row.kept for row in verdicts if row.quality == 0]) <= 0.15


def test_log_ratios_are_partition_invariant_and_zero_without_trusted_docs(
    spark, small_data
):
    docs_df = queries.read_table(spark, small_data, "documents")
    trusted_df = queries.read_trusted_doc_ids(spark, small_data)
    assert np.array_equal(
        fit_log_ratios(docs_df, trusted_df),
        fit_log_ratios(docs_df.repartition(5), trusted_df),
    )
    assert not fit_log_ratios(docs_df, trusted_df.limit(0)).any()


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df)).collect() == []
