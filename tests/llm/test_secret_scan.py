"""Tests for secret scanning against full-text regex matching. All credentials in this file are fake."""

import hashlib
import random
import re
import zlib

from shelfcast.llm import queries
from shelfcast.llm.secret_scan import (
    BASE62,
    GENERIC_KINDS,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_sample_rows,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    *[
        "token",
        "SECRET",
        "secretoken",
        "Api_Key",
        "apikey",
        "passwd",
        "paſſword",
        "toKen",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "0123abcd",
        "ABCDEF01",
        "deadbeefcafe",
        "x",
        "ZZZZZZZ",
    ],
]


def find_reference_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def append_crc32(payload):
    return payload + "".join(
        BASE62[zlib.crc32(payload.encode()) // 62**power % 62]
        for power in reversed(range(6))
    )


def test_spans_match_reference_on_sample_corpus(spark, medium_data):
    expected = []
    for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        counts = [
            sum(kind == name for kind, _, _ in spans)
            for name in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert sort_rows(
        queries.secret_spans(spark, medium_data).drop("spans")
    ) == sort_rows(expected)


def test_prefilter_has_no_false_negatives_on_edge_cases_or_fuzzed_input(spark):
    rng = random.Random(8)
    rows = [
        *make_edge_case_documents(),
        *((100 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(1500)),
    ]
    results = find_secrets(documents(spark, rows), GENERIC_KINDS).collect()
    actual = [(row.doc_id, [tuple(span) for span in row.spans]) for row in results]
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


def test_checksummed_secrets_require_valid_checksum(spark):
    secrets = {
        "github": "ghp_" + append_crc32("madeUpForThisTest" + "x" * 13),
        "npm": "npm_" + append_crc32("madeUpForThisTest" + "y" * 13),
        "age": "AGE-SECRET-KEY-1"
        + "GFPYYSJZ" * 6
        + "GFPQ4EGAEX",  # Encodes the letter B repeated 32 times
        "card": "4111 1111 1111 1111",
    }
    texts = [
        f"é {secret[:-1]}{last_char}."
        for secret in secrets.values()
        for last_char in (secret[-1], "7")
    ]
    results = sorted(find_secrets(documents(spark, list(enumerate(texts)))).collect())
    expected = [
        spans
        for kind, secret in secrets.items()
        for spans in ([(kind, 2, 2 + len(secret))], [])
    ]
    assert [[tuple(span) for span in row.spans] for row in results] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs_df = documents(
        spark,
        [(1, f"é token = {'ab' * 10} and {'1' * 17}!"), (2, "harmless"), (3, None)],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, "é [SECRET] and [SECRET]!", 24, "mine"),
        (2, "harmless", 8, "mine"),
        (3, None, None, "mine"),
    ]
    assert (
        sort_rows(redacted_df.select("doc_id", "text", "n_chars", "redacted"))
        == expected
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
