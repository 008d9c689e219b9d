"""Secret scanning: detect and redact credentials in text.

An Aho-Corasick automaton searches for the keywords of all secret kinds in a single pass. Each kind's regex runs only at
its keyword hits, anchored at the hit position. Secrets with an embedded checksum are reported only if it is valid.
Each task scans its own rows, so no shuffle is needed.
"""

import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame

from shelfcast.llm.frames import unique_column_name, utf8_bytes, with_rewritten_text
from shelfcast.llm.tasks import Columns, text_udf

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabet and the generator polynomial of Bech32 (BIP 173).
BECH32 = "QPZRY9X8GF2TVDW0S3JN54KHCE6MUA7L"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keywords are matched against normalized text: lowercased, with every hex digit replaced by 0. This lets secrets
# without a fixed prefix use their digit pattern as a keyword.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretKind:
    """A secret format. After normalization, every valid match of ``pattern`` must start with one of ``keywords``."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    is_valid: Callable[[re.Match[str]], bool]


def _has_long_value(match: re.Match[str]) -> bool:
    return len(match[2]) >= 12


def _is_complete_access_key(match: re.Match[str]) -> bool:
    return len(match[0]) >= 18


def _is_long_hex(match: re.Match[str]) -> bool:
    return len(match[0]) >= 16


def _has_valid_crc32(match: re.Match[str]) -> bool:
    expected_crc = sum(
        BASE62.index(digit) * 62**exponent
        for exponent, digit in enumerate(reversed(match["checksum"]))
    )
    return expected_crc == zlib.crc32(match["body"].encode())


def _has_valid_bech32_checksum(match: re.Match[str]) -> bool:
    prefix = match["prefix"].lower().encode()
    expanded_prefix = [
        *(byte >> 5 for byte in prefix),
        0,
        *(byte & 31 for byte in prefix),
    ]
    remainder = 1
    for value in [*expanded_prefix, *map(BECH32.index, match["body"])]:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


def _has_valid_luhn_checksum(match: re.Match[str]) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


_CHECKSUMMED_TOKEN_PATTERN = (
    r"(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
)

GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        _has_long_value,
    ),
    SecretKind(
        "access", ("AKIA",), re.compile("AKIA[A-Z0-9]+"), _is_complete_access_key
    ),
    SecretKind("hex", ("0" * 16,), re.compile("[0-9a-f]+"), _is_long_hex),
)
CHECKSUMMED_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(f"gh[pousr]_{_CHECKSUMMED_TOKEN_PATTERN}"),
        _has_valid_crc32,
    ),
    SecretKind(
        "npm",
        ("npm_",),
        re.compile(f"npm_{_CHECKSUMMED_TOKEN_PATTERN}"),
        _has_valid_crc32,
    ),
    SecretKind(
        "age",
        ("AGE-SECRET-KEY-1",),
        re.compile(f"(?P<prefix>AGE-SECRET-KEY-)1(?P<body>[{BECH32}]{{58}})"),
        _has_valid_bech32_checksum,
    ),
    SecretKind(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        re.compile(r"(?a)\b[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b"),
        _has_valid_luhn_checksum,
    ),
)
ALL_KINDS = GENERIC_KINDS + CHECKSUMMED_KINDS


def find_secrets(docs: DataFrame, kinds: Sequence[SecretKind] = ALL_KINDS) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are in code points, and ``end`` is exclusive. Within a kind, matches are leftmost and non-overlapping; a
    match that fails validation is dropped but still consumes its text. Spans of different kinds may overlap. Spans are
    sorted by ``start``, with ties broken by the order of ``kinds``. Null or empty text has no spans. Duplicate rows and
    null ids are processed normally, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        _build_scan_column(tuple(kinds), placeholder=None)["spans"].alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = ALL_KINDS,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each run of overlapping secrets with one placeholder. Null and secret-free texts are left unchanged."""
    temp_col = unique_column_name(docs, "redacted")
    scanned_docs = docs.withColumn(
        temp_col, _build_scan_column(tuple(kinds), placeholder)["redacted"]
    )
    return with_rewritten_text(scanned_docs, scanned_docs[temp_col]).drop(temp_col)


def _build_scan_column(
    kinds: tuple[SecretKind, ...], placeholder: str | None
) -> Column:
    def scan_batch(encoded_texts: list[bytes]) -> Columns:
        texts = [text.decode(errors="replace") for text in encoded_texts]
        spans_per_text = [_find_secret_spans(text, kinds) for text in texts]
        return {
            "spans": [
                [
                    (kinds[kind_index].name, start, end)
                    for start, kind_index, end in spans
                ]
                for spans in spans_per_text
            ],
            "redacted": [
                (
                    _redact(text, spans, placeholder)
                    if spans and placeholder is not None
                    else None
                )
                for text, spans in zip(texts, spans_per_text)
            ],
        }

    return text_udf(
        scan_batch,
        "spans array<struct<kind: string, start: long, end: long>>, redacted string",
    )(utf8_bytes())


def _normalize_text(text: str) -> str:
    """Normalize text for keyword matching, mapping each code point to one ASCII character to preserve offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


@cache
def _build_automaton(
    keywords_by_kind: tuple[tuple[str, ...], ...],
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind_index, keywords in enumerate(keywords_by_kind):
        for keyword in map(_normalize_text, keywords):
            automaton.add_word(
                keyword, [*automaton.get(keyword, []), (len(keyword), kind_index)]
            )
    automaton.make_automaton()
    return automaton


def _find_secret_spans(
    text: str, kinds: tuple[SecretKind, ...]
) -> list[tuple[int, int, int]]:
    """Return sorted ``(start, kind_index, end)`` tuples for the secrets in ``text``."""
    hits = _build_automaton(tuple(kind.keywords for kind in kinds)).iter(
        _normalize_text(text)
    )
    spans, last_match_ends = [], [0] * len(kinds)
    for start, kind_index in sorted(
        (last + 1 - length, kind_index)
        for last, entries in hits
        for length, kind_index in entries
    ):
        if start >= last_match_ends[kind_index] and (
            match := kinds[kind_index].pattern.match(text, start)
        ):
            last_match_ends[kind_index] = match.end()
            if kinds[kind_index].is_valid(match):
                spans.append((start, kind_index, match.end()))
    return spans


def _redact(text: str, spans: list[tuple[int, int, int]], placeholder: str) -> str:
    segments, position = [], 0
    for start, _, end in spans:
        if start >= position:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]])
