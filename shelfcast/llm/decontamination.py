"""Benchmark decontamination: find and remove corpus passages that also occur in benchmark items.

Each task builds a word-level FM-index over a shard of its documents, searches it for every n-gram of every benchmark
item, locates the matches and merges them into spans. The documents are never shuffled. The items are broadcast in
blocks of bounded size, and each block requires one pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import merge_spans, element_row_indices, concat_ranges
from shelfcast.llm.fm_index import FmIndex
from shelfcast.llm.frames import unique_column_name, utf8_bytes, with_rewritten_text
from shelfcast.llm.tasks import ROW_BYTES, Columns, text_udf
from shelfcast.llm.words import ALPHANUMERIC, TokenizedTexts
from shelfcast.sources.scratch import materialize

OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, start: long, end: long>>, cleaned binary"
)
END_OF_DOCUMENT, FIRST_WORD_SYMBOL = 1, 2


@dataclass(frozen=True)
class OverlapRules:
    """Overlap thresholds and size limits for document shards and benchmark blocks."""

    window_words: int = 13
    contaminated_percent: int = 5
    shard_bytes: int = 2**21
    benchmark_block_bytes: int = 2**23


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as slices of ``words``."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return one row per input row describing its overlap with the benchmark (columns ``item_id`` and ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. The result contains ``doc_id``; ``n_words``;
    ``n_hit``, the number of words covered by any n-gram match; ``item_ids``, the matching items' ids as sorted
    strings; ``spans``, the merged matches as word and byte offsets; and ``contaminated``, true if there are matches
    and they cover at least ``contaminated_percent`` of the words.

    Null text is treated as empty in both inputs. Items with a null ``item_id`` match but are not listed, and duplicate
    ids are listed once. Matches never cross document boundaries. Duplicate rows and rows with a null id are processed
    normally; other columns are ignored.
    """
    overlap_df = _with_overlap(docs.select("doc_id", "text"), "found", benchmark, rules)
    report_cols = (
        f"found.{name}" for name in ("n_words", "n_hit", "item_ids", "spans")
    )
    return overlap_df.select(
        "doc_id",
        *report_cols,
        _is_contaminated(F.col("found"), rules).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest. Documents without a match are unchanged."""
    overlap_col = unique_column_name(docs, "found")
    filtered_df = _with_overlap(docs, overlap_col, benchmark, rules).filter(
        ~_is_contaminated(F.col(overlap_col), rules)
    )
    return with_rewritten_text(filtered_df, F.col(overlap_col)["cleaned"]).drop(
        overlap_col
    )


def _is_contaminated(overlap: Column, rules: OverlapRules) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= rules.contaminated_percent * overlap["n_words"]
    )


def _with_overlap(
    docs: DataFrame, overlap_col: str, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Accumulate matches in ``overlap_col``, materializing between passes so a task holds one block at a time."""
    docs = docs.withColumn(overlap_col, F.lit(None).cast(f"struct<{OVERLAP_SCHEMA}>"))
    for block_idx, ngrams in enumerate(_iter_ngram_blocks(benchmark, rules)):
        docs = materialize(docs) if block_idx else docs
        docs = docs.withColumn(
            overlap_col,
            _search_ngram_block(docs.sparkSession, ngrams, F.col(overlap_col), rules),
        )
    return docs


def _iter_ngram_blocks(
    benchmark: DataFrame, rules: OverlapRules
) -> Iterator[_BenchmarkNgrams]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items_df.selectExpr(f"sum(length(text) + {ROW_BYTES})").first()[0] or 1
    )
    num_blocks = ceil(total_bytes / rules.benchmark_block_bytes)
    for block_idx in range(num_blocks):
        block = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_idx}"
        ).collect()
        words = TokenizedTexts(
            [item.text for item in block], ALPHANUMERIC, lower_ascii=True
        )
        lengths = np.minimum(words.counts, rules.window_words)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        yield _BenchmarkNgrams(
            words=words.spellings().dictionary_encode(),
            starts=concat_ranges(words.bounds[:-1], ngram_counts),
            lengths=np.repeat(lengths, ngram_counts),
            items=element_row_indices(ngram_counts),
            item_ids=[item.item_id for item in block],
        )


def _search_ngram_block(
    spark: SparkSession,
    ngrams: _BenchmarkNgrams,
    prev_overlap: Column,
    rules: OverlapRules,
) -> Column:
    broadcast_ngrams = spark.sparkContext.broadcast(ngrams)

    def search_shard(
        texts: list[bytes],
        spans: list[list[dict] | None],
        item_ids: list[list[str] | None],
    ) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC, lower_ascii=True)
        hits = [
            [(span["first_word"], span["end_word"]) for span in doc_spans or ()]
            for doc_spans in spans
        ]
        matched_ids = [set(ids or ()) for ids in item_ids]
        for doc_idx, first_words, length, ngram_item_ids in _iter_ngram_matches(
            words, broadcast_ngrams.value
        ):
            hits[doc_idx] += [(start, start + length) for start in first_words]
            matched_ids[doc_idx] |= ngram_item_ids
        merged = [
            _merge_hit_spans(words, doc_idx, doc_hits) if doc_hits else []
            for doc_idx, doc_hits in enumerate(hits)
        ]
        return {
            "n_words": words.counts,
            "n_hit": [
                sum(span["end_word"] - span["first_word"] for span in doc_spans)
                for doc_spans in merged
            ],
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
            "spans": merged,
            "cleaned": [
                _remove_spans(text, doc_spans) if doc_spans else None
                for text, doc_spans in zip(texts, merged)
            ],
        }

    return text_udf(search_shard, OVERLAP_SCHEMA, rules.shard_bytes)(
        utf8_bytes(), prev_overlap["spans"], prev_overlap["item_ids"]
    )


def _iter_ngram_matches(
    words: TokenizedTexts, ngrams: _BenchmarkNgrams
) -> Iterator[tuple[int, list[int], int, set[str | None]]]:
    """Yield (document index, word offsets, n-gram length, item ids) for each n-gram and document containing it."""
    vocabulary = words.spellings().dictionary_encode()
    index = FmIndex(
        np.insert(
            vocabulary.indices.to_numpy() + FIRST_WORD_SYMBOL,
            words.bounds[1:],
            END_OF_DOCUMENT,
        )
    )
    symbols = pc.add(
        pc.index_in(ngrams.words.dictionary, vocabulary.dictionary), FIRST_WORD_SYMBOL
    ).fill_null(0)
    rows, counts = index.search(
        symbols.to_numpy()[ngrams.words.indices.to_numpy()],
        ngrams.starts,
        ngrams.lengths,
    )

    # Identical n-grams match the same index rows. Deduplicate them across items so those rows are located only once.
    item_ids_by_match: dict[tuple[int, int, int], set[str | None]] = {}
    for ngram_idx in np.flatnonzero(counts):
        match = (rows[ngram_idx], counts[ngram_idx], ngrams.lengths[ngram_idx])
        item_ids_by_match.setdefault(match, set()).add(
            ngrams.item_ids[ngrams.items[ngram_idx]]
        )
    rows, counts, lengths = np.array(list(item_ids_by_match), np.int64).reshape(-1, 3).T
    positions = index.locate(concat_ranges(rows, counts))

    doc_starts = words.bounds + np.arange(len(words.bounds))
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    occurrences = pa.table(
        {
            "match": element_row_indices(counts),
            "text": doc_indices,
            "word": positions - doc_starts[doc_indices],
        }
    )
    item_id_sets = list(item_ids_by_match.values())
    for row in (
        occurrences.group_by(["match", "text"], use_threads=False)
        .aggregate([("word", "list")])
        .to_pylist()
    ):
        yield row["text"], row["word_list"], int(lengths[row["match"]]), item_id_sets[
            row["match"]
        ]


def _merge_hit_spans(
    words: TokenizedTexts, doc_idx: int, hits: list[tuple[int, int]]
) -> list[dict[str, int]]:
    first_words, end_words = merge_spans(*np.array(hits).T)
    starts = (
        words.starts[words.bounds[doc_idx] + first_words] - words.text_bounds[doc_idx]
    )
    ends = (
        words.ends[words.bounds[doc_idx] + end_words - 1] - words.text_bounds[doc_idx]
    )
    spans = np.column_stack([first_words, end_words, starts, ends]).tolist()
    return [
        dict(zip(("first_word", "end_word", "start", "end"), span)) for span in spans
    ]


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    offsets = [0, *(span[key] for span in spans for key in ("start", "end")), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
