"""Suffix-array deduplication: remove every long substring that occurs earlier anywhere in the corpus.

Suffixes with a common prefix are adjacent in a suffix array (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022). This implementation never builds the full array on one machine:

1. Suffixes with a unique minimizer cannot be duplicates, so a pass over the minimizer hashes filters them out.
2. The remaining candidates are range-partitioned by minimizer, in bundles; ``suffix_bundles`` defines both terms.
3. Each bucket is sorted by multikey quicksort, and only the earliest of each run of equal windows is a first occurrence.
4. Bucket boundaries are compared, because the suffixes of a hot key can span several buckets.
5. Every candidate that is not a first occurrence is a duplicate.

A set of suffixes within a document is stored as its *run boundaries*: the sorted offsets where its runs start and end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import OptionError
from shelfcast.llm.arrays import (
    bounded_slices,
    duplicate_mask,
    merge_spans,
    mix64,
    run_start_mask,
)
from shelfcast.llm.frames import broadcast_if_small, utf8_bytes
from shelfcast.llm.suffix_bundles import (
    Bundles,
    iter_first_occurrences,
    minimizer_length,
)
from shelfcast.llm.tasks import BLOCK_BYTES, Columns, blocks, map_batches, text_udf
from shelfcast.sources.scratch import materialize

# The document key, which defines corpus order: the id, then the text hash as a tiebreaker for duplicate or null ids.
DOCUMENT = ["rank", "tie"]
LAST_RANK = 2**63 - 1


@dataclass(frozen=True)
class SubstringDedupOptions:
    """The minimum duplicate length in bytes, and the number of bundles sorted per task (about 200 bytes each)."""

    length: int = 100
    bucket_bundles: int = 2**17

    def __post_init__(self) -> None:
        if min(self.length, self.bucket_bundles) < 1:
            raise OptionError("length and bucket_bundles must be positive")


def deduplicate_substrings(
    docs: DataFrame, options: SubstringDedupOptions = SubstringDedupOptions()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also occurs earlier: in a document with a
    smaller id, or earlier in the same document, overlaps included. Substrings are matched against the original input
    and never cross documents. A span may split a multi-byte character, so decode ``kept`` leniently. Nothing is removed
    from null, empty or short texts. Null ids sort last, and different texts with equal ids are ordered by hash.
    Duplicate rows count as one document, and each receives its result. Other columns are ignored.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_RANK))
    texts = docs.select(
        "doc_id",
        rank.alias("rank"),
        F.xxhash64(utf8_bytes()).alias("tie"),
        utf8_bytes().alias("text"),
    )
    joined = texts.join(
        broadcast_if_small(_find_repeated_suffixes(texts.drop("doc_id"), options)),
        DOCUMENT,
        "left",
    )
    dedup_udf = text_udf(
        partial(_remove_repeated_spans, length=options.length),
        "spans array<struct<start: long, end: long>>, kept binary",
    )
    result = joined.select(
        "doc_id",
        "text",
        dedup_udf(F.expr("if(repeats IS NULL, X'', text)"), "repeats").alias("cut"),
    )
    return result.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "cut.spans",
        "ifnull(cut.kept, text) AS kept",
    )


def _find_repeated_suffixes(
    texts: DataFrame, options: SubstringDedupOptions
) -> DataFrame:
    """Materialize the run boundaries of repeated suffixes (``repeats``) for each document that has any."""
    candidates = materialize(
        _collect_run_boundaries(
            _find_bundles_with_shared_minimizers(texts, options.length), "suspects"
        )
    )
    bundles = materialize(
        _build_candidate_bundles(
            texts.join(broadcast_if_small(candidates), DOCUMENT), options.length
        )
    )
    joined = candidates.join(
        _collect_run_boundaries(
            _find_first_occurrence_runs(bundles, options), "originals"
        ),
        DOCUMENT,
        "left",
    )
    repeats = _symmetric_difference(
        F.col("suspects"), F.coalesce("originals", F.array())
    )
    return materialize(
        joined.select(*DOCUMENT, repeats.alias("repeats")).filter("size(repeats) > 0")
    )


def _iter_bundle_blocks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[Bundles, dict[str, np.ndarray]]]:
    """Yield bundles of candidate windows (``suspects``) and their positions, deduplicating documents per block."""
    for rows in (
        batch[block]
        for batch in batches
        for block in blocks(batch["text"], 16 * BLOCK_BYTES)
    ):
        rows = rows.sort_by([(name, "ascending") for name in DOCUMENT])
        rows = rows.filter(
            run_start_mask(rows["rank"].to_numpy())
            | run_start_mask(rows["tie"].to_numpy())
        )
        chunks = [
            (
                row,
                start,
                memoryview(text)[
                    start : min(start + BLOCK_BYTES, run_end) + length - 1
                ],
            )
            for row, (text, boundaries) in enumerate(
                zip(rows["text"].to_pylist(), rows["suspects"].to_pylist())
            )
            for run_start, run_end in zip(boundaries[::2], boundaries[1::2])
            for start in range(run_start, run_end, BLOCK_BYTES)
        ]
        for chunk_slice in bounded_slices(
            np.array([len(text) for _, _, text in chunks], np.int64), BLOCK_BYTES
        ):
            row_indices, starts, texts = zip(*chunks[chunk_slice])
            bundles = Bundles.of(texts, length)
            doc_keys = {
                name: rows[name].to_numpy()[np.array(row_indices)[bundles.texts]]
                for name in DOCUMENT
            }
            yield bundles, {
                **doc_keys,
                "start": np.array(starts)[bundles.texts] + bundles.starts(),
            }


def _find_bundles_with_shared_minimizers(texts: DataFrame, length: int) -> DataFrame:
    """Return the positions of bundles whose minimizer hash occurs more than once in the corpus.

    Within a block, only one bundle per minimizer is shuffled by its hash. The rest are already known to share it and
    get synthetic, evenly spread keys, so even a passage that appears in every document does not create a hot key.
    """

    def hash_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bundles, positions in _iter_bundle_blocks(batches, length):
            hashes = bundles.lead_hashes()
            first_indices = np.unique(hashes, return_index=True)[1]
            keys = mix64(
                mix64((positions["rank"] ^ positions["tie"]).view(np.uint64))
                + np.arange(len(hashes), dtype=np.uint64)
            )
            keys[first_indices] = hashes[first_indices]
            yield {
                **positions,
                "windows": bundles.windows,
                "key": keys.view(np.int64),
                "common": duplicate_mask(hashes),
            }

    # A bundle's shuffle key depends on its block, so a retried task must see its rows in the same order.
    ordered = texts.sortWithinPartitions(*DOCUMENT)
    candidates = ordered.withColumn(
        "suspects", F.expr(f"array(0, length(text) - {length - 1})")
    )
    hashed = map_batches(
        candidates,
        hash_minimizers,
        "rank long, tie long, start int, windows int, key long, common boolean",
    )
    key_window = Window.partitionBy("key").orderBy("key")
    has_duplicate = (
        F.lag("key").over(key_window).isNotNull()
        | F.lead("key").over(key_window).isNotNull()
    )
    return hashed.withColumn("has_twin", has_duplicate).filter("common OR has_twin")


def _build_candidate_bundles(texts: DataFrame, length: int) -> DataFrame:
    """Build the bundles to sort, dropping later duplicates within a block as they cannot be first occurrences."""

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bundles, positions in _iter_bundle_blocks(batches, length):
            rows = pa.record_batch(
                {
                    **positions,
                    "lead_at": bundles.leads - bundles.firsts,
                    "bytes": bundles.covered(),
                }
            )
            deduplicated = rows.take(
                np.unique(rows["bytes"].dictionary_encode().indices, return_index=True)[
                    1
                ]
            )
            yield dict(zip(deduplicated.column_names, deduplicated.columns))

    return map_batches(
        texts,
        build_bundles,
        "rank long, tie long, start int, lead_at int, bytes binary",
    )


def _range_partition(bundles: DataFrame, options: SubstringDedupOptions) -> DataFrame:
    """Range-partition the bundles into buckets using sampled boundaries.

    Bundles with the same minimizer normally share a bucket. A minimizer that would fill over an eighth of a bucket is a
    hot key: its bundles are exploded into single windows, which are also partitioned by their bytes and corpus
    position, so a boundary can fall anywhere among them.
    """
    length = options.length
    minimizer = F.expr(
        f"substring(bytes, lead_at + 1, {minimizer_length(options.length)})"
    )
    key_hash = F.xxhash64(minimizer)
    key_counts = bundles.groupBy(key_hash.alias("crowded")).agg(
        F.expr("count(*) AS bundles"), F.expr(f"sum(length(bytes) - {length}) AS added")
    )
    hot_keys = materialize(key_counts.filter(f"bundles * 8 > {options.bucket_bundles}"))
    shifts = f"explode_outer(if(crowded IS NULL, NULL, sequence(0, length(bytes) - {length}))) AS shift"
    exploded = bundles.join(
        broadcast_if_small(hot_keys), key_hash == F.col("crowded"), "left"
    ).selectExpr("*", shifts)
    suffixes = exploded.selectExpr(
        *DOCUMENT,
        "start + zeroifnull(shift) AS start",
        "lead_at - zeroifnull(shift) AS lead_at",
        f"if(shift IS NULL, bytes, substring(bytes, shift + 1, {length})) AS bytes",
        "shift IS NOT NULL AS is_single",
    )
    row_count = (
        bundles.count() + hot_keys.selectExpr("zeroifnull(sum(added))").first()[0]
    )
    secondary_keys = (
        F.when(F.col("is_single"), F.col(name))
        for name in ("bytes", *DOCUMENT, "start")
    )
    return suffixes.repartitionByRange(
        max(1, ceil(row_count / options.bucket_bundles)), minimizer, *secondary_keys
    )


def _find_first_occurrence_runs(
    bundles: DataFrame, options: SubstringDedupOptions
) -> DataFrame:
    """Return the runs of windows in ``bundles`` that are first occurrences in the corpus."""
    position_cols = [*DOCUMENT, "start"]

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if not (batches := list(batches)):
            return
        bucket = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in position_cols]
        )
        batches.clear()
        ranks, tiebreakers, starts = (bucket[name].to_numpy() for name in position_cols)
        single_windows = pc.if_else(
            bucket["is_single"], bucket["bytes"], None
        ).combine_chunks()
        for rows, offsets, window_counts, at_boundary in iter_first_occurrences(
            bucket, options.length
        ):
            yield {
                "rank": ranks[rows],
                "tie": tiebreakers[rows],
                "start": starts[rows] + offsets,
                "windows": window_counts,
                "boundary": single_windows.take(pa.array(rows, mask=~at_boundary)),
            }

    schema_ddl = "rank long, tie long, start int, windows int, boundary binary"
    runs = materialize(
        map_batches(_range_partition(bundles, options), sort_bucket, schema_ddl)
    )
    earliest = F.min(F.struct(*position_cols, "windows")).alias("earliest")
    boundary_runs = (
        runs.filter("boundary IS NOT NULL")
        .groupBy("boundary")
        .agg(earliest)
        .select("earliest.*")
    )
    return runs.filter("boundary IS NULL").drop("boundary").unionByName(boundary_runs)


def _collect_run_boundaries(runs: DataFrame, name: str) -> DataFrame:
    """Collect the boundaries of non-overlapping runs per document, merging adjacent runs."""
    ends = F.collect_set(F.col("start") + F.col("windows"))
    # Repartition first: a task has few runs per document, so map-side partial sets would be larger than the rows.
    by_document = (
        runs.select(*DOCUMENT, "start", "windows")
        .repartition(*DOCUMENT)
        .groupBy(*DOCUMENT)
    )
    aggregated = by_document.agg(
        F.collect_set("start").alias("starts"), ends.alias("ends")
    )
    return aggregated.select(
        *DOCUMENT, _symmetric_difference(F.col("starts"), F.col("ends")).alias(name)
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted symmetric difference. On the run boundaries of a set and a subset, it subtracts the subset."""
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def _remove_repeated_spans(
    texts: list[bytes], repeats: list[list[int] | None], length: int
) -> Columns:
    spans = [[] for _ in texts]
    deduplicated = [None] * len(texts)
    for row, boundaries in enumerate(repeats):
        if boundaries:
            starts, ends = merge_spans(
                np.array(boundaries[::2]), np.array(boundaries[1::2]) + length - 1
            )
            spans[row] = list(zip(starts, ends))
            deduplicated[row] = b"".join(
                texts[row][start:end] for start, end in zip([0, *ends], [*starts, None])
            )
    return {"spans": spans, "kept": deduplicated}
