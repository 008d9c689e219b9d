"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Texts are reduced to 64-bit fingerprints map-side. Fingerprints are deduplicated before the search, so any number of
exact copies becomes one point. The top levels of a vantage-point tree partition the distinct fingerprints into shards,
and a fingerprint near a boundary is also replicated to the shards across it. Each shard indexes its own fingerprints
in a local tree and streams the replicas through it as queries. No pair within the distance threshold is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.errors import OptionError
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    run_start_mask,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import (
    broadcast_if_small,
    get_shuffle_partitions,
    unique_column_name,
    utf8_bytes,
)
from shelfcast.llm.tasks import Columns, map_batches, text_udf
from shelfcast.llm.vantage_tree import (
    FINGERPRINT_BITS,
    NeighbourIndex,
    Queries,
    VantageTree,
)
from shelfcast.llm.words import NON_WHITESPACE, TokenizedTexts
from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import materialize

# Sample sizes for fitting the partition tree. The sample affects shard balance, never the result.
SAMPLE_PER_SHARD, LARGEST_SAMPLE = 256, 2**22
# Each extra tree level adds up to a third more replicas. Shards are split further than their size limit requires only
# to give each of the session's shuffle partitions one, and never below this size.
MIN_SHARD_SIZE = 2**13
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashOptions:
    """Fingerprint settings, the maximum Hamming distance for a match, and the maximum fingerprints per shard."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_fingerprints: int = 2**20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.shard_fingerprints) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise OptionError(
                f"sizes must be positive, and max_distance from 0 to {FINGERPRINT_BITS - 1}"
            )


def group_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half of the shingles, so a tie gives 0. A text shorter than a shingle counts as one shingle. A null text,
    or one without words, has fingerprint 0 and is matched like any other. Rows are matched on text only, even if their
    ids are equal. A component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    return _assign_components(docs, options).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with the smallest id, nulls last.

    Ties, including duplicate rows, are broken by row contents.
    """
    members = _assign_components(docs, options).filter("keeper IS NOT NULL")
    key_counts = members.groupBy(
        "identity", F.expr("identity = keeper AS stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    key_col = unique_column_name(docs, "identity")

    def join_on_row_key(row_keys: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(row_keys.select(F.col("identity").alias(key_col)))
        return docs.join(lookup, _row_key() == F.col(key_col), how)

    unique_docs = join_on_row_key(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    ties = join_on_row_key(tied_keys, "left_semi").select(
        _row_key().alias("identity"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        ties.groupBy("identity")
        .agg(F.expr("min_by(row, string(row)) AS row"))
        .select("row.*")
    )


def fingerprint(options: SimHashOptions = SimHashOptions()) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer."""
    simhash_udf = text_udf(
        lambda texts: {"bits": _compute_fingerprints(texts, options)}, "bits long"
    )
    return simhash_udf(utf8_bytes())["bits"]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair ``a``, ``b`` within ``max_distance`` exactly once.

    A fingerprint has a fixed number of possible neighbours (2,080 at distance 2), so the pair count grows linearly.
    """
    tree = fingerprints.sparkSession.sparkContext.broadcast(
        _fit_partition_tree(fingerprints, options)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for queries, shards in tree.value.reachable_leaves(Queries.of(points)):
                home_shards = tree.value.home_leaves(queries.points)
                # Two neighbours can reach each other's shards, so replicate only to higher-numbered shards.
                mask = shards >= home_shards
                point, free = (values[mask].view(np.int64) for values in queries)
                yield {
                    "shard": shards[mask],
                    "visits": (shards > home_shards)[mask],
                    "point": point,
                    "free": free,
                }

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, indexed_shard = None, None
        for (shard, is_replica), runs in groupby(
            _split_by_shard_and_role(batches), key=lambda run: run[0]
        ):
            query_batches = (queries for _, queries in runs)
            if not is_replica:
                local_points = np.concatenate(
                    [queries.points for queries in query_batches]
                )
                index, indexed_shard = (
                    NeighbourIndex(local_points, options.max_distance),
                    shard,
                )
                query_batches = [Queries.of(local_points)]
            if shard == indexed_shard:
                for left, right in (
                    pair for queries in query_batches for pair in index.pairs(queries)
                ):
                    dedup_mask = is_replica | (left < right)
                    yield {
                        "a": left[dedup_mask].view(np.int64),
                        "b": right[dedup_mask].view(np.int64),
                    }

    routed = map_batches(
        fingerprints.select("fingerprint"),
        route,
        "shard long, visits boolean, point long, free long",
    )
    partitioned = routed.repartitionById(
        2**tree.value.depth, F.col("shard").cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard", "visits"), search, "a long, b long"
    )


def _row_key() -> Column:
    """Build a key from the id and text hash, which distinguishes rows with null or equal ids if their texts differ."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def _assign_components(docs: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return each row's fingerprint, component and, in multi-row components, the representative's key (``keeper``)."""
    rows = materialize(
        docs.select(
            "doc_id",
            _row_key().alias("identity"),
            fingerprint(options).alias("fingerprint"),
        )
    )
    first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, identity)) AS first"
    points = materialize(
        rows.groupBy("fingerprint").agg(
            F.expr(first_row_expr), F.expr("count(*) AS copies")
        )
    )
    labels = materialize(
        _select_representatives(
            points, connected_components(find_near_duplicate_pairs(points, options))
        )
    )
    labelled = Lookup(labels, "fingerprint").attach(rows, spread_by=["identity"])
    return labelled.withColumn("component_id", F.coalesce("smallest", "doc_id"))


def _select_representatives(points: DataFrame, components: DataFrame) -> DataFrame:
    """Map each fingerprint in a multi-row component to its ``smallest`` id and representative's key (``keeper``).

    Most fingerprints are singletons and are filtered out before the aggregation. One component may hold a third of the
    rest, which makes its root a hot key.
    """
    roots = components.union(
        components.selectExpr("root AS node", "root").distinct()
    ).toDF("fingerprint", "root")
    non_singletons = points.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    members = materialize(
        non_singletons.selectExpr(
            "fingerprint", "coalesce(root, fingerprint) AS root", "first"
        )
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    lookup = Lookup(
        representatives.selectExpr(
            "root", "first.doc_id AS smallest", "first.identity AS keeper"
        ),
        "root",
    )
    return lookup.attach(members, spread_by=["fingerprint"]).select(
        "fingerprint", "smallest", "keeper"
    )


def _fit_partition_tree(
    fingerprints: DataFrame, options: SimHashOptions
) -> VantageTree:
    count = fingerprints.count()
    min_depth = (max(count - 1, 0) // options.shard_fingerprints).bit_length()
    depth = max(
        min_depth,
        min(get_shuffle_partitions(fingerprints), count // MIN_SHARD_SIZE).bit_length()
        - 1,
    )
    if depth == 0:
        return VantageTree(np.empty(0, np.uint64), 0, options.max_distance)
    sample_modulus = -(-count // min(SAMPLE_PER_SHARD * 2**depth, LARGEST_SAMPLE))
    sample = (
        fingerprints.filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0")
        .select("fingerprint")
        .toArrow()
    )
    return VantageTree(
        np.sort(sample["fingerprint"].to_numpy().view(np.uint64)),
        depth,
        options.max_distance,
    )


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], Queries]]:
    """Split sorted batches wherever the shard or the replica flag (``visits``) changes."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_replica = batch["visits"].to_numpy(zero_copy_only=False)
        run_starts = np.flatnonzero(run_start_mask(2 * shards + is_replica))
        columns = (
            np.split(batch[name].to_numpy().view(np.uint64), run_starts[1:])
            for name in ("point", "free")
        )
        for start, points, free in zip(run_starts, *columns):
            yield (shards[start], is_replica[start]), Queries(points, free)


def _compute_fingerprints(texts: list[bytes], options: SimHashOptions) -> np.ndarray:
    words = TokenizedTexts(texts, NON_WHITESPACE, lower_ascii=True)
    buffer = words.single_spaced()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    sizes = np.minimum(words.counts, options.shingle_words)
    num_shingles = np.where(sizes > 0, words.counts - sizes + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], num_shingles)
    spans = zip(
        memoryview(offsets[first_words]),
        memoryview(offsets[first_words + np.repeat(sizes, num_shingles)] - 1),
    )
    seed = options.seed
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], seed) for start, end in spans),
        "<u8",
        len(first_words),
    )

    # Building a byte histogram per text and converting it to bit counts is much faster than counting bit by bit.
    bin_offsets = element_row_indices(num_shingles) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > num_shingles[:, None], bitorder="little"
    ).view("<i8")
