"""Joins that handle data skew, where one store or product accounts for a large share of all rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.identifiers import hash_bucket
from shelfcast.settings import PANEL_KEYS

SALTS = 16
BROADCAST_BYTES = 128 * 2**20
# Spark estimates sizes from compressed files, so an estimate is trusted only if it fits with this safety factor.
ESTIMATE_MARGIN = 100
# Hot keys are split into chunks of 1 / PIECES_PER_PARTITION of a shuffle partition. Keys are counted in far more hash
# buckets than there are chunks, so few other keys collide with a hot key and get replicated with it.
PIECES_PER_PARTITION = 4
BUCKETS_PER_PARTITION = 64
MAX_BUCKETS = 2**18


def fits_broadcast(rows: DataFrame, limit: int | None = None) -> bool:
    """Return whether broadcasts are enabled and ``rows`` fits in ``limit`` bytes (default ``BROADCAST_BYTES``)."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    limit = limit or BROADCAST_BYTES
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes * ESTIMATE_MARGIN <= limit
        or _estimate_size_bytes(rows) <= limit
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size: each row takes 8 bytes per column, 8 for the null bitmap, plus variable-length data."""
    fixed_size = f"{8 * (len(rows.columns) + 1)}L"
    string_sizes = (
        f"zeroifnull(octet_length({name}))"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    array_sizes = (
        f"8L * (2 + zeroifnull(array_size({name})))"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    )
    return rows.selectExpr(
        f"zeroifnull(sum({' + '.join([fixed_size, *string_sizes, *array_sizes])}))"
    ).first()[0]


class Lookup:
    """A lookup table of numeric, date and string columns, prepared once for left joins onto much larger tables.

    Master data grows over time, so it is broadcast only if it passes a size check. Otherwise a salted shuffle join is
    used. Each key gets salts in proportion to its share of the larger table: a key with a third of all rows is spread
    across the whole cluster, while lookup rows for non-skewed keys are not replicated. Set ``may_broadcast`` to False
    if the table has about as many rows as those it is joined to.
    """

    def __init__(self, rows: DataFrame, *keys: str, may_broadcast: bool = True) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._is_small = may_broadcast and fits_broadcast(rows)

    def attach(
        self,
        facts: DataFrame,
        spread_by: Sequence[str] = PANEL_KEYS,
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        """Left join onto ``facts``. The salt is a hash of ``spread_by``, so those columns should vary within a key.

        A shuffle join first counts key frequencies in ``facts``, or in ``counted_on``, a cheaper source of the same
        keys, if given. The counts affect only partition balance, never the result.
        """
        if self._is_small:
            return facts.join(F.broadcast(self._rows), self._keys, "left")
        num_salts = self._salts(facts if counted_on is None else counted_on)
        salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
        replicated = self._rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        )
        return salted.join(
            replicated.hint("merge"), [*self._keys, "_salt"], "left"
        ).drop("_salt")

    def _salts(self, facts: DataFrame) -> Column:
        """Return each key's salt count, for both join sides. Streams cannot be counted up front and use ``SALTS``."""
        if facts.isStreaming:
            return F.lit(SALTS).cast("long")
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_counts = [1] * min(BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS)
        # Cast keys to the join's common type, since equal values of different types hash differently.
        key_dtypes = (
            facts.select(self._keys).union(self._rows.select(self._keys)).dtypes
        )
        bucket = hash_bucket(
            [f"CAST({name} AS {dtype})" for name, dtype in key_dtypes], len(salt_counts)
        )
        bucket_counts = dict(facts.groupBy(bucket).count().collect())
        total_rows = sum(bucket_counts.values())
        for bucket_id, count in bucket_counts.items():
            salt_counts[bucket_id] = ceil(
                count * PIECES_PER_PARTITION * num_partitions / total_rows
            )
        # The optimizer constant-folds this into an array, which is much faster than sending one literal per element.
        return F.get(
            F.split(F.lit(",".join(map(str, salt_counts))), ",").cast("array<long>"),
            bucket.cast("int"),
        )


def union_and_range_partition(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Union two materialized tables, filling missing columns with nulls, and range-partition by ``keys``.

    A single shuffle both co-locates equal keys and clusters the rows for a write partitioned by the first key.
    """
    return stored.unionByName(changes, allowMissingColumns=True).repartitionByRange(
        *keys
    )


def upsert(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing rows with matching keys. Keys must be unique on each side.

    The result is range-partitioned by ``keys``. Null keys never match.
    """
    combined = union_and_range_partition(
        stored, changes.withColumn("_is_new", F.lit(True)), keys
    )
    is_replaced = F.lead("_is_new").over(Window.partitionBy(*keys).orderBy("_is_new"))
    keep_condition = " OR ".join(
        ["_is_new", *(f"{name} IS NULL" for name in ("_replaced", *keys))]
    )
    return (
        combined.withColumn("_replaced", is_replaced)
        .filter(keep_condition)
        .select(stored.columns)
    )


def get_changed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str] = PANEL_KEYS,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return changed rows with ``change`` set to ``insert`` or ``update``. Doubles use a relative tolerance."""
    value_dtypes = {name: dtype for name, dtype in new_df.dtypes if name not in keys}
    change_conditions = [
        (
            f"abs({name} - _old.{name}) > {tolerance} * greatest(abs({name}), abs(_old.{name}))"
            if dtype == "double"
            else f"{name} IS DISTINCT FROM _old.{name}"
        )
        for name, dtype in value_dtypes.items()
    ]
    joined = new_df.join(
        old_df.selectExpr(*keys, f"struct({', '.join(value_dtypes)}) AS _old"),
        list(keys),
        "left",
    )
    changed = joined.filter(" OR ".join(["_old IS NULL", *change_conditions]))
    return changed.selectExpr(
        *keys, "if(_old IS NULL, 'insert', 'update') AS change", *value_dtypes
    )
