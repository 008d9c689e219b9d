"""Shard documents with a k-d tree over their metadata, using only built-in Spark functions.

Each node is split at the byte-weighted median of its widest dimension until the leaves reach the target size. Shards
are therefore balanced by size and narrow in every dimension, so a reader filtering on language or length can prune
most of them. The medians are exact and come from running totals over ranges of the sort order, so no task sorts a
whole node. All nodes of a level are split together, without shuffling any text.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.errors import OptionError
from shelfcast.llm.frames import broadcast_if_small, unique_column_name, utf8_bytes
from shelfcast.operators.joins import Lookup
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.scratch import materialize

# Duplicate texts share a shard, unless their total size exceeds both this fraction of a shard and the largest text.
HEAVIEST_WHOLE_GROUP = 0.05


def compute_shard_count(docs: DataFrame, target_bytes: int) -> int:
    """Return the number of shards needed to keep the mean shard size at or below ``target_bytes``."""
    return max(1, ceil((docs.select(F.sum(_size())).first()[0] or 0) / target_bytes))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each input row's ``size``, ``shard`` and ``slot``, with its ``carry`` columns in the struct ``row``.

    ``size`` is the text's UTF-8 byte length plus one, so a null or empty text has size 1. ``slot`` is the zero-based
    row number within the shard, ordered by ``doc_id``. A dimension's width is its range if numeric and its cardinality
    otherwise, normalized by its width over the whole corpus; ties go to the dimension listed first. Nulls sort first.
    Rows with equal values are ordered by text hash, so even a heavily skewed value is split evenly. Duplicate texts,
    including duplicate rows, are assigned together using the first one's metadata, unless that would unbalance the
    shards. With fewer rows than shards, some shards stay empty. Unlisted columns are ignored.
    """
    if num_shards < 1 or not dimensions:
        raise OptionError("sharding needs at least one shard and one dimension")
    numeric_flags = [
        isinstance(docs.schema[name].dataType, NumericType) for name in dimensions
    ]
    point = F.array(
        *(
            _to_coordinate(F.col(name), is_numeric)
            for name, is_numeric in zip(dimensions, numeric_flags)
        )
    )
    rows = materialize(
        docs.select(
            F.struct(*carry).alias("row"),
            _size().alias("size"),
            F.xxhash64(utf8_bytes()).alias("digest"),
            point.alias("point"),
            F.struct(
                "doc_id",
                F.xxhash64(utf8_bytes(), point),
                F.monotonically_increasing_id(),
            ).alias("serial"),
        )
    )
    members = _with_assignment_unit(rows, num_shards)
    units = members.groupBy("unit").agg(
        F.min_by("point", "serial").alias("point"), F.sum("size").alias("size")
    )
    units = materialize(
        units.withColumns({"shard": F.lit(0), "leaves": F.lit(num_shards)})
    )
    corpus_widths = units.select(_dimension_widths(numeric_flags)).first()
    for _ in range((num_shards - 1).bit_length()):
        units = materialize(_split_nodes(units, numeric_flags, corpus_widths))

    # Units are bounded in bytes but not in rows, so the join key can be skewed: empty texts may be a third of all rows.
    shard_lookup = Lookup(units.select("unit", "shard"), "unit", may_broadcast=False)
    assigned = materialize(
        shard_lookup.attach(members, spread_by=["serial"]).select(
            "row", "size", "shard", "serial"
        )
    )
    numbered = with_running_totals(
        assigned.withColumn("rows", F.lit(1)), "serial", ["rows"], "shard"
    )
    return numbered.selectExpr("row", "size", "shard", "rows_so_far - 1 AS slot")


def write_shards(
    docs: DataFrame, dimensions: Sequence[str], target_bytes: int, folder: str
) -> None:
    """Write all columns to a new folder, as one Parquet file per shard in slot order, under ``shard=<number>``.

    If the input already has a ``shard`` column, the partition directories are named ``_shard=<number>``.
    """
    num_shards = compute_shard_count(docs, target_bytes)
    shard_col = unique_column_name(docs, "shard")
    assigned = assign_shards(docs, dimensions, num_shards, carry=["*"])
    ordered = assigned.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.select("row.*", F.col("shard").alias(shard_col)).write.partitionBy(
        shard_col
    ).parquet(folder)


def _size() -> Column:
    return F.length(utf8_bytes()).cast("long") + 1


def _to_coordinate(value: Column, is_numeric: bool) -> Column:
    """Wrap a number or label in a common struct type, so one sort can order each node by a different dimension."""
    number, label = (value, F.lit(None)) if is_numeric else (F.lit(None), value)
    return F.struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _with_assignment_unit(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add the assignment key ``unit``: one per group of duplicate texts, or one per row if the group is oversized."""
    limit_expr = (
        f"greatest(sum(size) * {HEAVIEST_WHOLE_GROUP / num_shards}D, max(size), 0)"
    )
    max_group_bytes = rows.selectExpr(limit_expr).first()[0]
    oversized_groups = (
        rows.groupBy("digest")
        .agg((F.sum("size") > max_group_bytes).alias("is_heavy"))
        .filter("is_heavy")
    )
    flagged = rows.join(
        broadcast_if_small(materialize(oversized_groups)), "digest", "left"
    )
    return flagged.withColumn(
        "unit", F.expr("struct(digest, if(is_heavy, serial, NULL) AS member)")
    )


def _dimension_widths(numeric_flags: Sequence[bool]) -> list[Column]:
    def build_width_expr(axis: int) -> str:
        if numeric_flags[axis]:
            return f"max(point[{axis}].number) - min(point[{axis}].number)"
        return f"approx_count_distinct(xxhash64(point[{axis}].label)) - 1"

    return [
        F.expr(f"nanvl(double(zeroifnull({build_width_expr(axis)})), 0D)")
        for axis in range(len(numeric_flags))
    ]


def _split_nodes(
    units: DataFrame, numeric_flags: Sequence[bool], corpus_widths: Sequence[float]
) -> DataFrame:
    """Split every node in two. A node is represented by its first ``shard`` and its number of ``leaves``.

    Each unit goes to the side that contains its midpoint. With an odd number of leaves, the split point shifts
    proportionally away from the median.
    """
    ratios = F.array(
        *(
            width / (total or 1)
            for width, total in zip(_dimension_widths(numeric_flags), corpus_widths)
        )
    )
    nodes = units.groupBy("shard").agg(ratios.alias("shares"))
    axes = materialize(
        nodes.selectExpr(
            "shard", "int(array_position(shares, array_max(shares))) - 1 AS axis"
        )
    )
    keyed = units.join(broadcast_if_small(axes), "shard").withColumn(
        "key", F.expr("struct(point[axis], unit)")
    )
    with_totals = with_running_totals(keyed, "key", ["size"], "shard").withColumn(
        "lower", F.expr("int(leaves DIV 2)")
    )
    is_lower = "(size_so_far - size / 2) * leaves < double(size_total) * lower"
    return with_totals.selectExpr(
        "unit",
        "point",
        "size",
        f"if({is_lower}, shard, shard + lower) AS shard",
        f"if({is_lower}, lower, leaves - lower) AS leaves",
    )
