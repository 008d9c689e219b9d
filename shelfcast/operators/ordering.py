"""Ranks, running totals and exact quantiles over tables or groups too large for one task.

An unpartitioned window, or one with a few huge partitions, sorts everything in a single task. These functions
range-partition on the sort key instead. Each partition is processed independently and then offset by the total of
the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.identifiers import hash_bucket
from shelfcast.operators.joins import SALTS
from shelfcast.sources.scratch import materialize

# Relative rank error of the quantile sketch used to prefilter rows before an exact top-N.
SKETCH_ERROR = 0.001


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must have no ties."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize to keep the sampled range boundaries stable. Ids are consecutive within a partition.
    partitioned = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range")
        .agg(F.expr("min(_id)"), F.expr("count(*)"))
        .collect()
    )
    start_numbers = accumulate((count for _, _, count in partition_stats), initial=1)
    offsets = {
        index: start - min_id
        for (index, min_id, _), start in zip(partition_stats, start_numbers)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        *df.columns, f"_id + array({offsets_sql})[_range] AS {output_col}"
    )


def rank_top_n(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the exact top ``limit`` rows by a non-null measure, ranked from 1 in ``rank_col``.

    ``orderBy().limit()`` would send ``limit`` rows from every partition to one task. Instead, a quantile sketch
    finds a threshold that at least ``limit`` rows meet, allowing for sketch error, and only those rows are sorted.
    ``df`` is read several times, so it should be materialized.
    """
    candidates = df
    cutoff_quantile = 1 - limit / max(df.count(), 1) - 2 * SKETCH_ERROR
    if cutoff_quantile > 0:
        [threshold] = df.approxQuantile(measure, [cutoff_quantile], SKETCH_ERROR)
        candidates = df.filter(F.col(measure) >= threshold)
    return with_row_number(
        candidates, [F.desc(measure), *tiebreakers], rank_col
    ).filter(f"{rank_col} <= {limit}")


def filter_top_n(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Like ``rank_top_n`` without the rank column. Skips the sort if there are at most ``limit`` rows."""
    if df.count() <= limit:
        return df
    return rank_top_n(df, measure, tiebreakers, limit, "_rank").drop("_rank")


def rank_top_n_per_group(
    df: DataFrame,
    group: str,
    measure: str,
    tiebreakers: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows by measure in each group, with their rank and the ``group_total``.

    Rows are first ranked within salted buckets, so the final ranking handles at most ``SALTS * limit`` rows per group.
    """
    materialized = materialize(df)

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(measure), *tiebreakers)
        )
        return input_df.withColumn(rank_col, rank).filter(f"{rank_col} <= {limit}")

    candidates = rank_and_limit(materialized, group, hash_bucket(tiebreakers, SALTS))
    totals = materialized.groupBy(group).agg(F.sum(measure).alias("group_total"))
    return rank_and_limit(candidates, group).join(totals, group)


def with_running_totals(
    df: DataFrame, order_by: str, count_cols: Sequence[str], group: str | None = None
) -> DataFrame:
    """For each count column, add its inclusive running total ``<count>_so_far`` and grand total ``<count>_total``.

    Both are computed over all rows, or per non-null ``group``. ``order_by`` must be unique within that scope.
    """
    grouped = df.selectExpr("*", f"{group or 0} AS _group").repartitionByRange(
        "_group", order_by
    )
    partitioned = materialize(grouped.withColumn("_range", F.spark_partition_id()))
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols)
    )
    offsets = subtotals.selectExpr(
        "_group",
        "_range",
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _range) - {name} AS _{name}_before"
            for name in count_cols
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in count_cols
        ),
    )
    window_sql = (
        f"PARTITION BY _group, _range ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return partitioned.join(offsets, ["_group", "_range"]).selectExpr(
        *df.columns,
        *(
            f"_{name}_before + sum({name}) OVER ({window_sql}) AS {name}_so_far"
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )


def exact_percentiles(
    df: DataFrame, group: str, column: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group. ``percents`` maps output column names to percents."""
    agg_exprs = [
        F.expr(
            f"min({column}) FILTER (WHERE n_so_far * 100 >= n_total * {percent}) AS {name}"
        )
        for name, percent in percents.items()
    ]
    return (
        with_running_totals(_value_counts(df, column, group), column, ["n"], group)
        .groupBy(group)
        .agg(*agg_exprs)
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return a column's exact median, or None if it has no values. An even count averages the two middle values."""
    distribution = with_running_totals(_value_counts(df, column), column, ["n"])
    lower = f"min({column}) FILTER (WHERE n_so_far * 2 >= n_total)"
    upper = f"min({column}) FILTER (WHERE n_so_far * 2 > n_total)"
    return distribution.selectExpr(f"({lower} + {upper}) / 2").first()[0]


def _value_counts(df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Count rows per non-null value. This avoids downstream skew by reducing each frequent value to one row."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*group_cols, column)
        .agg(F.expr("count(*) AS n"))
    )
