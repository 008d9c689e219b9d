"""Validation, filtering and weekly aggregation of raw sales lines.

A line is rejected only if a required column is null. Zeros, returns, duplicates and unknown ids are all kept.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import get_week_start, week_start, in_time_range
from shelfcast.operators.joins import union_and_range_partition
from shelfcast.settings import PANEL_KEYS, SERIES_KEYS
from shelfcast.sources.tables import LOAD_DAY, SALE_WEEK

# Required raw columns, mapped to the names used downstream.
LINE_COLUMN_MAPPING = {
    "transaction_date": "sold_at",
    "internal_store_id": "store_id",
    "internal_product_id": "product_id",
    "quantity": "quantity",
    "net_value": "net_value",
}
LINE_COLUMNS = tuple(LINE_COLUMN_MAPPING)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in LINE_COLUMNS)


def project_lines(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and rename the five required columns, followed by ``extra_cols``."""
    return transactions.selectExpr(
        *(f"{raw} AS {alias}" for raw, alias in LINE_COLUMN_MAPPING.items()),
        *extra_cols,
    )


def get_complete_lines(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return lines with no nulls in the required columns, projected by ``project_lines``."""
    return project_lines(transactions.filter(IS_COMPLETE), *extra_cols)


def get_incomplete_lines(transactions: DataFrame) -> DataFrame:
    """Return raw lines with nulls in required columns, listing those columns in ``null_columns``."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in LINE_COLUMNS
    )
    rejected = transactions.filter(f"NOT ({IS_COMPLETE})")
    return rejected.selectExpr(
        "*", f"array_compact(array({null_checks})) AS null_columns"
    )


def with_partition_columns(transactions: DataFrame) -> DataFrame:
    """Add the date columns used for partition pruning."""
    return transactions.withColumns(
        {LOAD_DAY: F.to_date("loaded_at"), SALE_WEEK: week_start("transaction_date")}
    )


def filter_by_sale_date(transactions: DataFrame, start: date, end: date) -> DataFrame:
    """Return raw lines sold in ``[start, end)``, pruning partitions by ``sale_week`` if present."""
    return _prune_partitions(
        transactions, SALE_WEEK, get_week_start(start), end
    ).filter(in_time_range("transaction_date", start, end))


def filter_by_load_date(
    transactions: DataFrame, start: date | None, end: date
) -> DataFrame:
    """Return raw lines loaded in ``[start, end)``, pruning by ``load_day`` if present. ``start`` may be None."""
    start = start or date.min
    return _prune_partitions(transactions, LOAD_DAY, start, end).filter(
        in_time_range("loaded_at", start, end)
    )


def _prune_partitions(
    transactions: DataFrame, partition_col: str, start: date, end: date
) -> DataFrame:
    if partition_col not in transactions.columns:
        return transactions
    return transactions.filter(
        in_time_range(partition_col, start, end) | F.isnull(partition_col)
    )


def aggregate_weekly_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate complete lines into ``qty``, ``net_value`` and ``line_count`` per week and series.

    Lines are partially aggregated before the shuffle and the week is part of the shuffle key, so even a skewed series
    yields only one row per week. This bounds the partition size of downstream windows over a series.
    ``net_value`` stays a decimal so that totals can be merged exactly.
    """
    grouped = get_complete_lines(transactions).groupBy(
        week_start("sold_at").alias("week"), *SERIES_KEYS
    )
    return grouped.agg(
        F.expr("sum(quantity) AS qty"),
        F.expr("sum(net_value) AS net_value"),
        F.expr("count(*) AS line_count"),
    )


def merge_totals(
    stored: DataFrame,
    more: DataFrame,
    keys: tuple[str, ...] = PANEL_KEYS,
    **aggregates: str,
) -> DataFrame:
    """Sum two tables by key, keeping the types of ``stored``. ``aggregates`` overrides the function per column."""
    return (
        stored.unionByName(more)
        .groupBy(*keys)
        .agg(*_build_merge_aggregates(stored, keys, aggregates))
    )


def add_totals_in_ranges(
    stored: DataFrame, more: DataFrame, **aggregates: str
) -> DataFrame:
    """Like ``merge_totals`` for two materialized weekly tables, range-partitioning the result by week for writing."""
    return (
        union_and_range_partition(stored, more)
        .groupBy(*PANEL_KEYS)
        .agg(*_build_merge_aggregates(stored, PANEL_KEYS, aggregates))
    )


def merge_totals_by_series(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Like ``merge_totals`` for two weekly tables, partitioning the result by series."""
    combined = stored.unionByName(more).repartition(*SERIES_KEYS)
    return combined.groupBy(*PANEL_KEYS).agg(
        *_build_merge_aggregates(stored, PANEL_KEYS, {})
    )


def _build_merge_aggregates(
    stored: DataFrame, keys: tuple[str, ...], aggregates: dict[str, str]
) -> list[Column]:
    return [
        F.expr(f"CAST({aggregates.get(name, 'sum')}({name}) AS {dtype}) AS {name}")
        for name, dtype in stored.dtypes
        if name not in keys
    ]


def cast_net_value_to_double(totals: DataFrame) -> DataFrame:
    """Cast ``net_value`` to double. Call this only after all aggregation is done."""
    return totals.withColumn("net_value", F.expr("double(net_value)"))
