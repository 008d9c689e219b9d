"""Demand analysis reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.sales import ALL_COLUMNS, Sales
from shelfcast.operators import demand, segments
from shelfcast.operators.lines import aggregate_weekly_sales


def sales_versus_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's sales to the series' previous four observed weeks, without outlier repair."""
    return demand.compare_to_recent_weeks(
        Sales.load(spark, data_dir).unrepaired_panel()
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the length, gaps and variability of each series."""
    return demand.profile_series(Sales.load(spark, data_dir).panel())


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly demand per series with Croston's method, which accounts for weeks without sales."""
    return demand.compute_croston_baseline(Sales.load(spark, data_dir).panel())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product."""
    return demand.estimate_price_elasticity(Sales.load(spark, data_dir).panel())


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holiday-week sales uplift for each product category."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    return demand.compute_holiday_uplift(sales.modelling_table(), sales.masters)


def segment_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual weekly sales by sales region and product category, with subtotals."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    return segments.build_weekly_rollup(
        aggregate_weekly_sales(sales.transactions), sales.masters
    )
