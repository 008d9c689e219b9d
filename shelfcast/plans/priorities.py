"""Queries that rank and select the series to forecast."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.sales import Sales
from shelfcast.operators import selection

COMPARED_LIMITS = (300, 3_000, 30_000, 300_000, 3_000_000)


def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total units sold from October to December for each candidate series."""
    return selection.compute_series_totals(
        Sales.load(spark, data_dir).modelling_table()
    )


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300,000 candidate series, ranked by units sold."""
    return selection.rank_top_series(series_totals(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-selling products per store, which avoids bias towards large stores."""
    return selection.rank_top_products_per_store(
        series_totals(spark, data_dir), limit=10
    )


def approx_priority_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select approximately the top 20% of candidate series using a threshold on units sold."""
    return selection.select_top_fraction(series_totals(spark, data_dir), share=0.2)


def priority_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of stores, products and recent sales volume for five top-N series limits."""
    return selection.compute_priority_coverage(
        Sales.load(spark, data_dir).panel(), COMPARED_LIMITS
    )
