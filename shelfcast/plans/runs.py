"""Publish historical forecast runs and compare them with each other and with actual sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.forecasting import publish_runs
from shelfcast.jobs.sales import load_masters
from shelfcast.operators import accuracy, runs
from shelfcast.settings import FIRST_FORECAST_WEEK
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import SCORE_LOG, TRANSACTIONS


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.get_run_forecasts(SCORE_LOG.load(spark, data_dir))


def _load_matured_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = TRANSACTIONS.load(spark, data_dir)
    return accuracy.get_matured_forecasts(
        _load_forecasts(spark, data_dir), transactions, before=FIRST_FORECAST_WEEK
    )


def publish_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged scores as whole-unit forecasts, partitioned by run, and read them back."""
    return publish_runs(
        SCORE_LOG.load(spark, data_dir), new_scratch_path(spark, "published_runs")
    )


def forecast_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series, rows and missing rows in each run."""
    return runs.compute_run_counts(SCORE_LOG.load(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast changes between consecutive runs for their overlapping weeks."""
    return runs.compute_run_revisions(_load_forecasts(spark, data_dir))


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by run and horizon in weeks."""
    return accuracy.compute_accuracy_by_horizon(
        _load_matured_forecasts(spark, data_dir)
    )


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error across all runs by sales region and product category, with subtotals."""
    return accuracy.compute_accuracy_by_segment(
        _load_matured_forecasts(spark, data_dir), load_masters(spark, data_dir)
    )


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 series with the largest absolute error in each run."""
    return accuracy.rank_series_by_error(
        _load_matured_forecasts(spark, data_dir), limit=100
    )


def forecast_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run with quantities for 80% and 95% service levels, estimated from historical errors."""
    return accuracy.compute_service_levels(
        _load_forecasts(spark, data_dir),
        TRANSACTIONS.load(spark, data_dir),
        percents=(80, 95),
    )
