"""Data quality queries for the raw inputs and the prepared data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.preparation import run_validation
from shelfcast.jobs.sales import Sales, SalesPaths
from shelfcast.operators import profiling, quality
from shelfcast.operators.holdout import with_validation_flag
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import TRANSACTIONS


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fifteen checks on the three raw inputs and return the saved report."""
    return run_validation(
        spark, SalesPaths.under(data_dir), new_scratch_path(spark, "validation_report")
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store and product ids missing from or duplicated in the master tables, and the units duplicates add."""
    sales = Sales.load(spark, data_dir)
    return quality.audit_join_keys(sales.transactions, sales.masters)


def outlier_week_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's quantity with neighbouring weeks to find outliers that need repair."""
    return quality.detect_outlier_weeks(TRANSACTIONS.load(spark, data_dir))


def outlier_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how replacing the outlier week affects each series."""
    sales = Sales.load(spark, data_dir)
    return quality.audit_outlier_repair(sales.transactions, sales.masters)


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, series and units at each of the six preparation stages."""
    sales = Sales.load(spark, data_dir)
    return quality.build_preparation_funnel(sales.transactions, sales.masters)


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of lines loaded by each day after the week starts, to help set a grace period."""
    return quality.compute_load_completeness(TRANSACTIONS.load(spark, data_dir))


def point_in_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag as of the start of each week, to expose leakage of late-arriving data into training."""
    return quality.compute_point_in_time_lags(TRANSACTIONS.load(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the target and sales features between the training and validation weeks."""
    return profiling.compute_feature_drift(
        with_validation_flag(Sales.load(spark, data_dir).modelling_table())
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the target and sales features, for binning and range checks."""
    return profiling.estimate_feature_quantiles(
        Sales.load(spark, data_dir).modelling_table()
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active stores, products and series per week, per month and overall."""
    return profiling.estimate_active_counts(TRANSACTIONS.load(spark, data_dir))
