"""Data preparation queries that transform raw transactions into training tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.preparation import (
    run_cleaning,
    run_preparation,
    write_holdout_matrix,
)
from shelfcast.jobs.sales import ALL_COLUMNS, Sales, SalesPaths
from shelfcast.operators import features, lines, selection
from shelfcast.settings import PANEL_KEYS
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import LOCAL_HOLIDAYS, TRANSACTIONS


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join store and product attributes to raw transactions. Duplicate master table keys cause join fan-out."""
    return Sales.load(spark, data_dir, ALL_COLUMNS).enriched()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete transactions, then write and return the complete ones."""
    scratch_dir = new_scratch_path(spark, "clean_transactions")
    return run_cleaning(
        TRANSACTIONS.load(spark, data_dir),
        f"{scratch_dir}/clean",
        f"{scratch_dir}/quarantine",
    )


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual sales by week and series, without master table joins or outlier repair."""
    return lines.cast_net_value_to_double(
        lines.aggregate_weekly_sales(TRANSACTIONS.load(spark, data_dir))
    )


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly panel for feature engineering, replacing the outlier week with the previous week."""
    return Sales.load(spark, data_dir).panel()


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the target and feature table shared by training and forecasting."""
    return run_preparation(
        spark, SalesPaths.under(data_dir), new_scratch_path(spark, "modelling_table")
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly unit prices and their lag, imputing each series' missing first lag with the global mean."""
    prices_df = features.with_prices(weekly_panel(spark, data_dir))
    return features.impute_mean(prices_df, "price_lag_1").drop("qty", "net_value")


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags 1, 8 and 13 and eight-row rolling stats (a longer lookback than the model's), keeping warm-up rows."""
    return features.with_lag_rolling_features(
        weekly_panel(spark, data_dir).drop("net_value"), lags=(1, 8, 13), window=8
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics over calendar weeks, zero-filling weeks without sales."""
    dense_df = features.fill_missing_weeks(weekly_panel(spark, data_dir))
    return features.with_lag_rolling_features(dense_df).drop("roll_min_4", "roll_max_4")


def local_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional holiday features for each panel row's store and week."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    keys_df = sales.panel().select(*PANEL_KEYS)
    return features.with_local_holidays(
        keys_df, sales.masters.stores, LOCAL_HOLIDAYS.load(spark, data_dir)
    )


def holdout_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the label and ordered features with a time-based train/validation split."""
    return write_holdout_matrix(
        Sales.load(spark, data_dir).modelling_table(),
        new_scratch_path(spark, "holdout_matrix"),
    )


def series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modelling rows for a deterministic 10% sample of series, to reduce tuning cost."""
    return selection.sample_series(
        Sales.load(spark, data_dir).modelling_table(), share=0.1
    )
