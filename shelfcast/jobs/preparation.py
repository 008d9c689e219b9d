"""Jobs that validate, clean and prepare the raw inputs. Each returns its output, read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.sales import ALL_COLUMNS, Sales, SalesPaths
from shelfcast.operators.holdout import (
    build_feature_matrix,
    with_label,
    with_validation_flag,
)
from shelfcast.operators.lines import get_complete_lines, get_incomplete_lines
from shelfcast.operators.quality import validation_report
from shelfcast.settings import Calendar, FeatureList
from shelfcast.sources.sinks import write_table


def run_validation(
    spark: SparkSession, paths: SalesPaths, report_path: str
) -> DataFrame:
    """Write a data quality report, or raise ``InputError`` if a column is missing or has the wrong type."""
    sales = Sales.read(spark, paths, tables=ALL_COLUMNS)
    sales.protect_from(report_path)
    return write_table(
        validation_report(sales.transactions, sales.masters), report_path
    )


def run_cleaning(
    transactions_df: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write complete sales lines with standardized column names, and quarantine the rest with all their columns."""
    write_table(get_incomplete_lines(transactions_df), quarantine_path)
    return write_table(get_complete_lines(transactions_df), clean_path)


def run_preparation(
    spark: SparkSession,
    paths: SalesPaths,
    table_path: str,
    calendar: Calendar = Calendar(),
    features: FeatureList = FeatureList(),
) -> DataFrame:
    """Write the modelling table, overwriting any existing output."""
    sales = Sales.read(spark, paths, calendar)
    sales.protect_from(table_path)
    return write_table(sales.modelling_table(features), table_path)


def write_holdout_matrix(modelling_df: DataFrame, matrix_path: str) -> DataFrame:
    """Write the label and features partitioned by ``is_valid``, so each split can be read independently."""
    matrix_df = build_feature_matrix(
        with_label(with_validation_flag(modelling_df)), "is_valid", "label"
    )
    return write_table(matrix_df, matrix_path, partition_by=["is_valid"])
