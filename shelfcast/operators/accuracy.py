"""Evaluate forecast accuracy against actual sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import total_absolute_error, bias, wmape
from shelfcast.operators.joins import Lookup
from shelfcast.operators.lines import filter_by_sale_date, aggregate_weekly_sales
from shelfcast.operators.masters import MasterTables
from shelfcast.operators.ordering import exact_percentiles, rank_top_n_per_group
from shelfcast.operators.runs import TARGET_KEYS
from shelfcast.operators.segments import SEGMENT, segment_level
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.scratch import materialize


def with_actuals(
    forecasts_df: DataFrame, weekly_sales_df: DataFrame, week_col: str = "week"
) -> DataFrame:
    """Left join weekly sales to add ``actual_qty`` (0 if missing) and an ``observed`` flag for weeks with actuals."""
    actuals_df = weekly_sales_df.selectExpr(
        f"week AS {week_col}", *SERIES_KEYS, "qty AS actual_qty"
    )
    joined_df = forecasts_df.join(actuals_df, [week_col, *SERIES_KEYS], "left")
    return joined_df.withColumns(
        {
            "observed": F.isnotnull("actual_qty"),
            "actual_qty": F.zeroifnull("actual_qty"),
        }
    )


def get_matured_forecasts(
    forecasts_df: DataFrame, transactions_df: DataFrame, before: date
) -> DataFrame:
    """Return forecasts and actuals for target weeks earlier than ``before``, aggregating sales for that range only."""
    matured_df = forecasts_df.filter(f"target_week < DATE '{before}'")
    first_week = matured_df.select(F.min("target_week")).first()[0] or before
    return with_actuals(
        matured_df,
        aggregate_weekly_sales(
            filter_by_sale_date(transactions_df, first_week, before)
        ),
        "target_week",
    )


def compute_accuracy_by_horizon(matured_df: DataFrame) -> DataFrame:
    """Compute totals, WMAPE and bias per run and horizon step."""
    return matured_df.groupBy("run_week", "step").agg(
        F.expr("count(*) AS forecast_rows"),
        F.expr("sum(quantity) AS forecast_qty"),
        F.expr("sum(actual_qty) AS actual_qty"),
        wmape("actual_qty", "quantity").alias("wmape"),
        bias("actual_qty", "quantity").alias("bias"),
    )


def compute_accuracy_by_segment(
    matured_df: DataFrame, masters: MasterTables
) -> DataFrame:
    """Compute error per sales region and product category, with subtotals derived from the finest-grain aggregates."""
    segment_totals_df = (
        masters.with_segment(matured_df, TARGET_KEYS)
        .groupBy(*SEGMENT)
        .agg(
            F.expr("count(*) AS forecast_rows"),
            total_absolute_error("actual_qty", "quantity").alias("abs_error"),
            F.expr("sum(abs(actual_qty)) AS abs_actual"),
        )
    )
    cube_df = segment_totals_df.cube(*SEGMENT).agg(
        segment_level("grouping(sales_region) = 0", "grouping(category) = 0").alias(
            "level"
        ),
        F.expr("sum(forecast_rows) AS forecast_rows"),
        F.expr("sum(abs_error) AS abs_error"),
        F.expr("try_divide(sum(abs_error), sum(abs_actual)) AS wmape"),
    )
    return cube_df.select("level", *SEGMENT, "forecast_rows", "abs_error", "wmape")


def rank_series_by_error(matured_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` series per run by absolute error, with their share of the run's total error."""
    series_errors_df = matured_df.groupBy("run_week", *SERIES_KEYS).agg(
        F.expr("sum(quantity) AS forecast_qty"),
        F.expr("sum(actual_qty) AS actual_qty"),
        total_absolute_error("actual_qty", "quantity").alias("abs_error"),
    )
    return rank_top_n_per_group(
        series_errors_df, "run_week", "abs_error", SERIES_KEYS, limit, "error_rank"
    ).selectExpr(
        "run_week",
        *SERIES_KEYS,
        "error_rank",
        "forecast_qty",
        "actual_qty",
        "abs_error",
        "try_divide(abs_error, group_total) AS error_share",
    )


def compute_backtest_accuracy(backtest_df: DataFrame) -> DataFrame:
    """Compute totals and WMAPE per origin and step, plus WMAPE restricted to weeks with transactions."""
    return backtest_df.groupBy("origin", "step").agg(
        F.expr("count(*) AS series_count"),
        F.expr("sum(quantity) AS forecast_qty"),
        F.expr("sum(actual_qty) AS actual_qty"),
        wmape("actual_qty", "quantity").alias("wmape"),
        wmape("if(observed, actual_qty, NULL)", "quantity").alias("observed_wmape"),
    )


def compute_service_levels(
    forecasts_df: DataFrame,
    transactions_df: DataFrame,
    percents: Sequence[int] = (80, 95),
) -> DataFrame:
    """Return the latest run with ``p<percent>_qty``, the stock needed for each service level based on past errors.

    Each forecast is scaled by an exact percentile of historical actual-to-forecast ratios, computed per horizon step.
    """
    materialized_df = materialize(forecasts_df)
    latest_run_week = materialized_df.select(F.max("run_week")).first()[0] or date.min
    matured_df = get_matured_forecasts(
        materialized_df.filter("quantity > 0"), transactions_df, before=latest_run_week
    )
    ratios_df = matured_df.selectExpr(
        "step", "try_divide(greatest(actual_qty, 0), quantity) AS ratio"
    )
    percentiles = {f"p{percent}": percent for percent in percents}
    factor_lookup = Lookup(
        exact_percentiles(ratios_df, "step", "ratio", percentiles), "step"
    )
    latest_run_df = factor_lookup.attach(
        materialized_df.filter(f"run_week = DATE '{latest_run_week}'"),
        spread_by=SERIES_KEYS,
    )
    return latest_run_df.selectExpr(
        *TARGET_KEYS,
        "step",
        "quantity",
        *(f"quantity * {name} AS {name}_qty" for name in percentiles),
    )
