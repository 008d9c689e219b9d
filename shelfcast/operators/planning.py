"""Forecast variants: price scenarios, comparison with the legacy rules, and a fallback for excluded series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import in_weeks_before
from shelfcast.functions.metrics import total_absolute_error
from shelfcast.functions.units import round_units
from shelfcast.operators.recursion import Forecaster
from shelfcast.operators.timeline import build_future_grid
from shelfcast.settings import HORIZON_WEEKS, PANEL_KEYS, SERIES_KEYS, ForecastOptions

FALLBACK_WEEKS = 13


def forecast_price_scenarios(
    state: DataFrame,
    forecaster: Forecaster,
    percents: Sequence[int] = (90, 100, 110),
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast units per ``price_percent`` and product, with the change from the current-price baseline.

    The state is replicated per scenario, so all scenarios run independently in a single recursive forecast.
    """
    scenarios = sorted({*percents, 100})
    replicated = state.withColumn("price_percent", F.explode(F.lit(scenarios)))
    repriced = replicated.withColumn(
        "price_lag_1", F.expr("price_lag_1 * (price_percent / 100)")
    )
    per_product = (
        forecaster.forecast(repriced, horizon)
        .groupBy("product_id")
        .agg(
            F.expr("count_if(step = 1 AND price_percent = 100) AS series_count"),
            *(
                F.expr(
                    f"sum(quantity) FILTER (WHERE price_percent = {percent}) AS at_{percent}"
                )
                for percent in scenarios
            ),
        )
    )
    stack_args = ", ".join(
        f"{percent}, at_{percent}, at_{percent} - at_100" for percent in percents
    )
    stacked = per_product.selectExpr(
        "*",
        f"stack({len(percents)}, {stack_args}) AS (price_percent, forecast_qty, qty_change)",
    )
    return stacked.select(
        "price_percent", "product_id", "series_count", "forecast_qty", "qty_change"
    )


def compare_to_legacy_forecast(
    forecast: DataFrame, legacy_forecast: DataFrame
) -> DataFrame:
    """Compare two forecasts of the same series, reporting per week how many series differ and by how many units."""
    legacy = legacy_forecast.selectExpr(*PANEL_KEYS, "quantity AS legacy_quantity")
    return (
        forecast.join(legacy, list(PANEL_KEYS))
        .groupBy("week")
        .agg(
            F.expr("count(*) AS series_count"),
            F.expr("count_if(quantity != legacy_quantity) AS changed_series"),
            F.expr("sum(quantity) AS forecast_qty"),
            F.expr("sum(legacy_quantity) AS legacy_qty"),
            total_absolute_error("legacy_quantity", "quantity").alias("abs_change"),
        )
    )


def forecast_with_fallback(
    state: DataFrame,
    forecaster: Forecaster,
    panel: DataFrame,
    options: ForecastOptions = ForecastOptions(),
) -> DataFrame:
    """Forecast the series in ``state`` recursively, falling back to the weekly mean for other recently active series.

    ``method`` records which was used. The mean covers the last thirteen calendar weeks, including those without sales.
    """
    recursive = forecaster.forecast(state, options.horizon).selectExpr(
        *PANEL_KEYS, "'recursive' AS method", "quantity"
    )
    recent = panel.filter(in_weeks_before("week", options.first_week, FALLBACK_WEEKS))
    means = recent.groupBy(*SERIES_KEYS).agg(
        round_units(f"sum(qty) / {FALLBACK_WEEKS}").alias("quantity")
    )
    fallback = means.join(state, list(SERIES_KEYS), "left_anti").withColumn(
        "method", F.lit("fallback")
    )
    return recursive.unionByName(
        build_future_grid(fallback, options.first_week, options.horizon)
    )
