"""Backtests that measure the recursive forecast's true multi-step error from historical origins."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.metrics import bias, wmape
from shelfcast.jobs.sales import Sales
from shelfcast.models.boosting import Budget, TreeSettings, fit_model
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.scoring import create_forecaster
from shelfcast.operators.accuracy import compute_backtest_accuracy, with_actuals
from shelfcast.operators.demand import classify_demand, compute_croston_baseline
from shelfcast.operators.features import modelling_table
from shelfcast.operators.recursion import Forecaster, Scorer, build_backtest_state
from shelfcast.session import map_concurrently
from shelfcast.settings import HORIZON_WEEKS, SERIES_KEYS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import write_table

log = logging.getLogger(__name__)


def run_backtest(
    sales: Sales,
    model: TreeEnsemble | Scorer,
    origins: Sequence[date],
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Forecast from each origin with a fixed model, using only earlier sales, and add ``actual_qty``."""
    return _backtest_panel(
        materialize(sales.panel()),
        create_forecaster(model, sales.calendar.holidays),
        origins,
        horizon,
    )


def accuracy_by_demand_class(
    sales: Sales,
    model: TreeEnsemble | Scorer,
    origin: date,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Compute WMAPE and bias for a model and the Croston baseline, grouped by demand class as of the origin.

    Models are trained only on weeks with sales, so they tend to over-forecast intermittent demand. This breakdown
    shows which classes are affected.
    """
    panel_df = materialize(sales.panel())
    join_keys = list(SERIES_KEYS)
    baseline_df = classify_demand(panel_df, before=origin).join(
        compute_croston_baseline(panel_df, before=origin), join_keys
    )
    backtest_df = _backtest_panel(
        panel_df, create_forecaster(model, sales.calendar.holidays), [origin], horizon
    )
    joined_df = backtest_df.join(baseline_df, join_keys, "left").fillna(
        {"demand_class": "no demand", "weekly_demand": 0}
    )
    return joined_df.groupBy("demand_class").agg(
        F.expr("count_if(step = 1) AS series_count"),
        F.expr("sum(actual_qty) AS actual_qty"),
        wmape("actual_qty", "quantity").alias("model_wmape"),
        bias("actual_qty", "quantity").alias("model_bias"),
        wmape("actual_qty", "weekly_demand").alias("smoothing_wmape"),
        bias("actual_qty", "weekly_demand").alias("smoothing_bias"),
    )


def _backtest_panel(
    panel_df: DataFrame, forecaster: Forecaster, origins: Sequence[date], horizon: int
) -> DataFrame:
    modelling_df = modelling_table(panel_df, forecaster.holidays, forecaster.features)
    state_df = build_backtest_state(modelling_df, origins, forecaster.features.depth)
    return with_actuals(
        forecaster.forecast(state_df, horizon),
        panel_df.filter(F.col("week") >= min(origins)),
    )


def run_backtest_with_refits(
    sales: Sales,
    origins: Sequence[date],
    output_folder: str,
    settings: TreeSettings = TreeSettings(),
    trees: int = Budget.trees,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Like ``run_backtest``, but refit the model at each origin on earlier rows only, counted in ``train_rows``.

    Writes the results to ``forecasts`` and the WMAPE per origin and step to ``accuracy``, and returns the forecasts.
    """
    panel_df = materialize(sales.panel())
    modelling_df = materialize(
        modelling_table(panel_df, sales.calendar.holidays).filter(
            F.col("week") < max(origins)
        )
    )

    def refit_and_forecast(origin: date) -> DataFrame | None:
        train_df = modelling_df.filter(F.col("week") < origin)
        train_rows = train_df.count()
        if train_rows == 0:
            return None
        forecaster = create_forecaster(
            fit_model(train_df, settings, trees), sales.calendar.holidays
        )
        forecast_df = forecaster.forecast(
            build_backtest_state(train_df, [origin]), horizon
        )
        return forecast_df.selectExpr("*", f"{train_rows}L AS train_rows")

    forecast_dfs = [
        df
        for df in map_concurrently(
            modelling_df.sparkSession, refit_and_forecast, set(origins)
        )
        if df is not None
    ]
    if not forecast_dfs:
        raise InputError("there are no modelling rows before any of the origins")
    backtest_df = with_actuals(
        reduce(DataFrame.unionByName, forecast_dfs),
        panel_df.filter(F.col("week") >= min(origins)),
    )
    output_df = write_table(backtest_df, f"{output_folder}/forecasts")
    write_table(compute_backtest_accuracy(output_df), f"{output_folder}/accuracy")
    log.info("wrote the WMAPE per origin and step to %s/accuracy", output_folder)
    return output_df
