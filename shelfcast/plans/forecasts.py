"""Forecast queries and planning reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs import forecasting
from shelfcast.jobs.cycle import WeeklyCycle
from shelfcast.jobs.resumable import ResumableRun
from shelfcast.jobs.sales import ALL_COLUMNS, Sales, SalesPaths
from shelfcast.jobs.training import run_final_fit
from shelfcast.models.boosting import Budget
from shelfcast.models.formula import formula_scorer
from shelfcast.models.scoring import TreeScorer, create_forecaster
from shelfcast.models.store import load_model
from shelfcast.operators import features, planning, segments, selection, timeline
from shelfcast.operators.recursion import (
    Forecaster,
    to_delivery_format,
    build_next_week_features,
    build_priority_state,
    build_series_state,
)
from shelfcast.plans.defaults import CURRENT_MODEL, resolve_budget, load_current_model
from shelfcast.settings import (
    FEATURES,
    FIRST_FORECAST_WEEK,
    PANEL_KEYS,
    SERIES_KEYS,
    FeatureList,
    ForecastOptions,
)
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.sinks import write_table
from shelfcast.sources.tables import MODEL_NODES, REQUESTED_PAIRS

LONGER_MEMORY = FeatureList(
    ("month", "lag_1", "lag_3", "roll_mean_6", "roll_std_6", "price_lag_1")
)


def _load_priority_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_priority_state(Sales.load(spark, data_dir).modelling_table())


def _forecast_with_current_model(
    spark: SparkSession, data_dir: str, options: ForecastOptions
) -> DataFrame:
    paths = SalesPaths.under(data_dir)
    nodes_path = MODEL_NODES.path_in(data_dir)
    output_path = new_scratch_path(spark, "forecast")
    return forecasting.run_exported_model_forecast(
        spark, paths, nodes_path, CURRENT_MODEL, output_path, options
    ).delivered


def forecast_job(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Train and save a model, then run the forecast job with it. The output includes ``log_score`` and ``lag_1``."""
    paths = SalesPaths.under(data_dir)
    scratch_dir = new_scratch_path(spark, "forecast_job")
    train_df = Sales.read(spark, paths).modelling_table(stored=True)
    run_final_fit(train_df, f"{scratch_dir}/model", trees=resolve_budget(budget).trees)
    report = forecasting.run_forecast(
        spark,
        paths,
        f"{scratch_dir}/model",
        f"{scratch_dir}/forecast",
        keep_details=True,
    )
    return to_delivery_format(report.forecast, "log_score", "lag_1")


def feature_list_job(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    feature_list: FeatureList = LONGER_MEMORY,
) -> DataFrame:
    """Train on a custom feature list, then forecast from the saved model alone. The output includes the features."""
    sales = Sales.load(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "feature_list")
    custom_features_df, default_features_df = sales.modelling_tables(
        feature_list, FeatureList()
    )
    train_df = materialize(custom_features_df)
    run_final_fit(
        train_df,
        f"{scratch_dir}/model",
        trees=resolve_budget(budget).trees,
        features=feature_list,
    )

    model = load_model(spark, f"{scratch_dir}/model").model
    forecaster = create_forecaster(model)
    # Select top series from the default table to keep forecasts comparable; a longer warm-up would change the ranking.
    series_df = selection.select_priority_series(
        selection.compute_series_totals(default_features_df)
    )
    trace_df = forecaster.trace(
        build_series_state(train_df, series_df, depth=forecaster.features.depth)
    )
    output_df = write_table(
        trace_df.select(*PANEL_KEYS, *model.features, "log_score", "quantity"),
        f"{scratch_dir}/forecast",
    )
    return output_df.selectExpr(
        "*", f"{train_df.count()}L AS train_rows", f"{len(model.trees)} AS trees"
    )


def weekly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published runs for four Mondays from 12 December, simulating a restart that reruns the second."""
    model = load_current_model(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "weekly_cycle")
    weeks = list_week_starts(date(2022, 12, 12), 4)
    for run_weeks in (weeks[:2], weeks[1:]):
        cycle = WeeklyCycle(
            spark,
            SalesPaths.under(data_dir),
            f"{scratch_dir}/state",
            f"{scratch_dir}/runs",
        )
        reports = [cycle.run(model, run_week) for run_week in run_weeks]
    return reports[-1].published


def forecast_job_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five weeks for the top-selling series with the current model, in delivery format."""
    return _forecast_with_current_model(spark, data_dir, ForecastOptions())


def forecast_job_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the current model and the legacy rules for future features, for comparison during migration."""
    return _forecast_with_current_model(spark, data_dir, ForecastOptions(legacy=True))


def legacy_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series and units that change in each forecast week when the legacy rules are disabled."""
    history_df = materialize(
        Sales.load(spark, data_dir)
        .modelling_table()
        .select(*PANEL_KEYS, "qty", "price_lag_1")
    )
    model = load_current_model(spark, data_dir)

    def forecast(legacy: bool) -> DataFrame:
        state_df = build_priority_state(history_df, ForecastOptions(legacy=legacy))
        return create_forecaster(model, legacy=legacy).forecast(state_df)

    return planning.compare_to_legacy_forecast(
        forecast(legacy=False), forecast(legacy=True)
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five weeks for the top-selling series with the fixed formula, using rounded predictions as lags."""
    return (
        Forecaster(formula_scorer)
        .forecast(_load_priority_state(spark, data_dir))
        .select(*PANEL_KEYS, "step", "quantity")
    )


def step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first forecast week's features for each top-selling series, zero-filled where history is too short."""
    return (
        _load_priority_state(spark, data_dir)
        .withColumns(build_next_week_features())
        .selectExpr(*PANEL_KEYS, *FEATURES)
    )


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append five empty weeks per top-selling series to all recent history, forward-fill prices and number the rows."""
    measures = ("qty", "net_value", "price_lag_1")
    timeline_df = timeline.build_priority_timeline(
        Sales.load(spark, data_dir).modelling_table().select(*PANEL_KEYS, *measures)
    )
    filled_df = timeline.forward_fill(timeline_df, "price_lag_1")
    return timeline.with_timeline_row_number(
        filled_df.select(*PANEL_KEYS, "is_future", *measures)
    )


def long_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 26 weeks with the current model, stopping after week 13 and resuming from the checkpoint."""
    paths = SalesPaths.under(data_dir)
    scratch_dir = new_scratch_path(spark, "long_horizon")
    create_run = partial(
        ResumableRun, spark, paths, f"{scratch_dir}/work", ForecastOptions(horizon=26)
    )
    create_run(model=load_current_model(spark, data_dir)).run_until(week=13)
    return (
        create_run()
        .run(f"{scratch_dir}/forecast", also=("week", "step"))
        .select(*PANEL_KEYS, "step", "quantity")
    )


def train_forecast_restart(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Compare the forecast of a job restarted after training and after week two with that of an uninterrupted run."""
    paths = SalesPaths.under(data_dir)
    scratch_dir = new_scratch_path(spark, "train_and_forecast")
    create_run = partial(
        ResumableRun,
        spark,
        paths,
        f"{scratch_dir}/work",
        trees=resolve_budget(budget).trees,
    )
    create_run().run_until(week=0)
    create_run().run_until(week=2)
    resumed_df = create_run().run(f"{scratch_dir}/forecast")
    uninterrupted_df = forecasting.run_forecast(
        spark, paths, f"{scratch_dir}/work/model", f"{scratch_dir}/straight"
    ).delivered
    join_keys = ["week_number", *SERIES_KEYS]
    return resumed_df.join(
        uninterrupted_df.withColumnRenamed("quantity", "straight_quantity"),
        join_keys,
        "full",
    )


def requested_pairs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the series requested by planners, in delivery format, after quarantining unparseable IDs."""
    sales = Sales.load(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "requested_pairs")
    requests_df = REQUESTED_PAIRS.load(spark, data_dir)
    return forecasting.forecast_requested_series(
        sales,
        requests_df,
        formula_scorer,
        f"{scratch_dir}/forecast",
        f"{scratch_dir}/quarantine",
    )


def full_coverage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast top-selling series with the fixed formula and all other recently active series with a flat fallback."""
    panel_df = materialize(Sales.load(spark, data_dir).panel())
    state_df = build_priority_state(features.modelling_table(panel_df))
    return planning.forecast_with_fallback(
        state_df, Forecaster(formula_scorer), panel_df
    )


def price_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five-week units per product with the current model at 90%, 100% and 110% of the lagged price."""
    forecaster = create_forecaster(load_current_model(spark, data_dir))
    return planning.forecast_price_scenarios(
        _load_priority_state(spark, data_dir), forecaster, percents=(90, 100, 110)
    )


def forecast_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current model's forecast units and revenue by week, sales region and product category."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    panel_df = materialize(sales.panel())
    prices_df = segments.get_latest_prices(panel_df, before=FIRST_FORECAST_WEEK)
    priced_state_df = build_priority_state(features.modelling_table(panel_df)).join(
        prices_df, list(SERIES_KEYS), "left"
    )
    state_df = sales.masters.with_segment(priced_state_df, spread_by=SERIES_KEYS)
    return segments.aggregate_forecast_by_segment(
        create_forecaster(load_current_model(spark, data_dir)).forecast(state_df)
    )


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the current model's first-week score for each top-selling series."""
    return TreeScorer(load_current_model(spark, data_dir)).explain(
        step_features(spark, data_dir)
    )
