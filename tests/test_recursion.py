"""Tests for recursive forecasting."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs.sales import Sales
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.scoring import TreeScorer, create_forecaster
from shelfcast.operators import recursion
from shelfcast.operators.features import modelling_table
from shelfcast.settings import FEATURES, FeatureList, ForecastOptions
from shelfcast.sources.sinks import create_report_df
from tests.builders import (
    PANEL_SCHEMA,
    day,
    make_four_series_panel,
    random_model,
    series,
    values,
)
from tests.comparison import assert_same_rows


def one_more_than_last_week(rows):
    return rows.withColumn("log_score", F.expr("ln(2 + lag_1)"))


def collect_quantities_by_store(forecast_df):
    quantities_by_store = {}
    for store_id, _, quantity in values(forecast_df, "store_id", "step", "quantity"):
        quantities_by_store.setdefault(store_id, []).append(quantity)
    return quantities_by_store


@pytest.fixture(scope="module")
def table(spark):
    return modelling_table(make_four_series_panel(spark))


@pytest.fixture(scope="module")
def state(table):
    return recursion.build_priority_state(table)


def test_features_default_to_zero_when_history_is_missing(state):
    columns = (
        "lag_1",
        "lag_2",
        "lag_4",
        "roll_mean_4",
        "roll_min_4",
        "roll_max_4",
        "price_lag_1",
        "day_of_month",
    )
    assert values(
        state.withColumns(recursion.build_next_week_features()), "store_id", *columns
    ) == [
        (1, 9, 8, 6, 7.5, 6, 9, 18, 2),
        (2, 2, 0, 0, 0, 0, 0, 5, 2),
        (4, 0, 0, 0, 0, 0, 0, 0, 2),
    ]


def test_each_prediction_becomes_next_week_lag(state):
    assert collect_quantities_by_store(
        recursion.Forecaster(one_more_than_last_week).forecast(state)
    ) == {
        1: [10, 11, 12, 13, 14],
        2: [3, 4, 5, 6, 7],
        4: [1, 2, 3, 4, 5],
    }


def test_zero_filled_features_are_not_added_to_history(state):
    def predict_mean_plus_eight(rows):
        # Add 0.1 to avoid rounding ties at .5, since the log transform does not round-trip exactly.
        return rows.withColumn("log_score", F.expr("log1p(8.1 + roll_mean_4)"))

    quantities_by_store = collect_quantities_by_store(
        recursion.Forecaster(predict_mean_plus_eight).forecast(state)
    )
    assert (quantities_by_store[2], quantities_by_store[4]) == (
        [8, 8, 8, 15, 18],
        [8, 8, 8, 8, 16],
    )


def test_legacy_mode_uses_global_last_price_even_from_unselected_series(spark):
    low_volume_df = create_report_df(
        spark,
        series(9, 1, list_week_starts(day("11-28"), 5), [1] * 5, price=77.0),
        PANEL_SCHEMA,
    )
    table = modelling_table(make_four_series_panel(spark).union(low_volume_df))
    state_df = recursion.build_priority_state(
        table, ForecastOptions(series_limit=2, legacy=True)
    )
    features_df = state_df.withColumns(
        recursion.build_next_week_features([day("2023-01-03")], legacy=True)
    )
    assert values(
        features_df,
        "store_id",
        "price_lag_1",
        "day_of_month",
        "day_of_week",
        "has_holiday",
    ) == [
        (1, 77, 0, 0, False),
        (2, 77, 0, 0, False),
    ]


def test_forecast_respects_series_first_week_and_horizon_and_ignores_later_sales(
    spark, table
):
    requested_df = create_report_df(
        spark, [(1, 10), (8, 8)], "store_id bigint, product_id bigint"
    )
    state_df = recursion.build_series_state(
        table, requested_df, first_week=day("12-12")
    )
    forecast_df = recursion.Forecaster(one_more_than_last_week).forecast(
        state_df, horizon=2
    )
    assert values(forecast_df, "store_id", "history_rows", "week", "quantity") == [
        (1, 2, day("12-12"), 7),
        (1, 2, day("12-19"), 8),
        (8, 0, day("12-12"), 1),
        (8, 0, day("12-19"), 2),
    ]


def test_long_horizon_forecast_can_be_planned_and_filtered(state):
    forecast_df = recursion.Forecaster(one_more_than_last_week).forecast(
        state, horizon=30
    )
    assert values(forecast_df.where("quantity > 38"), "store_id", "step") == [(1, 30)]


def test_forecaster_supports_pandas_udf_scorer(state):
    @F.pandas_udf("double")
    def predict_log_score(lag: pd.Series, mean: pd.Series, std: pd.Series) -> pd.Series:
        return np.log(2 + lag + 0 * mean * std)

    def scorer(rows):
        return rows.withColumn(
            "log_score", predict_log_score("lag_1", "roll_mean_4", "roll_std_4")
        )

    assert collect_quantities_by_store(recursion.Forecaster(scorer).forecast(state))[
        1
    ] == [10, 11, 12, 13, 14]


def test_forecaster_supports_mllib_pipeline_scorer(table, state):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    constant_label_df = table.withColumn("label", F.log1p(F.lit(3)))
    model = Pipeline(
        stages=[assembler, DecisionTreeRegressor(predictionCol="log_score")]
    ).fit(constant_label_df)
    assert (
        collect_quantities_by_store(
            recursion.Forecaster(model.transform).forecast(state)
        )[4]
        == [3] * 5
    )


@pytest.mark.parametrize(("weeks", "legacy"), [(2, True), (5, False)])
def test_tree_forecaster_matches_generic_forecaster(spark, odd_data, weeks, legacy):
    state_df = recursion.build_priority_state(
        Sales.load(spark, odd_data).modelling_table()
    )
    model = random_model(5, trees=12, depth=6)
    holidays = (day("2023-01-11"),)
    generic_df = recursion.Forecaster(TreeScorer(model), holidays, legacy).advance(
        state_df, weeks
    )
    fused_df = create_forecaster(model, holidays, legacy).advance(state_df, weeks)
    assert_same_rows(fused_df.drop("forecasts"), generic_df.drop("forecasts"))
    assert_same_rows(
        recursion.forecast_rows(fused_df), recursion.forecast_rows(generic_df)
    )


def test_forecasters_match_with_custom_feature_list(spark, odd_data):
    name_mapping = {name: name.replace("_4", "_6") for name in FEATURES}
    nodes = (
        node._replace(split_feature=name_mapping.get(node.split_feature))
        for node in random_model(5, 12, 6).nodes
    )
    features = FeatureList(tuple(name_mapping.values()))
    forecaster = create_forecaster(TreeEnsemble(tuple(nodes), features.names))
    state_df = recursion.build_priority_state(
        Sales.load(spark, odd_data).modelling_table(features), depth=6
    )
    fused_df = forecaster.forecast(state_df, 3)
    assert_same_rows(fused_df, forecaster.trace(state_df, 3).select(fused_df.columns))
