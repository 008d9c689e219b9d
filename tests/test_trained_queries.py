"""Training queries have no single correct result, so they are validated by their accuracy on holdout weeks."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.ensemble import load_exported_model
from shelfcast.plans import evaluation_sql, forecasts_sql, preparation_sql
from shelfcast.plans.catalog import all_queries
from shelfcast.plans.defaults import BUDGET_ENV_VAR
from shelfcast.settings import FEATURES, PANEL_KEYS, SERIES_KEYS
from tests.comparison import run_queries, run_sql

KEYS = list(PANEL_KEYS)


@pytest.fixture(scope="module")
def table(medium_data):
    return (
        run_sql(preparation_sql.HOLDOUT_ROWS, medium_data)
        .to_pandas()
        .sort_values(KEYS, ignore_index=True)
    )


@pytest.fixture(scope="module")
def train(table):
    return table[~table.is_valid]


@pytest.fixture(scope="module")
def valid(table):
    return table[table.is_valid].reset_index(drop=True)


@pytest.fixture(scope="module")
def baseline_mae(train, valid):
    return (valid.label - train.label.median()).abs().mean()


@pytest.fixture(scope="module")
def baseline_wmape(train, valid):
    return (valid.qty - train.qty.median()).abs().sum() / valid.qty.abs().sum()


def get_query_name(test_item):
    return test_item.name.removeprefix("test_")


@pytest.fixture(scope="module")
def results(request, spark, medium_data):
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(BUDGET_ENV_VAR, "trials=3,trees=10,patience=3")
        return run_queries(
            spark,
            [all_queries()[get_query_name(item)] for item in test_items],
            medium_data,
        )


@pytest.fixture
def result(request, results):
    """Return the output of the query that the current test is named after."""
    return results[get_query_name(request.node)].result().to_pandas()


def align_result(result, expected_df):
    """Sort the result into the key order of ``expected_df`` and assert that all shared columns match."""
    result = result.sort_values(KEYS, ignore_index=True)
    shared_columns = result.columns.intersection(expected_df.columns)
    pd.testing.assert_frame_equal(result[shared_columns], expected_df[shared_columns])
    return result


def compute_rank_correlation(left, right):
    return left.rank().corr(right.rank())


def test_training_job(result, valid, baseline_mae):
    result = align_result(result, valid)
    assert (result.label - result.holdout_score).abs().mean() <= 0.8 * baseline_mae
    assert (result.label - result.final_score).abs().mean() <= 0.8 * baseline_mae


def test_tune_model(result, train, valid, baseline_wmape):
    assert list(result.trial_no) == [1, 2, 3]
    [best_trial] = result[result.is_best].itertuples()
    assert (
        best_trial.wmape
        == result.wmape.min()
        < baseline_wmape
        == pytest.approx(best_trial.baseline_wmape)
    )
    assert (best_trial.train_rows, best_trial.valid_rows) == (len(train), len(valid))


def test_adaptive_search(result, baseline_wmape):
    [best_trial] = result[result.is_best].itertuples()
    assert best_trial.wmape == result[~result.abandoned].wmape.min() < baseline_wmape


def test_fit_early_stopping(result, baseline_mae):
    [best_round] = result[result.is_best].itertuples()
    assert list(result.round_no) == list(
        range(
            1, min(best_round.round_no + best_round.patience, best_round.tree_limit) + 1
        )
    )
    assert best_round.log_mae == result.log_mae.min() <= 0.8 * baseline_mae
    assert best_round.log_mae < result.log_mae[0]
    assert best_round.baseline_mae == pytest.approx(baseline_mae)


def test_fit_final_model(result, table):
    result = align_result(result, table)
    assert result.log_score.equals(result.reloaded_score)
    assert (result.label - result.log_score).abs().mean() <= 0.8 * (
        table.label - table.label.median()
    ).abs().mean()
    assert (
        result.groupby([table[name] for name in FEATURES]).log_score.nunique().max()
        == 1
    )


def test_category_models(result, train, valid, baseline_mae):
    result = align_result(result, valid)
    assert (result.label - result.log_score).abs().mean() <= 0.8 * baseline_mae
    assert set(result[result.model_scope == "global"].train_rows) == {len(train)}
    assert (
        result[result.model_scope == "category"]
        .train_rows.between(500, len(train) - 1)
        .all()
    )


def test_feature_importance(result, valid):
    result = result.set_index("feature")
    assert sorted(result.index) == sorted(FEATURES)
    assert set(result.valid_rows) == {len(valid)}
    assert result.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert result.importance["day_of_week"] == 0
    assert result.importance.idxmax().startswith(("lag_", "roll_"))


def test_quantile_model(result, train, valid):
    result = align_result(result, valid)

    def pinball_loss(quantile, score):
        return np.maximum(
            quantile * (valid.label - score), (1 - quantile) * (score - valid.label)
        ).mean()

    assert (
        (result.score_p10 <= result.score_p50) & (result.score_p50 <= result.score_p90)
    ).all()
    assert 0.7 <= result.label.between(result.score_p10, result.score_p90).mean() <= 0.9
    for quantile, score in (
        (0.1, result.score_p10),
        (0.5, result.score_p50),
        (0.9, result.score_p90),
    ):
        assert pinball_loss(quantile, score) < pinball_loss(
            quantile, train.label.quantile(quantile)
        )


def test_model_promotion(result, medium_data, valid, baseline_wmape):
    scored_df = run_sql(evaluation_sql.SCORE_ROWS, medium_data).to_pandas()
    current_predictions_df = scored_df.rename(columns={"predicted_qty": "current_qty"})
    result = align_result(result, valid[KEYS].merge(current_predictions_df))
    new_error, current_error = (
        (result.qty - result[name]).abs().sum() for name in ("new_qty", "current_qty")
    )
    assert set(result.promoted) == {new_error < current_error}
    assert new_error / result.qty.abs().sum() < baseline_wmape


def test_refit_backtest(result, table):
    result = result.sort_values("step")
    for origin, forecast_df in result.groupby("origin"):
        train_df = table[table.week < origin]
        recent_qty = (
            train_df[train_df.week >= origin - pd.Timedelta(weeks=4)]
            .groupby(list(SERIES_KEYS))
            .qty
        )
        first_step_df = forecast_df[forecast_df.step == 1].join(
            recent_qty.agg(["size", "mean", "last"]), on=list(SERIES_KEYS)
        )
        assert (len(forecast_df), set(forecast_df.train_rows)) == (
            5 * len(recent_qty),
            {len(train_df)},
        )
        assert first_step_df.lag_1.equals(first_step_df["last"])
        full_window_df = first_step_df[first_step_df["size"] == 4]
        assert (
            compute_rank_correlation(full_window_df.quantity, full_window_df["mean"])
            > 0.7
        )


def test_forecast_job(result, medium_data):
    result = result.sort_values("week_number")
    features_df = run_sql(forecasts_sql.STEP_FEATURES, medium_data).to_pandas()
    assert len(result) == 5 * len(features_df)
    assert (result.quantity == np.rint(np.expm1(result.log_score)).clip(0)).all()
    assert (result.lag_1 == result.groupby(list(SERIES_KEYS)).quantity.shift())[
        result.week_number > 1
    ].all()
    first_step_df = result[result.week_number == 1].merge(
        features_df, on=[*SERIES_KEYS, "lag_1"]
    )
    assert len(first_step_df) == len(features_df)
    full_window_df = first_step_df[first_step_df.roll_max_4 > 0]
    assert (
        compute_rank_correlation(full_window_df.log_score, full_window_df.roll_mean_4)
        > 0.7
    )


def test_train_forecast_restart(result, medium_data):
    features_df = run_sql(forecasts_sql.STEP_FEATURES, medium_data).to_pandas()
    assert len(result) == 5 * len(features_df)
    assert result.quantity.equals(result.straight_quantity)
    first_step_df = result[result.week_number == 1].merge(
        features_df, on=list(SERIES_KEYS), validate="one_to_one"
    )
    assert first_step_df.groupby(list(FEATURES)).quantity.nunique().max() == 1
    full_window_df = first_step_df[first_step_df.roll_max_4 > 0]
    assert (
        compute_rank_correlation(full_window_df.quantity, full_window_df.roll_mean_4)
        > 0.7
    )


def test_feature_list_job(result, medium_data):
    panel_df = (
        run_sql(preparation_sql.PANEL_FEATURES, medium_data)
        .to_pandas()
        .sort_values("week")
    )
    train_df = panel_df[panel_df.groupby(list(SERIES_KEYS)).cumcount() >= 6]
    seed_groups = train_df[
        train_df.week.astype(str).between("2022-11-21", "2022-12-26")
    ].groupby(list(SERIES_KEYS))
    histories = seed_groups.qty.agg(list).to_dict()
    prices = seed_groups.price_lag_1.last().to_dict()
    assert set(result.train_rows) == {len(train_df)}
    assert len(result) == 5 * run_sql(forecasts_sql.STEP_FEATURES, medium_data).num_rows
    for row in result.sort_values("week").itertuples():
        history = histories.setdefault((row.store_id, row.product_id), [])
        padded = [0, 0, 0, *history]
        window = history[-6:] if len(history) >= 6 else [0, 0]
        expected = (
            row.week.month,
            padded[-1],
            padded[-3],
            np.mean(window),
            np.std(window, ddof=1),
        )
        assert (
            row.month,
            row.lag_1,
            row.lag_3,
            row.roll_mean_6,
            row.roll_std_6,
        ) == pytest.approx(expected, abs=1e-9)
        assert row.price_lag_1 == pytest.approx(
            prices.get((row.store_id, row.product_id), 0)
        )
        history.append(row.quantity)
    full_window_df = result[
        (result.week == result.week.min()) & (result.roll_mean_6 > 0)
    ]
    assert (
        compute_rank_correlation(full_window_df.log_score, full_window_df.roll_mean_6)
        > 0.7
    )


def test_sale_probability_model(result, medium_data):
    panel_df = run_sql(preparation_sql.WEEKLY_PANEL, medium_data).to_pandas()
    origin = result.week.min()
    history_by_series = (
        panel_df[panel_df.week < origin]
        .eval("sells = qty > 0")
        .groupby(list(SERIES_KEYS))
    )
    first_step_df = result[result.step == 1].sort_values(list(SERIES_KEYS))
    assert list(first_step_df.selling_weeks) == list(history_by_series.sells.sum())
    assert list(first_step_df.history_weeks) == [
        (origin - week).days // 7 for week in history_by_series.week.min()
    ]
    assert list(result.sold) == list(
        result.merge(panel_df, how="left", on=KEYS).qty > 0
    )
    base_rate = result.sold.mean()
    assert (
        len(result) == 5 * len(first_step_df)
        and abs(result.probability.mean() - base_rate) < 0.05
    )
    assert ((result.probability - result.sold) ** 2).mean() <= 0.9 * base_rate * (
        1 - base_rate
    )


def test_stream_model_refresh(result, medium_data):
    closed_week_sql = "SELECT date_trunc('week', max(loaded_at) - INTERVAL 14 DAY)::DATE AS week FROM pos_transactions"
    assert set(result.model_name) == {
        f"through-{run_sql(closed_week_sql, medium_data)['week'][0]}"
    }
    full_window_df = result[result.roll_mean_4 > 0]
    assert (
        compute_rank_correlation(full_window_df.quantity, full_window_df.roll_mean_4)
        > 0.7
    )
