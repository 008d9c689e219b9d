"""Tests for forecasting job outputs, reruns, recovery from interruptions and input validation."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import ModelNotFoundError, OptionError, ShelfcastError
from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs import forecasting, resumable
from shelfcast.jobs.backtests import run_backtest_with_refits
from shelfcast.jobs.cycle import WeeklyCycle
from shelfcast.jobs.sales import Sales, SalesPaths
from shelfcast.models import boosting
from shelfcast.models.occurrence import predict_sale_probabilities
from shelfcast.operators.recursion import build_priority_state
from shelfcast.settings import SERIES_KEYS, FeatureList, ForecastOptions
from shelfcast.sources.files import Journal
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import MODEL_NODES, SCORE_LOG
from tests.builders import day, random_model, values
from tests.comparison import assert_same_rows

MODEL = random_model(1, trees=6, depth=5)


@pytest.fixture
def paths(odd_data):
    return SalesPaths.under(odd_data)


def test_missing_model_raises_without_writing_output(spark, paths, odd_data, tmp_path):
    with pytest.raises(ModelNotFoundError, match="run the training job first"):
        forecasting.run_forecast(spark, paths, f"{tmp_path}/model", f"{tmp_path}/out")
    with pytest.raises(ModelNotFoundError, match="retired"):
        forecasting.run_exported_model_forecast(
            spark, paths, MODEL_NODES.path_in(odd_data), "retired", f"{tmp_path}/out"
        )
    assert not list(tmp_path.iterdir())


def test_republishing_overwrites_only_matching_run(spark, odd_data, tmp_path):
    score_log_df = SCORE_LOG.load(spark, odd_data)
    other_runs_filter = "run_week != DATE '2022-10-17'"
    rows_before = values(
        forecasting.publish_runs(score_log_df, str(tmp_path)).filter(other_runs_filter)
    )
    rerun_df = score_log_df.filter(f"NOT {other_runs_filter} AND pdv = 0").withColumn(
        "log_score", F.lit(0.0)
    )
    published_df = forecasting.publish_runs(rerun_df, str(tmp_path))
    assert values(published_df.filter(other_runs_filter)) == rows_before
    assert set(
        values(published_df.filter(f"NOT {other_runs_filter}"), "store_id", "quantity")
    ) == {(0, 0)}


def test_run_resumes_after_interruption_at_each_stage_without_repeating_work(
    spark, paths, tmp_path, monkeypatch
):
    original_append, attempts = Journal.append, []

    def flaky_append(journal, record):
        attempts.append(record)
        if len(attempts) % 2:
            raise KeyboardInterrupt
        original_append(journal, record)

    estimator_spy = Mock(wraps=boosting.boosting_estimator)
    monkeypatch.setattr(boosting, "boosting_estimator", estimator_spy)
    monkeypatch.setattr(Journal, "append", flaky_append)
    options = ForecastOptions(horizon=2)
    job = resumable.ResumableRun(spark, paths, f"{tmp_path}/work", options, trees=2)
    for _ in ("purpose", "table", "trees", "model", "week 1", "week 2"):
        with pytest.raises(KeyboardInterrupt):
            job.run(f"{tmp_path}/out")
        assert not (tmp_path / "out").exists()
    resumed_df = job.run(f"{tmp_path}/out")
    assert (len(attempts), estimator_spy.call_count) == (12, 2)
    baseline_run = forecasting.run_forecast(
        spark, paths, f"{tmp_path}/work/model", f"{tmp_path}/straight", options
    )
    assert values(resumed_df) == values(baseline_run.delivered)


def test_backtest_does_not_leak_sales_on_or_after_origin(spark, odd_data, tmp_path):
    sales = Sales.load(spark, odd_data)
    origin = day("10-31")
    perturbed_qty = F.expr(
        f"if(transaction_date >= DATE '{origin}', 3 * quantity + 1, quantity)"
    )
    perturbed_sales = Sales(
        sales.transactions.withColumn("quantity", perturbed_qty), sales.masters
    )
    baseline_df = run_backtest_with_refits(
        sales, [origin, day("2020-01-06")], f"{tmp_path}/usual", trees=2
    )
    all_origins_df = run_backtest_with_refits(
        perturbed_sales, [origin, day("11-28")], f"{tmp_path}/other", trees=2
    )
    perturbed_df = all_origins_df.filter(F.col("origin") == origin)
    assert values(baseline_df, *SERIES_KEYS, "step", "log_score") == values(
        perturbed_df, *SERIES_KEYS, "step", "log_score"
    )
    assert values(baseline_df, "actual_qty") != values(perturbed_df, "actual_qty")
    accuracy_df = spark.read.parquet(f"{tmp_path}/usual/accuracy")
    assert values(accuracy_df, "origin", "step") == [
        (origin, step) for step in range(1, 6)
    ]


def test_completed_run_rejects_different_inputs_or_model(
    spark, paths, small_data, tmp_path
):
    def run_job(input_paths, model, output_dir):
        job = resumable.ResumableRun(
            spark,
            input_paths,
            f"{tmp_path}/work",
            ForecastOptions(horizon=1),
            model=model,
        )
        job.run(f"{tmp_path}/{output_dir}")

    run_job(paths, MODEL, "first")
    with pytest.raises(ShelfcastError, match="other inputs"):
        run_job(SalesPaths.under(small_data), MODEL, "second")
    with pytest.raises(ShelfcastError, match="another model"):
        run_job(paths, random_model(2, trees=6, depth=5), "second")
    assert not (tmp_path / "second").exists()


def test_requested_series_match_standard_forecast_in_legacy_mode(
    spark, odd_data, tmp_path
):
    def scorer(df):
        return df.withColumn(
            "log_score", F.expr("log1p(day_of_month + 100 * abs(price_lag_1))")
        )

    sales = Sales.load(spark, odd_data)
    options = ForecastOptions(horizon=1, legacy=True)
    expected_df = forecasting.generate_and_write_forecast(
        sales, scorer, f"{tmp_path}/best", options
    ).delivered
    requests_df = expected_df.selectExpr(
        "string(store_id) AS pdv_text", "string(product_id) AS produto_text"
    )
    actual_df = forecasting.forecast_requested_series(
        sales, requests_df, scorer, f"{tmp_path}/a", f"{tmp_path}/b", options
    )
    assert values(actual_df.drop("history_rows")) == values(expected_df)


def test_series_ranking_respects_year_filter(spark):
    rows = [(day("2021-11-01"), 1, 1, 90.0, 2.0), (day("11-07"), 2, 1, 5.0, 2.0)]
    df = spark.createDataFrame(
        rows,
        "week date, store_id long, product_id long, qty double, price_lag_1 double",
    )
    for year, expected_store_id in ((None, 1), (2022, 2)):
        state_df = build_priority_state(df, ForecastOptions(series_limit=1, year=year))
        assert values(state_df, "store_id") == [(expected_store_id,)]


@pytest.mark.parametrize(
    "names", [("lag_1", "weather"), ("lag_0",), ("roll_std_1",), ("month", "month"), ()]
)
def test_rejects_invalid_feature_list(names):
    with pytest.raises(OptionError, match="feature"):
        FeatureList(names)


def test_weekly_rerun_is_idempotent_and_rejects_different_inputs(
    spark, paths, small_data, tmp_path
):
    cycle = WeeklyCycle(spark, paths, f"{tmp_path}/state", f"{tmp_path}/runs")
    cycle.run(MODEL, day("10-03"))
    published_rows = values(cycle.run(MODEL, day("12-26")).published)
    rerun = cycle.run(MODEL, day("10-03"))
    assert values(rerun.published) == published_rows
    assert 0 < rerun.row_count == 5 * rerun.series_count < len(published_rows)
    with pytest.raises(ShelfcastError, match="cannot follow"):
        cycle.run(MODEL, day("11-07"))
    with pytest.raises(ShelfcastError, match="other inputs"):
        WeeklyCycle(
            spark, SalesPaths.under(small_data), cycle.state_folder, cycle.output_path
        ).run(MODEL, day("12-26"))


def test_sale_probabilities_do_not_leak_sales_on_or_after_origin(spark, odd_data):
    panel_df = materialize(Sales.load(spark, odd_data).panel())
    origin = day("10-31")
    full_df, truncated_df = (
        predict_sale_probabilities(df, origin, 2)
        for df in (panel_df, panel_df.filter(F.col("week") < origin))
    )
    assert_same_rows(full_df.drop("sold"), truncated_df.drop("sold"))
