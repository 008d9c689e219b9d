"""Tests for transforming raw transactions into features, using cases small enough to verify by hand."""

import math

import pytest

from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs.preparation import run_cleaning, write_holdout_matrix
from shelfcast.operators import features, selection
from shelfcast.operators.holdout import split_holdout, get_validation_rows
from shelfcast.operators.lines import get_complete_lines
from shelfcast.operators.panel import filter_to_week, weekly_panel
from shelfcast.settings import FEATURES, PANEL_KEYS, Calendar, ForecastOptions
from shelfcast.sources.sinks import create_report_df
from tests.builders import (
    PANEL_SCHEMA,
    day,
    make_four_series_panel,
    make_transaction,
    masters,
    series,
    transactions,
    values,
)

TRANSACTION_ROWS = [
    make_transaction("2022-08-29", 1, 10, 2.0, 20),
    make_transaction("2022-09-04", 1, 10, 3.0, 30),
    make_transaction("2022-09-11", 1, 10, 900.0, 9000),
    make_transaction("2022-09-12", 1, 10, 4.0, 44),
    make_transaction("2022-09-06", 1, 20, 7.0, 70),
    make_transaction("2022-08-31", 2, 10, 1.0, 9),
    make_transaction("2022-09-13", 9, 10, -2.0, -18),
    make_transaction("2022-09-14", 2, 20, None, 5),
    make_transaction("2022-01-01", 2, 20, 0.0, 3),
]


@pytest.fixture(scope="module")
def table(spark):
    return features.modelling_table(make_four_series_panel(spark))


def test_panel_aggregates_by_week_and_replaces_outlier_week(spark):
    assert values(
        weekly_panel(
            transactions(spark, *TRANSACTION_ROWS), masters(spark, [1, 2], [10, 20])
        )
    ) == [
        (day("2021-12-27"), 2, 20, 0, 3),
        (day("08-29"), 1, 10, 5, 50),
        (day("08-29"), 2, 10, 1, 9),
        (day("09-05"), 1, 10, 5, 50),
        (day("09-05"), 2, 10, 1, 9),
        (day("09-12"), 1, 10, 4, 44),
        (day("09-12"), 9, 10, -2, -18),
    ]


def test_outlier_week_is_configurable(spark):
    panel_df = weekly_panel(
        transactions(spark, *TRANSACTION_ROWS),
        masters(spark),
        outlier_week=day("09-12"),
    )
    assert values(
        filter_to_week(panel_df, day("09-12")), "store_id", "product_id", "qty"
    ) == [(1, 10, 900), (1, 20, 7)]


def test_duplicate_master_keys_multiply_sales(spark):
    panel_df = weekly_panel(
        transactions(spark, *TRANSACTION_ROWS),
        masters(spark, [1, 1, None, None], [10, 10, 10]),
    )
    assert values(
        filter_to_week(panel_df, day("09-12")), "store_id", "qty", "net_value"
    ) == [(1, 24, 264), (9, -6, -54)]


def test_net_value_is_summed_without_precision_loss(spark):
    transactions_df = transactions(
        spark,
        *[
            make_transaction("2022-01-03", 1, 1, 1.0, value)
            for value in (0.1, 0.2, 999999999999.99)
        ],
    )
    assert (
        weekly_panel(transactions_df, masters(spark)).first().net_value
        == 1000000000000.29
    )


def test_completeness_filter_does_not_treat_nan_as_null(spark):
    [valid_row] = get_complete_lines(
        transactions(spark, make_transaction("2022-01-03", 1, 1, math.nan, 0))
    ).collect()
    assert math.isnan(valid_row.quantity)


def test_cleaning_quarantines_incomplete_rows_with_all_columns(spark, tmp_path):
    invalid_row = (None, 1, None, *TRANSACTION_ROWS[0][3:])
    clean_df = run_cleaning(
        transactions(spark, *TRANSACTION_ROWS, invalid_row),
        str(tmp_path / "clean"),
        str(tmp_path / "bad"),
    )
    assert clean_df.count() == len(TRANSACTION_ROWS) - 1
    assert values(spark.read.parquet(str(tmp_path / "bad"))) == [
        (*invalid_row, ["transaction_date", "internal_product_id"]),
        (*TRANSACTION_ROWS[7], ["quantity"]),
    ]


def test_features_use_row_offsets_not_calendar_weeks(table):
    rounded_df = table.selectExpr("*", "round(roll_std_4, 6) AS std")
    columns = (
        "price_lag_1",
        "lag_1",
        "lag_2",
        "lag_4",
        "roll_mean_4",
        "std",
        "roll_min_4",
        "roll_max_4",
        "has_holiday",
    )
    assert values(rounded_df, "store_id", "week", "qty", *columns) == [
        (1, day("11-28"), 5, 14, 4, 3, 1, 2.5, 1.290994, 1, 4, False),
        (1, day("12-05"), 6, 15, 5, 4, 2, 3.5, 1.290994, 2, 5, False),
        (1, day("12-12"), 7, 16, 6, 5, 3, 4.5, 1.290994, 3, 6, False),
        (1, day("12-19"), 8, 17, 7, 6, 4, 5.5, 1.290994, 4, 7, False),
        (1, day("12-26"), 9, 18, 8, 7, 5, 6.5, 1.290994, 5, 8, False),
        (2, day("10-10"), 6, 5, 4, 8, 4, 4.0, 3.265986, 0, 8, True),
        (2, day("12-19"), 2, 5, 6, 4, 0, 4.5, 3.415650, 0, 8, False),
        (4, day("10-17"), 8, 2, 8, 8, 8, 8.0, 0.0, 8, 8, False),
    ]


def test_features_do_not_leak_current_or_future_sales(spark):
    def collect_features(quantities):
        panel_df = create_report_df(
            spark,
            series(1, 1, list_week_starts(day("01-03"), 9), quantities),
            PANEL_SCHEMA,
        )
        return values(features.modelling_table(panel_df), "week", *FEATURES)

    baseline = collect_features([3, 1, 4, 1, 5, 9, 2, 6, 5])
    perturbed = collect_features([3, 1, 4, 1, 5, 9, 200, 6, 5])
    assert [
        before == after for before, after in zip(baseline, perturbed, strict=True)
    ] == [True, True, True, False, False]


def test_series_keys_lags_and_window_are_configurable(spark):
    rows = [
        (week, "tea", float(qty))
        for qty, week in enumerate(list_week_starts(day("01-03"), 4))
    ]
    panel_df = create_report_df(
        spark,
        [*rows, (day("01-31"), None, 9.0)],
        "week date, category string, qty double",
    )
    features_df = features.with_lag_rolling_features(
        panel_df, keys=["category"], lags=[3], window=2
    )
    assert features_df.columns[3:] == [
        "lag_3",
        "roll_mean_2",
        "roll_std_2",
        "roll_min_2",
        "roll_max_2",
    ]
    expected = [
        (0, None, None),
        (1, None, None),
        (2, None, 0.5),
        (3, 0, 1.5),
        (9, None, None),
    ]
    assert values(features_df, "qty", "lag_3", "roll_mean_2") == expected
    with pytest.raises(ValueError, match="leak"):
        features.with_lag_rolling_features(panel_df, keys=["category"], lags=[0])


def test_first_price_lag_is_imputed_with_global_mean(spark):
    prices_df = features.impute_mean(
        features.with_prices(make_four_series_panel(spark)), "price_lag_1"
    )
    assert values(prices_df.filter("imputed"), "price_lag_1") == [(7.35,)] * 4


def test_holdout_spans_last_five_weeks(table):
    holdout = split_holdout(table)
    assert (holdout.cutoff, holdout.train_rows, holdout.valid_rows) == (
        day("11-28"),
        2,
        6,
    )
    assert values(get_validation_rows(table), *PANEL_KEYS) == values(
        holdout.valid, *PANEL_KEYS
    )


def test_holdout_matrix_is_partitioned_by_validation_flag(spark, table, tmp_path):
    write_holdout_matrix(table, str(tmp_path))
    assert [
        spark.read.parquet(f"{tmp_path}/is_valid={flag}").count()
        for flag in ("false", "true")
    ] == [2, 6]


def test_top_series_ranking_breaks_ties_by_lowest_id(table):
    assert values(
        selection.rank_top_series(selection.compute_series_totals(table), limit=2)
    ) == [(1, 10, 35, 1), (2, 20, 8, 2)]


def test_series_totals_filter_by_first_month_and_year(table):
    assert values(selection.compute_series_totals(table, first_month=12)) == [
        (1, 10, 30),
        (2, 20, 2),
    ]
    assert selection.compute_series_totals(table, year=2021).isEmpty()


def test_weeks_must_start_on_monday():
    with pytest.raises(ValueError, match="Sunday"):
        Calendar(outlier_week=day("09-11"))
    with pytest.raises(ValueError, match="Sunday"):
        ForecastOptions(first_week=day("2023-01-01"))
