"""Edge-case tests for column expressions."""

import math
import statistics
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from shelfcast.functions import calendar, identifiers, metrics, units
from shelfcast.functions.rolling import rolling_statistics
from shelfcast.settings import HOLIDAYS
from shelfcast.sources.sinks import create_report_df
from tests.builders import FLOAT_UNSAFE_ID, MAX_ID, MIN_ID, day


def apply(spark, expression, data_type, inputs):
    return [
        row[0]
        for row in create_report_df(spark, zip(inputs), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_week_start_maps_sunday_to_previous_monday(spark):
    # The session time zone has a DST gap from 00:00 to 01:00 on 11 September.
    timestamps = [
        "2022-09-05",
        "2022-09-11 00:30",
        "2022-09-11 23:59:59.999999",
        "2022-09-12",
        "2022-01-01",
    ]
    weeks = apply(
        spark,
        calendar.week_start("x"),
        "timestamp_ntz",
        map(datetime.fromisoformat, timestamps),
    )
    assert weeks == [
        day("09-05"),
        day("09-05"),
        day("09-05"),
        day("09-12"),
        day("2021-12-27"),
    ]


def test_calendar_parts_follow_iso(spark):
    dates_df = create_report_df(
        spark, [(day("2023-01-01"),), (day("2023-01-02"),)], "x date"
    )
    assert dates_df.select(*calendar.calendar_parts("x").values()).collect() == [
        (1, 7, 52, 1),
        (2, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("holiday", "flag"),
    [("04-17", False), ("04-18", True), ("04-24", True), ("04-25", False)],
)
def test_holiday_flag_is_set_only_for_week_containing_holiday(spark, holiday, flag):
    assert apply(
        spark, calendar.holiday_flag("x", [day(holiday)]), "date", [day("04-18")]
    ) == [flag]


def test_default_holidays_flag_five_weeks_and_empty_list_flags_none(spark):
    weeks = calendar.list_week_starts(day("01-03"), 56)
    flags = apply(spark, calendar.holiday_flag("x", HOLIDAYS), "date", weeks)
    holiday_weeks = [week for week, flag in zip(weeks, flags, strict=True) if flag]
    assert holiday_weeks == [
        day("04-18"),
        day("09-05"),
        day("10-10"),
        day("10-31"),
        day("11-14"),
    ]
    assert not any(apply(spark, calendar.holiday_flag("x", []), "date", weeks))


def test_unit_price_falls_back_to_value_for_non_positive_quantity(spark):
    assert apply(
        spark, units.unit_price("18", "x"), "double", [4.0, 0.25, 0.0, -2.0]
    ) == [4.5, 72, 18, 18]


def test_log_scale_clips_at_zero_and_preserves_nulls(spark):
    assert apply(spark, units.log_units("x"), "double", [-3.0, 0.0, None, 1.0]) == [
        0,
        0,
        None,
        math.log(2),
    ]
    assert apply(
        spark, units.expected_units("x"), "double", [-1.0, 0.0, None, math.log(2)]
    ) == [0, 0, None, 1]


def test_round_units_rounds_half_to_even(spark):
    assert apply(
        spark, units.round_units("x"), "double", [0.5, 2.5, 3.5, -0.7, None]
    ) == [0, 2, 4, 0, None]


@pytest.mark.parametrize(
    "window",
    [[4.0, 0.0, 8.0, 4.0], [0.1] * 8, [1e12 + 1, 1e12 + 2, 1e12 + 4], [-3.0, 2.5]],
)
def test_rolling_statistics_match_standard_library(spark, window):
    columns = [f"x{n}" for n in range(len(window))]
    df = create_report_df(
        spark, [window], ", ".join(f"{name} double" for name in columns)
    )
    expected = (
        statistics.fmean(window),
        statistics.stdev(window),
        min(window),
        max(window),
    )
    assert tuple(
        df.select(*rolling_statistics(columns).values()).first()
    ) == pytest.approx(expected, rel=1e-12, abs=0)


def test_rolling_statistics_are_null_if_any_input_is_null(spark):
    df = create_report_df(spark, [(1.0, None, 2.0)], "a double, b double, c double")
    assert (
        df.select(*rolling_statistics(["a", "b", "c"]).values()).first() == (None,) * 4
    )


def test_error_metrics_aggregate_all_rows_and_preserve_sign_of_actuals(spark):
    df = create_report_df(spark, [(10, 8), (0, 1), (-2, 0), (8, 8)], "y int, p int")
    metric_exprs = [
        metric("y", "p")
        for metric in (metrics.wmape, metrics.bias, metrics.mean_absolute_error)
    ]
    assert df.select(*metric_exprs).first() == (0.25, 0.05, 1.25)
    assert df.filter("y = 0").select(*metric_exprs).first() == (None, None, 1)


def test_parse_id_is_lossless_and_returns_null_for_invalid_input(spark):
    valid = {
        f" {FLOAT_UNSAFE_ID}  ": FLOAT_UNSAFE_ID,
        str(MAX_ID): MAX_ID,
        str(MIN_ID): MIN_ID,
        "-007": -7,
    }
    invalid = [
        None,
        "",
        "-",
        "+1",
        "1.0",
        "1e3",
        "1\n",
        "\t1",
        "１",
        "1 1",
        str(MAX_ID + 1),
    ]
    assert apply(spark, identifiers.parse_id("x"), "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_require_id_raises_on_invalid_input_regardless_of_ansi_mode(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="not a 64-bit id: 12x"):
        apply(spark, identifiers.require_id("x"), "string", ["12", "12x"])
