"""Forecast timelines: recent history followed by placeholder rows for future weeks, for planners to fill in."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import in_weeks_before, list_week_starts
from shelfcast.operators.features import series_window
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.selection import (
    in_ranking_period,
    select_priority_series,
    compute_series_totals,
)
from shelfcast.settings import (
    FIRST_FORECAST_WEEK,
    HISTORY_WEEKS,
    HORIZON_WEEKS,
    PANEL_KEYS,
    ForecastOptions,
)
from shelfcast.sources.scratch import materialize


def get_seed_history(
    table: DataFrame, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return the modelling rows for the four calendar weeks before the forecast, excluding any later sales."""
    return table.filter(in_weeks_before("week", first_week, HISTORY_WEEKS))


def build_future_grid(
    series: DataFrame,
    first_week: date = FIRST_FORECAST_WEEK,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Explode each series into one row per forecast ``week``."""
    return series.select(
        F.explode(F.lit(list_week_starts(first_week, horizon))).alias("week"), "*"
    )


def extend_timeline(history: DataFrame, grid: DataFrame) -> DataFrame:
    """Append the future weeks to the history, flagged by ``is_future`` and with nulls for missing columns."""
    future = grid.withColumn("is_future", F.lit(True))
    return history.withColumn("is_future", F.lit(False)).unionByName(
        future, allowMissingColumns=True
    )


def build_priority_timeline(
    table: DataFrame, options: ForecastOptions = ForecastOptions()
) -> DataFrame:
    """Combine the recent history of all series with the forecast weeks of the best-selling series."""
    is_history = in_weeks_before("week", options.first_week, HISTORY_WEEKS)
    recent = materialize(table.filter(in_ranking_period(options) | is_history))
    totals = compute_series_totals(
        recent.filter(in_ranking_period(options)), first_month=1
    )
    series = select_priority_series(totals, options.series_limit)
    grid = build_future_grid(series, options.first_week, options.horizon)
    return extend_timeline(get_seed_history(recent, options.first_week), grid)


def forward_fill(timeline: DataFrame, column: str) -> DataFrame:
    """Forward-fill nulls in ``column`` with the last non-null value within each series."""
    expanding_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return timeline.withColumn(
        column, F.last(column, ignorenulls=True).over(expanding_window)
    )


def with_timeline_row_number(timeline: DataFrame) -> DataFrame:
    """Add ``row_no``, ordered by week, store and product, since output files do not preserve row order."""
    return with_row_number(timeline, PANEL_KEYS, "row_no")
