"""The weekly panel: one row per week and store-product series that had sales lines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lines import aggregate_weekly_sales, cast_net_value_to_double
from shelfcast.operators.masters import MasterTables
from shelfcast.settings import OUTLIER_WEEK, PANEL_KEYS, require_monday


def filter_to_week(panel: DataFrame, week: date) -> DataFrame:
    """Return the rows for the given week."""
    return panel.filter(f"week = DATE '{week}'")


def exclude_week(panel: DataFrame, week: date | None) -> DataFrame:
    """Filter out the given week, or return all rows if ``week`` is None."""
    return panel if week is None else panel.filter(f"week != DATE '{week}'")


def latest_week(panel: DataFrame) -> DataFrame:
    """Return a single row with the ``latest_week`` across all series, which is null for an empty panel."""
    return panel.selectExpr("max(week) AS latest_week")


def replace_outlier_week(
    panel: DataFrame, outlier_week: date = OUTLIER_WEEK
) -> DataFrame:
    """Replace the outlier week with a copy of the previous week.

    A series with sales in only one of the two weeks loses or gains a row. Rows are copied with ``explode``, so the
    panel is computed once rather than once for each side of a union.
    """
    require_monday(outlier_week, "outlier_week")
    previous_week = outlier_week - timedelta(weeks=1)
    weeks = F.expr(
        f"explode(if(week = DATE '{previous_week}', array(week, DATE '{outlier_week}'), array(week)))"
    )
    return exclude_week(panel, outlier_week).withColumn("week", weeks)


def build_weekly_panel(
    transactions: DataFrame,
    masters: MasterTables,
    outlier_week: date | None = OUTLIER_WEEK,
) -> DataFrame:
    """Build the weekly panel with ``net_value`` as a decimal. Panels from separate batches can be summed exactly."""
    return build_panel_from_totals(
        aggregate_weekly_sales(transactions), masters, outlier_week
    )


def build_panel_from_totals(
    totals: DataFrame, masters: MasterTables, outlier_week: date | None = OUTLIER_WEEK
) -> DataFrame:
    """Like ``build_weekly_panel``, for lines already aggregated per week and series."""
    weekly = masters.with_copies(totals)
    panel = weekly.selectExpr(
        *PANEL_KEYS, "qty * copies AS qty", "net_value * copies AS net_value"
    )
    return panel if outlier_week is None else replace_outlier_week(panel, outlier_week)


def weekly_panel(
    transactions: DataFrame,
    masters: MasterTables,
    outlier_week: date | None = OUTLIER_WEEK,
) -> DataFrame:
    """Return weekly ``qty`` and ``net_value`` per series, replacing ``outlier_week`` unless it is None.

    Each line is counted once per combination of matching store and product records, as it would be after a join to
    both master tables. Weeks without sales lines are omitted.
    """
    return cast_net_value_to_double(
        build_weekly_panel(transactions, masters, outlier_week)
    )
