"""Price, calendar, holiday, lag and rolling features for the weekly panel.

All windows are partitioned by series, which has at most one row per week, and share a single shuffle and sort.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_parts, holiday_flag, week_start
from shelfcast.functions.rolling import history_features, rolling_statistics
from shelfcast.functions.units import unit_price
from shelfcast.operators.joins import Lookup
from shelfcast.operators.panel import latest_week
from shelfcast.settings import (
    HOLIDAYS,
    LAGS,
    PANEL_KEYS,
    ROLLING_WINDOW_ROWS,
    SERIES_KEYS,
    FeatureList,
)
from shelfcast.sources.scratch import materialize

# The longest lag covers the whole rolling window, so it is the last feature to become non-null.
WARMUP_ROWS = max(LAGS)
HAS_FULL_HISTORY = f"lag_{WARMUP_ROWS} IS NOT NULL"
# Target number of rows per task after gap filling.
FILLED_ROWS_PER_TASK = 1_000_000


def series_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by week."""
    return Window.partitionBy(*keys).orderBy("week")


def with_prices(panel: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``price_lag_1``, the unit price of the series' previous row."""
    # Repartition for the window first, so the derived column is not shuffled.
    priced = panel.repartition(*SERIES_KEYS).withColumn("unit_price", unit_price())
    return priced.withColumn("price_lag_1", F.lag("unit_price").over(series_window()))


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a column with its mean over all series, and flag those rows as ``imputed``."""
    mean = df.select(F.avg(column)).scalar()
    return df.withColumns(
        {"imputed": F.isnull(column), column: F.coalesce(column, mean)}
    )


def with_lag_rolling_features(
    panel: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    lags: Sequence[int] = LAGS,
    window: int = ROLLING_WINDOW_ROWS,
) -> DataFrame:
    """Add ``lag_<n>`` for each lag, and rolling statistics of ``qty`` over the ``window`` preceding rows.

    Both are measured in rows, not calendar weeks, and are null until the series has enough history.
    """
    if any(lag < 1 for lag in lags):
        raise ValueError(
            "lags must be at least 1, or the target would leak into its own features"
        )
    window_spec = series_window(keys)
    rolling_lags = range(1, window + 1)
    lagged = panel.withColumns(
        {
            f"lag_{n}": F.lag("qty", n).over(window_spec)
            for n in sorted({*lags, *rolling_lags})
        }
    )
    statistics = rolling_statistics([f"lag_{n}" for n in rolling_lags])
    return lagged.withColumns(statistics).drop(
        *(f"lag_{n}" for n in rolling_lags if n not in lags)
    )


def with_calendar(panel: DataFrame, holidays: Iterable[date] = HOLIDAYS) -> DataFrame:
    """Add calendar features based on the week's Monday, and ``has_holiday``."""
    return panel.withColumns(
        {**calendar_parts("week"), "has_holiday": holiday_flag("week", holidays)}
    )


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop each series' warm-up rows, whose features are incomplete. Short series are dropped entirely."""
    return df.filter(HAS_FULL_HISTORY)


def modelling_table(
    panel: DataFrame,
    holidays: Iterable[date] = HOLIDAYS,
    features: FeatureList = FeatureList(),
    materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the input for training and forecasting: the panel with the requested features and no nulls.

    ``price_lag_1`` is always included because it is part of the forecast state. Pass ``materialize_fn`` if the table is
    read repeatedly. Only the lag features are materialized; the others are cheaper to recompute than to write.
    """
    lags = {
        f"lag_{n}": F.lag("qty", n).over(series_window())
        for n in range(1, features.depth + 1)
    }
    lagged = (
        with_prices(panel).withColumns(lags).filter(f"lag_{features.depth} IS NOT NULL")
    )
    if materialize_fn is not None:
        materialized = materialize_fn(
            lagged.select(*PANEL_KEYS, "qty", "net_value", "price_lag_1", *lags)
        )
        lagged = materialized.withColumn("unit_price", unit_price())
    features_df = with_calendar(
        lagged.withColumns(history_features(list(lags), features)), holidays
    )
    feature_names = dict.fromkeys([*features.names, "price_lag_1"])
    return features_df.selectExpr(
        *PANEL_KEYS, "qty", "net_value", "unit_price", *feature_names
    )


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in numeric columns with 0. Unlike ``fillna``, this preserves NaN so it can be detected."""
    return df.withColumns({name: F.zeroifnull(name) for name in columns})


def fill_missing_weeks(panel: DataFrame, through: date | None = None) -> DataFrame:
    """Fill gaps in each series from its first week to the panel's latest, or to the later week ``through``.

    Added rows have ``qty`` 0 and are flagged as ``filled``. Each row is exploded to cover the gap after it, which
    avoids a join with a calendar table.
    """
    sales = materialize(panel.select(*PANEL_KEYS, "qty"))
    last_week = latest_week(sales).scalar() if through is None else F.lit(through)
    gap_end = F.coalesce(F.date_sub(F.lead("week").over(series_window()), 7), last_week)
    spans = _repartition_for_gap_fill(sales, through).withColumn("gap_end", gap_end)
    weeks = spans.selectExpr(
        "*", "explode(sequence(0, datediff(gap_end, week), 7)) AS days"
    )
    return weeks.selectExpr(
        "date_add(week, days) AS week",
        *SERIES_KEYS,
        "if(days = 0, qty, 0) AS qty",
        "days > 0 AS filled",
    )


def _repartition_for_gap_fill(sales: DataFrame, through: date | None) -> DataFrame:
    """Repartition by estimated output size: Spark sizes tasks by input, but sparse series expand before the sort."""
    num_weeks = (
        F.datediff(F.max("week") if through is None else F.lit(through), F.min("week"))
        / 7
        + 1
    )
    output_rows = (
        sales.select(
            num_weeks * F.approx_count_distinct(F.xxhash64(*SERIES_KEYS))
        ).first()[0]
        or 0
    )
    if output_rows <= FILLED_ROWS_PER_TASK:
        return sales
    num_tasks = max(
        math.ceil(output_rows / FILLED_ROWS_PER_TASK),
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    return sales.repartition(num_tasks, *SERIES_KEYS)


def with_local_holidays(
    panel: DataFrame, stores: DataFrame, local_holidays: DataFrame
) -> DataFrame:
    """Add the number of distinct regional holidays for each row's store and week.

    A store observes the holidays of every region it is listed under. Regions are matched without normalization.
    """
    regions = stores.selectExpr("pdv AS store_id", "sales_region").dropna().distinct()
    holiday_lookup = Lookup(
        local_holidays.select("sales_region", "holiday_date").dropna().distinct(),
        "sales_region",
    )
    holiday_counts = (
        holiday_lookup.attach(regions, spread_by=["store_id"])
        .filter("holiday_date IS NOT NULL")
        .groupBy(week_start("holiday_date").alias("week"), "store_id")
        .agg(
            F.expr(
                "bit_count(bit_or(shiftleft(1, weekday(holiday_date)))) AS holiday_days"
            )
        )
    )
    joined = Lookup(holiday_counts, "week", "store_id").attach(panel)
    return joined.selectExpr(
        *panel.columns,
        "coalesce(holiday_days, 0) AS local_holiday_days",
        "holiday_days IS NOT NULL AS has_local_holiday",
    )
