"""Recursive forecasting, where each week's rounded prediction feeds the next week's features.

Each series is represented by a single *state* row:

- ``week``, the next week to forecast, and ``step``, its 1-based position in the horizon;
- ``recent_1``, ``recent_2`` and so on, the lagged quantities required by the features, null where missing;
- ``price_lag_1``, which is constant over the horizon.

Advancing a week is therefore a projection. A forecast of any length needs no shuffle, join or window beyond
those that built the state. Other state columns, such as a scenario, are passed through.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_parts, holiday_flag
from shelfcast.functions.identifiers import require_id
from shelfcast.functions.rolling import history_features
from shelfcast.functions.units import forecast_units
from shelfcast.operators.ordering import filter_top_n
from shelfcast.operators.selection import in_ranking_period
from shelfcast.settings import (
    FIRST_FORECAST_WEEK,
    HISTORY_WEEKS,
    HOLIDAYS,
    HORIZON_WEEKS,
    SERIES_KEYS,
    FeatureList,
    ForecastOptions,
    require_monday,
)
from shelfcast.sources.scratch import materialize

# Adds ``log_score``, the predicted ln(1 + units), to a feature DataFrame and preserves its columns.
Scorer = Callable[[DataFrame], DataFrame]


def get_lag_columns(depth: int) -> list[str]:
    """Return the names of the state's lagged quantity columns, newest first."""
    return [f"recent_{n}" for n in range(1, depth + 1)]


def build_priority_state(
    table: DataFrame,
    options: ForecastOptions = ForecastOptions(),
    depth: int = HISTORY_WEEKS,
) -> DataFrame:
    """Build the initial state of the best-selling series from their last ``depth`` weeks.

    A single materialized aggregation computes each series' sales total and history, so selection needs no join.
    """
    ranking_filter = in_ranking_period(options)
    filtered = table.withColumn("origin", F.lit(options.first_week)).filter(
        ranking_filter | F.expr(_in_history_window(depth))
    )
    summary = materialize(
        _summarise_history(
            filtered,
            depth,
            F.sum(F.when(ranking_filter, F.col("qty"))).alias("total_qty"),
        )
    )
    selected = filter_top_n(
        summary.filter("total_qty IS NOT NULL"),
        "total_qty",
        SERIES_KEYS,
        options.series_limit,
    )
    return _build_initial_state(
        _with_legacy_price(selected, summary) if options.legacy else selected, depth
    )


def build_series_state(
    table: DataFrame,
    series: DataFrame,
    first_week: date = FIRST_FORECAST_WEEK,
    depth: int = HISTORY_WEEKS,
    legacy: bool = False,
) -> DataFrame:
    """Build the initial state and ``history_rows`` count for the given distinct series, even those without sales."""
    require_monday(first_week, "first_week")
    origin = F.lit(first_week)
    summary = _summarise_history(
        table.withColumn("origin", origin).filter(_in_history_window(depth)), depth
    )
    requested = (
        series.select(*SERIES_KEYS)
        .join(summary, list(SERIES_KEYS), "left")
        .withColumn("origin", origin)
    )
    priced = _with_legacy_price(requested, summary) if legacy else requested
    return _build_initial_state(
        priced, depth, "coalesce(array_size(history), 0) AS history_rows"
    )


def build_backtest_state(
    table: DataFrame, origins: Sequence[date], depth: int = HISTORY_WEEKS
) -> DataFrame:
    """Build the initial state at each backtest ``origin`` for every series with history at that time."""
    for origin in origins:
        require_monday(origin, "an origin")
    with_origin = table.withColumn("origin", F.explode(F.lit(sorted(set(origins)))))
    return _build_initial_state(
        _summarise_history(with_origin.filter(_in_history_window(depth)), depth),
        depth,
        "origin",
    )


def _in_history_window(depth: int) -> str:
    return f"datediff(origin, week) BETWEEN 1 AND {7 * depth}"


def _summarise_history(df: DataFrame, depth: int, *extra_aggs: Column) -> DataFrame:
    """Aggregate the quantity ``history`` (newest first), last week and last price per origin and series."""
    # Use one fixed-width aggregate per week to stay in whole-stage codegen, which collect_list would prevent.
    weekly_aggs = ", ".join(
        f"max(if(datediff(origin, week) = {7 * n}, qty, NULL))"
        for n in range(1, depth + 1)
    )
    return df.groupBy(*SERIES_KEYS, "origin").agg(
        F.expr(f"array_compact(array({weekly_aggs})) AS history"),
        F.expr(f"max(if({_in_history_window(depth)}, week, NULL)) AS last_week"),
        F.expr(
            f"max_by(price_lag_1, if({_in_history_window(depth)}, week, NULL)) AS last_price"
        ),
        *extra_aggs,
    )


def _with_legacy_price(selected: DataFrame, summary: DataFrame) -> DataFrame:
    """Apply the legacy rule: give every series the price from the last history row across all series."""
    global_last_price = summary.select(
        F.max_by("last_price", F.struct("last_week", *SERIES_KEYS))
    )
    return selected.withColumn("last_price", global_last_price.scalar())


def _build_initial_state(
    summary: DataFrame, depth: int, *extra_exprs: str
) -> DataFrame:
    return summary.selectExpr(
        *SERIES_KEYS,
        *extra_exprs,
        "origin AS week",
        "1 AS step",
        *(
            f"get(history, {index}) AS {name}"
            for index, name in enumerate(get_lag_columns(depth))
        ),
        "coalesce(last_price, 0) AS price_lag_1",
    )


def build_future_calendar_features(
    week_col: str, holidays: Iterable[date] = HOLIDAYS, legacy: bool = False
) -> dict[str, Column]:
    """Return a forecast week's calendar features, keyed by name. See ``ForecastOptions`` for the legacy rules."""
    if legacy:
        return calendar_parts(week_col) | {
            "day_of_month": F.lit(0),
            "day_of_week": F.lit(0),
            "has_holiday": F.lit(False),
        }
    return calendar_parts(week_col) | {"has_holiday": holiday_flag(week_col, holidays)}


def build_next_week_features(
    holidays: Iterable[date] = HOLIDAYS,
    legacy: bool = False,
    features: FeatureList = FeatureList(),
) -> dict[str, Column]:
    """Return the features to add to a state row, keyed by name. Features with insufficient history default to 0."""
    history = {"lag_1": F.col("recent_1")} | history_features(
        get_lag_columns(features.depth), features
    )
    zero_filled = {name: F.zeroifnull(expr) for name, expr in history.items()}
    return zero_filled | build_future_calendar_features("week", holidays, legacy)


@dataclass(frozen=True)
class Forecaster:
    """Recursive forecaster that combines a scorer with the feature configuration for future weeks."""

    scorer: Scorer
    holidays: tuple[date, ...] = HOLIDAYS
    legacy: bool = False
    features: FeatureList = FeatureList()

    def forecast(self, state: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
        """Return one forecast per state row and week. See ``forecast_rows`` for the schema."""
        return forecast_rows(self.advance(state, horizon))

    def trace(self, state: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
        """Return the forecast with all the features used to score each row. Slower than ``forecast``."""
        return forecast_rows(self._advance_weekly(state, horizon, self.features.names))

    def advance(self, state: DataFrame, num_weeks: int) -> DataFrame:
        """Advance the state by ``num_weeks``, collecting the weekly predictions in the ``forecasts`` array."""
        return self._advance_weekly(state, num_weeks, ["lag_1"])

    def _advance_weekly(
        self, state: DataFrame, num_weeks: int, output_features: Sequence[str]
    ) -> DataFrame:
        features = build_next_week_features(self.holidays, self.legacy, self.features)
        state_cols = state.columns
        lag_cols = get_lag_columns(self.features.depth)
        updated_cols = ("week", "step", *lag_cols)
        passthrough_cols = [name for name in state_cols if name not in updated_cols]
        update_exprs = ", ".join(
            ["date_add(week, 7)", "step + 1", "double(quantity)", *lag_cols[:-1]]
        )
        forecast_cols = [f"_outcome_{index}" for index in range(num_weeks)]
        for index, forecast_col in enumerate(forecast_cols):
            scored = self.scorer(state.withColumns(features)).withColumn(
                "quantity", forecast_units()
            )
            # The one-row generator keeps the optimizer from inlining this week's expressions into the next
            # week's features, which would grow the plan exponentially.
            state = scored.selectExpr(
                *passthrough_cols,
                *forecast_cols[:index],
                f"inline(array(struct({update_exprs}, struct(week, step, quantity, log_score, {', '.join(output_features)}))))"
                f" AS ({', '.join(updated_cols)}, {forecast_col})",
            )
        return state.selectExpr(
            *state_cols, f"array({', '.join(forecast_cols)}) AS forecasts"
        )


def forecast_rows(final_state: DataFrame) -> DataFrame:
    """Explode the state's ``forecasts`` array into one row per forecast week.

    Each row has the passthrough columns, ``week``, ``step``, ``quantity``, ``log_score`` and ``lag_1``.
    """
    internal_cols = (
        "week",
        "step",
        "price_lag_1",
        "forecasts",
        *get_lag_columns(len(final_state.columns)),
    )
    passthrough_cols = [
        name for name in final_state.columns if name not in internal_cols
    ]
    # The array is never empty. inline_outer avoids an inferred size filter, which would evaluate the array twice.
    return final_state.selectExpr(*passthrough_cols, "inline_outer(forecasts)")


def to_delivery_format(forecast: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the ISO ``week_number``, bigint ids and ``quantity``. Fails if a string id is not a valid bigint."""
    dtypes = dict(forecast.dtypes)
    id_exprs = {
        key: require_id(key) if dtypes[key] == "string" else F.expr(f"bigint({key})")
        for key in SERIES_KEYS
    }
    with_numeric_ids = forecast.withColumns(id_exprs)
    return with_numeric_ids.selectExpr(
        "weekofyear(week) AS week_number", *SERIES_KEYS, "quantity", *extra_exprs
    )
