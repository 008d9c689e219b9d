"""Column names, the business calendar and the default options that all jobs share."""

import re
from dataclasses import dataclass
from datetime import date
from typing import Any

from shelfcast.errors import OptionError

SERIES_KEYS = ("store_id", "product_id")
PANEL_KEYS = ("week", *SERIES_KEYS)

# Default model features, in feature vector order.
FEATURES = (
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "month",
    "lag_1",
    "lag_2",
    "lag_4",
    "roll_mean_4",
    "roll_std_4",
    "roll_min_4",
    "roll_max_4",
    "has_holiday",
    "price_lag_1",
)
LAGS = (1, 2, 4)
ROLLING_WINDOW_ROWS = 4
# Supported features: the fixed base features, plus lags and rolling statistics with a configurable lookback.
BASE_FEATURES = (
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "month",
    "has_holiday",
    "price_lag_1",
)
HISTORY_FEATURE_PATTERN = re.compile(
    r"(lag|roll_(?:mean|std|min|max)(?!_1$))_([1-9][0-9]*)"
)

# National holidays in the sales year.
HOLIDAYS = (
    date(2022, 4, 21),
    date(2022, 9, 7),
    date(2022, 10, 12),
    date(2022, 11, 2),
    date(2022, 11, 15),
)

# The week whose sales were inflated by a faulty load.
OUTLIER_WEEK = date(2022, 9, 5)

# Default forecast scope: five weeks of January, for the top-selling series from October to December.
FIRST_FORECAST_WEEK = date(2023, 1, 2)
HORIZON_WEEKS = 5
HISTORY_WEEKS = 4
PRIORITY_FIRST_MONTH = 10
PRIORITY_SERIES_LIMIT = 300_000

# Output column mapping for consumers that expect Portuguese names.
PORTUGUESE_COLUMN_NAMES = {
    "week_number": "semana",
    "store_id": "pdv",
    "product_id": "produto",
    "quantity": "quantidade",
}

# Validation starts this many days before the latest week, so it spans five weeks.
HOLDOUT_DAYS = 28
SEED = 42


def require_monday(week: date, option_name: str) -> None:
    """Validate that ``week`` is a Monday. Weeks are keyed by Monday, so any other date would silently match no rows."""
    if week.weekday() != 0:
        raise OptionError(f"{option_name} must be a Monday, but {week} is a {week:%A}")


@dataclass(frozen=True)
class FeatureList:
    """Ordered model features. The names alone determine what preparation, training and forecasting compute."""

    names: tuple[str, ...] = FEATURES

    def __post_init__(self) -> None:
        if unknown := [
            name for name in self.names if name not in (*BASE_FEATURES, *self.history)
        ]:
            supported = ", ".join(
                [
                    *BASE_FEATURES,
                    "lag_N",
                    "roll_mean_N",
                    "roll_std_N",
                    "roll_min_N",
                    "roll_max_N",
                ]
            )
            raise OptionError(
                f"unknown features {unknown}; choose from {supported}, with rolling windows of 2 or more"
            )
        if not 0 < len(set(self.names)) == len(self.names):
            raise OptionError(
                "a feature list must name at least one feature, and none twice"
            )

    @property
    def history(self) -> dict[str, tuple[str, int]]:
        """Mapping from each quantity lag or rolling feature to its type and lookback in rows."""
        matches = filter(None, map(HISTORY_FEATURE_PATTERN.fullmatch, self.names))
        return {match[0]: (match[1], int(match[2])) for match in matches}

    @property
    def depth(self) -> int:
        """Maximum lookback, which sets the warm-up rows per series and the weeks of seed history for a forecast."""
        return max((lookback for _, lookback in self.history.values()), default=1)


@dataclass(frozen=True)
class Calendar:
    """Dates used in feature engineering. Training and forecasting must use the same calendar."""

    outlier_week: date | None = OUTLIER_WEEK
    holidays: tuple[date, ...] = HOLIDAYS

    def __post_init__(self) -> None:
        if self.outlier_week is not None:
            require_monday(self.outlier_week, "outlier_week")

    def to_json(self) -> dict[str, Any]:
        """Serialize the calendar to a JSON-compatible dict for saving with a model."""
        outlier_week = None if self.outlier_week is None else str(self.outlier_week)
        return {"outlier_week": outlier_week, "holidays": list(map(str, self.holidays))}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Calendar":
        """Deserialize a calendar from the output of ``to_json``."""
        outlier_week = (
            None
            if data["outlier_week"] is None
            else date.fromisoformat(data["outlier_week"])
        )
        return cls(outlier_week, tuple(map(date.fromisoformat, data["holidays"])))


@dataclass(frozen=True)
class ForecastOptions:
    """Options for the forecast horizon, series selection, feature generation and output.

    Series are ranked by units sold from ``first_month`` onwards, across all years unless ``year`` is set. If
    ``ranking_weeks`` is set, they are instead ranked over that many weeks before the forecast.

    ``legacy`` builds future features with the legacy rules, so that results can be compared during a migration: day of
    month and day of week are 0, no week has a holiday, and all series share the lagged price of the last history row
    overall. ``portuguese_names`` affects only the column names in the output files.
    """

    first_week: date = FIRST_FORECAST_WEEK
    horizon: int = HORIZON_WEEKS
    series_limit: int = PRIORITY_SERIES_LIMIT
    first_month: int = PRIORITY_FIRST_MONTH
    legacy: bool = False
    portuguese_names: bool = False
    year: int | None = None
    ranking_weeks: int | None = None

    def __post_init__(self) -> None:
        require_monday(self.first_week, "first_week")
        if (
            self.horizon < 1
            or self.series_limit < 1
            or (self.ranking_weeks is not None and self.ranking_weeks < 1)
        ):
            raise OptionError(
                "horizon, series_limit and ranking_weeks must be at least 1"
            )
        if not 1 <= self.first_month <= 12:
            raise OptionError("first_month must lie between 1 and 12")
