"""Lag and rolling features computed from a series' lagged quantity columns.

Unlike sliding window frames, these expressions support whole-stage codegen. Training and the general forecaster
share them. The tree forecaster computes the same features in NumPy, equal up to floating-point rounding.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.settings import FeatureList


def history_features(
    lag_columns: Sequence[str], features: FeatureList
) -> dict[str, Column]:
    """Return the requested lag and rolling features, keyed by name. ``lag_columns`` must be ordered newest first."""
    window_sizes = {
        periods for kind, periods in features.history.values() if kind != "lag"
    }
    feature_exprs = {
        f"lag_{periods}": F.col(name)
        for periods, name in enumerate(lag_columns, start=1)
    }
    for periods in window_sizes:
        feature_exprs |= rolling_statistics(lag_columns[:periods])
    return {name: feature_exprs[name] for name in features.history}


def rolling_statistics(columns: Sequence[str]) -> dict[str, Column]:
    """Return mean, sample standard deviation, min and max, keyed by feature name. All are null if any input is null."""
    size = len(columns)
    if size < 2:
        raise ValueError("rolling statistics need a window of at least two rows")
    total = " + ".join(columns)
    column_list = ", ".join(columns)
    # Subtracting the first value avoids catastrophic cancellation and gives exactly 0 for equal values.
    offsets = [f"({column} - {columns[0]})" for column in columns[1:]]
    sum_offsets = " + ".join(offsets)
    sum_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
    return {
        f"roll_mean_{size}": F.expr(f"({total}) / {size}"),
        f"roll_std_{size}": F.expr(
            f"sqrt(({sum_squares} - ({sum_offsets}) * ({sum_offsets}) / {size}) / {size - 1})"
        ),
        f"roll_min_{size}": F.expr(f"if(isnull({total}), NULL, least({column_list}))"),
        f"roll_max_{size}": F.expr(
            f"if(isnull({total}), NULL, greatest({column_list}))"
        ),
    }
