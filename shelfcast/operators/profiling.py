"""Cardinality and distribution profiling for capacity planning and data drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.operators.lines import get_complete_lines
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.sinks import create_report_df

# The target and the features derived from sales.
SALES_MEASURES = (
    "qty",
    "lag_1",
    "lag_2",
    "lag_4",
    "roll_mean_4",
    "roll_std_4",
    "roll_min_4",
    "roll_max_4",
    "price_lag_1",
)
# 2^14 registers per HyperLogLog sketch: about 8 KB, with a standard error of 0.8%.
SKETCH_BITS = 14
DRIFT_DECIMALS = 6


def estimate_active_counts(transactions: DataFrame) -> DataFrame:
    """Count lines and estimate distinct stores, products and series per week, per month and in total.

    Lines are aggregated into one HyperLogLog sketch per week and measure. Longer periods union the weekly sketches.
    """
    sketch_keys = {
        "store": "store_id",
        "product": "product_id",
        "series": "xxhash64(store_id, product_id)",
    }
    weekly_sketches = (
        get_complete_lines(transactions)
        .groupBy(week_start("sold_at").alias("week"))
        .agg(
            F.expr("count(*) AS line_count"),
            *(
                F.expr(f"hll_sketch_agg({key}, {SKETCH_BITS}) AS {name}")
                for name, key in sketch_keys.items()
            ),
        )
    )
    periods = weekly_sketches.selectExpr(
        "stack(3, 'week', week, 'month', trunc(week, 'month'), 'total', NULL) AS (level, period_start)",
        "*",
    )
    merged_sketches = periods.groupBy("level", "period_start").agg(
        F.expr("sum(line_count) AS line_count"),
        *(F.expr(f"hll_union_agg({name}) AS {name}") for name in sketch_keys),
    )
    # An unmerged sketch's estimate depends on input order. Union it with itself to make the estimate deterministic.
    estimates = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}_count"
        for name in sketch_keys
    )
    return merged_sketches.selectExpr("level", "period_start", "line_count", *estimates)


def estimate_feature_quantiles(
    df: DataFrame, columns: Sequence[str] = SALES_MEASURES, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = ", ".join(f"{percent / 100}D" for percent in range(1, 100))
    quantiles = df.selectExpr(
        "count(*) AS row_count",
        *(
            f"percentile_approx({name}, array({probabilities}), {accuracy}) AS {name}"
            for name in columns
        ),
    )
    unpivoted = quantiles.unpivot("row_count", list(columns), "feature", "estimates")
    return unpivoted.selectExpr(
        "*", "posexplode(estimates) AS (position, estimate)"
    ).selectExpr("feature", "position + 1 AS percent", "estimate", "row_count")


def compute_feature_drift(
    df: DataFrame, columns: Sequence[str] = SALES_MEASURES
) -> DataFrame:
    """Compute each column's mean per ``is_valid`` split and the exact Kolmogorov-Smirnov ``distance`` between splits.

    Values are rounded to six decimals so that floating-point noise does not make equal values distinct.
    """
    unpivoted = df.unpivot("is_valid", list(columns), "feature", "exact")
    value_counts = unpivoted.groupBy("feature", "exact").agg(
        F.expr("count_if(NOT is_valid) AS train"), F.expr("count_if(is_valid) AS valid")
    )
    histogram = value_counts.groupBy(
        "feature", F.expr(f"round(exact, {DRIFT_DECIMALS}) AS value")
    ).agg(
        *(F.expr(f"sum({split}) AS {split}") for split in ("train", "valid")),
        *(
            F.expr(f"sum({split} * exact) AS {split}_sum")
            for split in ("train", "valid")
        ),
    )
    cumulative = with_running_totals(
        histogram, "value", ["train", "valid"], group="feature"
    )
    drift = cumulative.groupBy("feature").agg(
        F.expr("try_divide(sum(train_sum), sum(train)) AS train_mean"),
        F.expr("try_divide(sum(valid_sum), sum(valid)) AS valid_mean"),
        F.expr(
            "max(abs(try_divide(train_so_far, train_total) - try_divide(valid_so_far, valid_total))) AS distance"
        ),
    )
    return create_report_df(df.sparkSession, zip(columns), "feature string").join(
        drift, "feature", "left"
    )
