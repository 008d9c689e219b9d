"""Demand analysis on the weekly panel: intermittency, baseline level, price elasticity and holiday uplift."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import in_weeks_before, weeks_between
from shelfcast.functions.metrics import divide_if_positive
from shelfcast.operators.features import (
    WARMUP_ROWS,
    drop_warmup,
    series_window,
    with_lag_rolling_features,
)
from shelfcast.operators.masters import MasterTables
from shelfcast.operators.panel import exclude_week
from shelfcast.settings import (
    FIRST_FORECAST_WEEK,
    HISTORY_WEEKS,
    OUTLIER_WEEK,
    PANEL_KEYS,
    SERIES_KEYS,
)


def with_week_intervals(panel: DataFrame) -> DataFrame:
    """Add ``row_no`` (the row number within each series) and ``weeks_since_previous`` (null for the first row)."""
    window = series_window()
    numbered_df = panel.withColumns(
        {"row_no": F.row_number().over(window), "_before": F.lag("week").over(window)}
    )
    return numbered_df.withColumn(
        "weeks_since_previous", weeks_between("_before", "week")
    ).drop("_before")


def compare_to_recent_weeks(panel: DataFrame) -> DataFrame:
    """Return each week's quantity, the mean of the series' previous four weeks with sales, and their ``ratio``."""
    ratio = divide_if_positive("qty", "roll_mean_4").alias("ratio")
    features_df = drop_warmup(with_lag_rolling_features(with_week_intervals(panel)))
    return features_df.select(
        *PANEL_KEYS, "qty", "lag_1", "weeks_since_previous", "roll_mean_4", ratio
    )


def profile_series(
    panel: DataFrame, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Summarize each series: date range, longest gap and streak, quantity mean and stddev, and usable history rows."""
    streak_start = F.max(F.expr("if(weeks_since_previous = 1, NULL, row_no)")).over(
        series_window()
    )
    streaks_df = with_week_intervals(panel).withColumns(
        {
            "run_start": streak_start,
            "is_recent": in_weeks_before("week", first_week, HISTORY_WEEKS),
        }
    )
    return streaks_df.groupBy(*SERIES_KEYS).agg(
        F.expr("min(week) AS first_week"),
        F.expr("max(week) AS last_week"),
        F.expr("max(row_no) AS observed_weeks"),
        F.expr("coalesce(max(weeks_since_previous) - 1, 0) AS longest_gap"),
        F.expr("max(row_no - run_start) + 1 AS longest_run"),
        F.expr("avg(qty) AS mean_qty"),
        F.expr("stddev_samp(qty) AS std_qty"),
        F.expr(f"int(count_if(is_recent AND row_no > {WARMUP_ROWS})) AS history_rows"),
    )


def compute_croston_baseline(
    panel: DataFrame, before: date = FIRST_FORECAST_WEEK, alpha: float = 0.1
) -> DataFrame:
    """Compute Croston's baseline for intermittent demand: smoothed order size divided by smoothed order interval.

    Exponential smoothing is computed as a weighted sum, where an order's weight decays with each subsequent order.
    """
    orders_df = with_week_intervals(_filter_positive_demand(panel, before))
    later_order_count = (
        f"count(*) OVER (PARTITION BY {', '.join(SERIES_KEYS)}) - row_no"
    )
    weighted_df = orders_df.selectExpr(
        "*",
        f"if(row_no = 1, 1, {alpha}D) * pow(1 - {alpha}D, {later_order_count}) AS share",
    )
    smoothed_df = weighted_df.groupBy(*SERIES_KEYS).agg(
        F.expr("max(row_no) AS demand_weeks"),
        F.expr("sum(share * qty) AS order_size"),
        F.expr("sum(share * coalesce(weeks_since_previous, 1)) AS order_interval"),
    )
    return smoothed_df.selectExpr("*", "order_size / order_interval AS weekly_demand")


def classify_demand(panel: DataFrame, before: date = FIRST_FORECAST_WEEK) -> DataFrame:
    """Assign each series a ``demand_class`` based on order frequency and order size variability.

    The thresholds follow Syntetos, Boylan and Croston (2005): a mean of 1.32 weeks per order, counted from the first
    order, and a squared coefficient of variation of 0.49. Both comparisons avoid division, so ties are exact.
    """
    grouped = _filter_positive_demand(panel, before).groupBy(*SERIES_KEYS)
    flags_df = grouped.agg(
        F.expr(
            f"100 * datediff(DATE '{before}', min(week)) > 132 * 7 * count(*) AS is_rare"
        ),
        F.expr(
            "100 * count(*) * sum(qty * qty) > 149 * sum(qty) * sum(qty) AS is_variable"
        ),
    )
    return flags_df.selectExpr(
        *SERIES_KEYS,
        "if(is_rare, if(is_variable, 'lumpy', 'intermittent'), if(is_variable, 'erratic', 'smooth')) AS demand_class",
    )


def _filter_positive_demand(panel: DataFrame, before: date) -> DataFrame:
    return panel.filter(f"week < DATE '{before}' AND qty > 0")


def estimate_price_elasticity(
    panel: DataFrame,
    excluded_week: date | None = OUTLIER_WEEK,
    min_variation: float = 1e-4,
    zero_tolerance: float = 1e-7,
) -> DataFrame:
    """Estimate each product's elasticity as the OLS slope of log units on log price, with store fixed effects.

    The result is null if price variation is below ``min_variation``, and 0 if its magnitude is below ``zero_tolerance``.
    Each series is pre-aggregated to centred sums, so even a high-volume product contributes only one row per store.
    """
    sales_df = exclude_week(panel, excluded_week).filter("qty > 0 AND net_value > 0")
    log_sales_df = sales_df.selectExpr(
        *SERIES_KEYS, "ln(net_value / qty) AS x", "ln(qty) AS y"
    )
    series_stats_df = log_sales_df.groupBy(*SERIES_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("regr_sxx(y, x) AS xx"),
        F.expr("regr_sxy(y, x) AS xy"),
    )
    slope = f"if(sum(xx) >= {min_variation}, try_divide(sum(xy), sum(xx)), NULL)"
    return series_stats_df.groupBy("product_id").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("count(*) AS store_count"),
        F.expr(f"if(abs({slope}) < {zero_tolerance}, 0, {slope}) AS elasticity"),
    )


def compute_holiday_uplift(
    features_df: DataFrame,
    masters: MasterTables,
    excluded_week: date | None = OUTLIER_WEEK,
) -> DataFrame:
    """Compute uplift per category: the sales-to-rolling-mean ratio of holiday weeks divided by that of other weeks."""
    product_totals_df = (
        exclude_week(features_df, excluded_week)
        .groupBy("product_id", "has_holiday")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(qty) AS sold"),
            F.expr("sum(roll_mean_4) AS usual"),
        )
    )
    week_filters = {
        "holiday": "FILTER (WHERE has_holiday)",
        "ordinary": "FILTER (WHERE NOT has_holiday)",
    }
    ratios_df = (
        masters.with_category(product_totals_df, spread_by=["has_holiday"])
        .groupBy("category")
        .agg(
            *(
                F.expr(f"coalesce(sum(n) {clause}, 0) AS {week_type}_rows")
                for week_type, clause in week_filters.items()
            ),
            *(
                divide_if_positive(f"sum(sold) {clause}", f"sum(usual) {clause}").alias(
                    f"{week_type}_ratio"
                )
                for week_type, clause in week_filters.items()
            ),
        )
    )
    return ratios_df.withColumn(
        "uplift", divide_if_positive("holiday_ratio", "ordinary_ratio")
    )
