"""DuckDB SQL equivalents of the demand reports."""

from shelfcast.plans.preparation_sql import (
    COMPLETE_LINES,
    MODELLING_TABLE,
    UNREPAIRED_PANEL,
    WEEKLY_PANEL,
    with_features,
)


def with_segments(source_sql: str) -> str:
    """Return SQL that joins one sales region per store and one category per product to ``source_sql``."""
    return f"""
    FROM ({source_sql})
    LEFT JOIN (SELECT pdv AS store_id, min(sales_region) AS sales_region FROM stores GROUP BY 1) USING (store_id)
    LEFT JOIN (SELECT produto AS product_id, min(category) AS category FROM products GROUP BY 1) USING (product_id)
    """


SEGMENT_LEVEL = "['region_category', 'region', 'category', 'total'][grouping(sales_region, category) + 1] AS level"

SALES_VERSUS_RECENT_WEEKS = f"""
SELECT week, store_id, product_id, qty, lag_1,
       ((week - lag(week) OVER (PARTITION BY store_id, product_id ORDER BY week)) // 7)::INT AS weeks_since_previous,
       roll_mean_4, if(roll_mean_4 > 0, qty / roll_mean_4, NULL) AS ratio
FROM ({with_features(UNREPAIRED_PANEL)})
QUALIFY roll_mean_4 IS NOT NULL
"""

SERIES_PROFILE = f"""
WITH spaced AS (
    SELECT *, (week - lag(week) OVER s) // 7 - 1 AS gap, week - 7 * (row_number() OVER s)::INT AS run
    FROM ({WEEKLY_PANEL}) WINDOW s AS (PARTITION BY store_id, product_id ORDER BY week)),
history AS (
    SELECT week, store_id, product_id, true AS is_history FROM ({MODELLING_TABLE})
    WHERE week BETWEEN DATE '2022-12-05' AND DATE '2022-12-26')
SELECT store_id, product_id, min(week) AS first_week, max(week) AS last_week, count(*)::INT AS observed_weeks,
       coalesce(max(gap), 0)::INT AS longest_gap, max(run_length)::INT AS longest_run,
       avg(qty) AS mean_qty, stddev_samp(qty) AS std_qty, count(is_history)::INT AS history_rows
FROM (SELECT *, count(*) OVER (PARTITION BY store_id, product_id, run) AS run_length FROM spaced)
LEFT JOIN history USING (week, store_id, product_id)
GROUP BY ALL
"""


def croston_baseline_sql(cutoff_date: str) -> str:
    """Return SQL for the Croston baseline, using weeks with positive demand before ``cutoff_date``."""
    return f"""
    WITH orders AS (
        SELECT *, coalesce((week - lag(week) OVER (PARTITION BY store_id, product_id ORDER BY week)) / 7, 1) AS gap
        FROM ({WEEKLY_PANEL}) WHERE week < DATE '{cutoff_date}' AND qty > 0),
    series AS (
        SELECT store_id, product_id, list(qty ORDER BY week) AS sizes, list(gap ORDER BY week) AS gaps
        FROM orders GROUP BY ALL)
    SELECT store_id, product_id, len(sizes)::INT AS demand_weeks,
           list_reduce(sizes, lambda level, size: 0.9 * level + 0.1 * size) AS order_size,
           list_reduce(gaps, lambda level, gap: 0.9 * level + 0.1 * gap) AS order_interval,
           order_size / order_interval AS weekly_demand
    FROM series
    """


SMOOTHING_BASELINE = croston_baseline_sql("2023-01-02")

PRICE_ELASTICITY = f"""
WITH centred AS (
    SELECT store_id, product_id, ln(net_value / qty) - avg(ln(net_value / qty)) OVER s AS x,
           ln(qty) - avg(ln(qty)) OVER s AS y
    FROM ({WEEKLY_PANEL}) WHERE qty > 0 AND net_value > 0 AND week <> DATE '2022-09-05'
    WINDOW s AS (PARTITION BY store_id, product_id))
SELECT product_id, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       CASE WHEN sum(x * x) < 0.0001 THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-7 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY ALL
"""

HOLIDAY_UPLIFT = f"""
WITH kinds AS (
    SELECT category, has_holiday, count(*) AS n, if(sum(roll_mean_4) > 0, sum(qty) / sum(roll_mean_4), NULL) AS ratio
    FROM ({with_segments(MODELLING_TABLE)}) WHERE week <> DATE '2022-09-05' GROUP BY ALL)
SELECT category, sum(if(has_holiday, n, 0))::BIGINT AS holiday_rows,
       sum(if(has_holiday, 0, n))::BIGINT AS ordinary_rows,
       max(ratio) FILTER (has_holiday) AS holiday_ratio, max(ratio) FILTER (NOT has_holiday) AS ordinary_ratio,
       if(ordinary_ratio > 0, holiday_ratio / ordinary_ratio, NULL) AS uplift
FROM kinds GROUP BY category
"""

SEGMENT_WEEKLY_ROLLUP = f"""
SELECT week, {SEGMENT_LEVEL}, sales_region, category, sum(quantity) AS qty, sum(net_value)::DOUBLE AS net_value,
       count(DISTINCT (store_id, product_id)) AS series_count, count(DISTINCT store_id) AS store_count
FROM ({with_segments(COMPLETE_LINES)}) GROUP BY week, CUBE (sales_region, category)
"""
