"""DuckDB SQL queries for reports on historical forecast runs."""

from shelfcast.plans.demand_sql import SEGMENT_LEVEL, with_segments
from shelfcast.plans.forecasts_sql import QUANTITY
from shelfcast.plans.preparation_sql import WEEKLY_SALES

PUBLISH_FORECAST_RUNS = f"""
SELECT run_week, target_week, pdv AS store_id, produto AS product_id, weekofyear(target_week)::INT AS week_number,
       (1 + (target_week - run_week) // 7)::INT AS step, {QUANTITY} AS quantity
FROM score_log WHERE log_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_week, target_week, pdv, produto ORDER BY scored_at DESC, log_score DESC) = 1
"""

FORECAST_RUN_COUNTS = """
WITH series AS (
    SELECT run_week, count(*) AS logged, count(log_score) AS scored,
           count(DISTINCT target_week) FILTER (log_score IS NOT NULL) AS weeks
    FROM score_log GROUP BY run_week, pdv, produto)
SELECT run_week, sum(logged)::BIGINT AS logged_rows, sum(logged - scored)::BIGINT AS failed_rows,
       count(*) AS series_count, sum(weeks)::BIGINT AS forecast_rows, count(*) FILTER (weeks = 5) AS full_series,
       sum(5 - weeks)::BIGINT AS missing_rows
FROM series GROUP BY run_week
"""

FORECAST_REVISIONS = f"""
WITH forecasts AS ({PUBLISH_FORECAST_RUNS}),
runs AS (SELECT run_week, lag(run_week) OVER (ORDER BY run_week) AS previous_run FROM forecasts GROUP BY run_week),
newer AS (SELECT runs.*, target_week, store_id, product_id, quantity AS new FROM runs JOIN forecasts USING (run_week)),
older AS (
    SELECT runs.*, target_week, store_id, product_id, quantity AS old
    FROM runs JOIN forecasts ON forecasts.run_week = previous_run)
SELECT run_week, target_week, previous_run, count(new + old) AS kept_series,
       count(*) FILTER (old IS NULL) AS added_series, count(*) FILTER (new IS NULL) AS dropped_series,
       count(*) FILTER (new <> old) AS changed_series, coalesce(sum(abs(new - old)), 0)::BIGINT AS abs_change,
       abs_change / nullif(sum(old) FILTER (new IS NOT NULL), 0) AS change_share
FROM newer FULL JOIN older USING (run_week, previous_run, target_week, store_id, product_id)
GROUP BY run_week, target_week, previous_run HAVING count(new) > 0 AND count(old) > 0
"""


def with_actuals(forecasts_sql: str) -> str:
    """Return SQL that adds the target week's ``actual`` units to ``forecasts_sql``, or 0 if there were no sales."""
    return f"""
    SELECT f.*, coalesce(qty, 0) AS actual
    FROM ({forecasts_sql}) f
    LEFT JOIN ({WEEKLY_SALES}) s ON week = target_week AND s.store_id = f.store_id AND s.product_id = f.product_id
    """


_MATURED_FORECASTS = f"FROM ({with_actuals(PUBLISH_FORECAST_RUNS)}) WHERE target_week < DATE '2023-01-02'"

ACCURACY_BY_HORIZON = f"""
SELECT run_week, step, count(*) AS forecast_rows, sum(quantity)::BIGINT AS forecast_qty, sum(actual) AS actual_qty,
       sum(abs(actual - quantity)) / nullif(sum(abs(actual)), 0) AS wmape,
       (forecast_qty - actual_qty) / nullif(sum(abs(actual)), 0) AS bias
FROM ({_MATURED_FORECASTS}) GROUP BY run_week, step
"""

ACCURACY_BY_SEGMENT = f"""
SELECT {SEGMENT_LEVEL}, sales_region, category, count(*) AS forecast_rows, sum(abs(actual - quantity)) AS abs_error,
       abs_error / nullif(sum(abs(actual)), 0) AS wmape
FROM ({with_segments(_MATURED_FORECASTS)}) GROUP BY CUBE (sales_region, category) HAVING count(*) > 0
"""

WORST_FORECAST_SERIES = f"""
WITH series AS (
    SELECT run_week, store_id, product_id, sum(quantity)::BIGINT AS forecast_qty, sum(actual) AS actual_qty,
           sum(abs(actual - quantity)) AS abs_error
    FROM ({_MATURED_FORECASTS}) GROUP BY ALL)
SELECT run_week, store_id, product_id,
       (row_number() OVER (run ORDER BY abs_error DESC, store_id, product_id))::INT AS error_rank,
       forecast_qty, actual_qty, abs_error, abs_error / nullif(sum(abs_error) OVER run, 0) AS error_share
FROM series WINDOW run AS (PARTITION BY run_week) QUALIFY error_rank <= 100
"""

FORECAST_SERVICE_LEVELS = f"""
WITH forecasts AS (SELECT *, max(run_week) OVER () AS newest FROM ({with_actuals(PUBLISH_FORECAST_RUNS)})),
ratios AS (
    SELECT step, greatest(actual, 0) / quantity AS ratio FROM forecasts WHERE quantity > 0 AND target_week < newest),
sorted AS (SELECT step, list(ratio ORDER BY ratio) AS ratios, count(*) AS n FROM ratios GROUP BY step)
SELECT target_week, store_id, product_id, step, quantity,
       quantity * ratios[(80 * n + 99) // 100] AS p80_qty, quantity * ratios[(95 * n + 99) // 100] AS p95_qty
FROM forecasts LEFT JOIN sorted USING (step) WHERE run_week = newest
"""
