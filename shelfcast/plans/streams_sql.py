"""DuckDB SQL batch queries for the expected output of each stream after all input has been processed."""

from shelfcast.plans.audits_sql import IS_UNKNOWN_PRODUCT, IS_UNKNOWN_STORE
from shelfcast.plans.forecasts_sql import QUANTITY, with_formula_score
from shelfcast.plans.preparation_sql import (
    COMPLETE_LINES,
    IS_COMPLETE,
    WEEKLY_PANEL,
    WEEKLY_SALES,
)
from shelfcast.plans.runs_sql import with_actuals
from shelfcast.plans.upkeep_sql import LATEST_CORRECTIONS

STREAM_INGEST = f"""
SELECT load_day, outcome, count(*) AS line_count, coalesce(sum(quantity), 0) AS qty
FROM (SELECT loaded_at::DATE AS load_day, quantity,
             CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                  WHEN {IS_UNKNOWN_STORE} THEN 'unknown_store'
                  WHEN {IS_UNKNOWN_PRODUCT} THEN 'unknown_product'
                  ELSE 'ok' END AS outcome
      FROM pos_transactions)
GROUP BY ALL
"""

STREAM_WEEKLY_PANEL = WEEKLY_PANEL

STREAM_CLOSED_WEEKS = f"""
SELECT week, store_id, sum(if(on_time, quantity, 0)) AS qty, sum(if(on_time, net_value, 0))::DOUBLE AS net_value,
       count(*) FILTER (on_time) AS line_count, sum(if(on_time, 0, quantity)) AS late_qty,
       count(*) FILTER (NOT on_time) AS late_lines
FROM (SELECT *, loaded_at < week + 14 AS on_time FROM ({COMPLETE_LINES})) GROUP BY ALL
"""

_LATEST_FEATURES = f"""
SELECT store_id, product_id, max(week) + 7 AS next_week, arg_max(qty, week) AS lag_1,
       if(count(*) < 4, 0, list_avg(arg_max(qty, week, 4))) AS roll_mean_4,
       arg_max(if(qty > 0, net_value / qty, net_value), week) AS price_lag_1
FROM ({WEEKLY_SALES}) GROUP BY ALL
"""

STREAM_NEXT_WEEK_FORECAST = f"""
SELECT * EXCLUDE (log_score), {QUANTITY} AS quantity FROM ({with_formula_score(_LATEST_FEATURES)})
"""

_ACTIVE_FORECASTS = f"""
SELECT target_week, pdv AS store_id, produto AS product_id, {QUANTITY} AS quantity
FROM score_log WHERE log_score IS NOT NULL AND target_week < DATE '2023-01-02'
QUALIFY row_number() OVER (
    PARTITION BY target_week, pdv, produto ORDER BY run_week DESC, scored_at DESC, log_score DESC) = 1
"""

STREAM_FORECAST_ACCURACY = f"""
SELECT target_week, store_id, count(*) AS series_count, sum(quantity)::BIGINT AS forecast_qty,
       sum(actual) AS actual_qty, sum(abs(actual - quantity)) / nullif(sum(abs(actual)), 0) AS wmape
FROM ({with_actuals(_ACTIVE_FORECASTS)}) GROUP BY ALL
"""

STREAM_SPIKE_ALERTS = f"""
WITH days AS (SELECT store_id, sold_at::DATE AS sale_day, sum(quantity) AS qty FROM ({COMPLETE_LINES}) GROUP BY ALL)
SELECT d.store_id, d.sale_day, d.qty, count(*)::INT AS base_days, sum(b.qty) AS base_qty
FROM days d JOIN days b ON b.store_id = d.store_id AND d.sale_day - b.sale_day BETWEEN 1 AND 28
GROUP BY 1, 2, 3 HAVING base_days >= 4 AND base_qty > 0 AND d.qty * base_days > 10 * base_qty
"""

STREAM_KEYED_UPDATE = f"""
SELECT week, store_id, product_id, correction_id, new_qty, qty AS original_qty, qty IS NOT NULL AS applied, corrections
FROM ({LATEST_CORRECTIONS}) LEFT JOIN ({WEEKLY_PANEL}) USING (week, store_id, product_id)
"""
