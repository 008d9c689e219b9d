"""DuckDB SQL equivalents of the model evaluation queries."""

from shelfcast.plans.demand_sql import croston_baseline_sql
from shelfcast.plans.forecasts_sql import (
    IN_NODE_BOUNDS,
    NODE_BOUNDS,
    PREDICTED_QTY,
    QUANTITY,
    recursive_forecast_sql,
    with_tree_score,
)
from shelfcast.plans.preparation_sql import HOLDOUT_ROWS, MODELLING_TABLE, WEEKLY_PANEL

VALIDATION_ROWS = f"FROM ({HOLDOUT_ROWS}) WHERE is_valid"

SCORE_ROWS = f"""
SELECT week, store_id, product_id, qty, log_score, {PREDICTED_QTY} AS predicted_qty, {QUANTITY} AS quantity
FROM ({with_tree_score(MODELLING_TABLE)})
"""

_VALIDATION_LEAVES = f"""
SELECT model_name, tree_no, node_value, week, store_id, product_id, qty, label, cutoff_week
FROM ({VALIDATION_ROWS}) JOIN (FROM ({NODE_BOUNDS}) WHERE is_leaf) ON ({IN_NODE_BOUNDS}) IS TRUE
"""

_VALIDATION_SCORES = f"""
SELECT * EXCLUDE (tree_no, node_value), sum(node_value) AS log_score FROM ({_VALIDATION_LEAVES}) GROUP BY ALL
"""

HOLDOUT_METRICS = f"""
SELECT model_name, max(cutoff_week) AS cutoff_week, count(week) AS valid_rows,
       sum(abs(qty - {PREDICTED_QTY})) / nullif(sum(abs(qty)), 0) AS wmape, avg(abs(label - log_score)) AS log_mae
FROM (SELECT DISTINCT model_name FROM model_nodes) LEFT JOIN ({_VALIDATION_SCORES}) USING (model_name)
GROUP BY model_name
"""

VALIDATION_LOSS_CURVE = f"""
WITH partial AS (
    SELECT *, sum(node_value) OVER (PARTITION BY model_name, week, store_id, product_id ORDER BY tree_no) AS score
    FROM ({_VALIDATION_LEAVES})),
curve AS (SELECT model_name, tree_no, avg(abs(label - score)) AS log_mae FROM partial GROUP BY ALL),
compared AS (SELECT *, log_mae <= min(log_mae) OVER (PARTITION BY model_name) + 1e-12 AS is_lowest FROM curve)
SELECT model_name, tree_no, log_mae, tree_no = min(tree_no) FILTER (is_lowest) OVER (PARTITION BY model_name) AS is_best
FROM compared
"""

MODEL_COMPARISON_BY_STORE = f"""
WITH errors AS (
    SELECT model_name, store_id, count(*) AS valid_rows, sum(abs(qty - {QUANTITY})) AS error,
           error / nullif(sum(abs(qty)), 0) AS wmape
    FROM ({_VALIDATION_SCORES}) GROUP BY model_name, store_id)
SELECT store_id, a.valid_rows, a.error AS current_error, b.error AS candidate_error,
       a.wmape AS current_wmape, b.wmape AS candidate_wmape,
       CASE sign(a.error - b.error) WHEN -1 THEN 'current' WHEN 1 THEN 'candidate' ELSE 'tie' END AS winner
FROM errors a JOIN errors b USING (store_id) WHERE a.model_name = 'current' AND b.model_name = 'candidate'
"""

BASELINE_WMAPE = f"""
WITH medians AS (
    SELECT *, median(qty) FILTER (NOT is_valid) OVER () AS overall,
           median(qty) FILTER (NOT is_valid) OVER (PARTITION BY store_id, product_id) AS own
    FROM ({HOLDOUT_ROWS})),
methods AS (SELECT unnest(['lag_1', 'lag_4', 'roll_mean_4', 'overall_median', 'series_median']) AS method),
predictions AS (
    SELECT method, qty,
           CASE method WHEN 'lag_1' THEN lag_1 WHEN 'lag_4' THEN lag_4 WHEN 'roll_mean_4' THEN roll_mean_4
                       WHEN 'overall_median' THEN overall ELSE coalesce(own, overall) END AS prediction
    FROM methods LEFT JOIN medians ON is_valid)
SELECT method, count(qty) AS valid_rows, sum(abs(qty - greatest(prediction, 0))) / nullif(sum(abs(qty)), 0) AS wmape
FROM predictions GROUP BY method
"""

_BACKTEST_INITIAL_STATE = f"""
SELECT origin, store_id, product_id, list(qty ORDER BY week) AS history, arg_max(price_lag_1, week) AS price
FROM (SELECT unnest([DATE '2022-10-03', DATE '2022-10-31', DATE '2022-11-28']) AS origin)
JOIN ({MODELLING_TABLE}) ON week BETWEEN origin - 28 AND origin - 7
GROUP BY ALL
"""

RECURSIVE_BACKTEST = f"""
SELECT origin, step, count(*) AS series_count, sum(quantity)::BIGINT AS forecast_qty,
       coalesce(sum(qty), 0) AS actual_qty,
       sum(abs(coalesce(qty, 0) - quantity)) / nullif(sum(abs(qty)), 0) AS wmape,
       sum(abs(qty - quantity)) / nullif(sum(abs(qty)), 0) AS observed_wmape
FROM ({recursive_forecast_sql(_BACKTEST_INITIAL_STATE, by_trees=True)}) LEFT JOIN ({WEEKLY_PANEL}) USING (week, store_id, product_id)
GROUP BY ALL
"""

_LAST_BACKTEST = recursive_forecast_sql(
    f"FROM ({_BACKTEST_INITIAL_STATE}) WHERE origin = DATE '2022-11-28'", by_trees=True
)

ACCURACY_BY_DEMAND_CLASS = f"""
WITH patterns AS (
    SELECT store_id, product_id, round((DATE '2022-11-28' - min(week)) / 7 / count(*), 12) AS weeks_per_order,
           round(var_pop(qty) / avg(qty) / avg(qty), 12) AS variation
    FROM ({WEEKLY_PANEL}) WHERE week < DATE '2022-11-28' AND qty > 0 GROUP BY store_id, product_id),
compared AS (
    SELECT store_id, product_id, quantity, coalesce(qty, 0) AS actual, coalesce(weekly_demand, 0) AS smoothed,
           CASE WHEN variation IS NULL THEN 'no demand'
                WHEN weeks_per_order > 1.32 AND variation > 0.49 THEN 'lumpy'
                WHEN weeks_per_order > 1.32 THEN 'intermittent'
                WHEN variation > 0.49 THEN 'erratic'
                ELSE 'smooth' END AS demand_class
    FROM ({_LAST_BACKTEST})
    LEFT JOIN ({WEEKLY_PANEL}) USING (week, store_id, product_id)
    LEFT JOIN patterns USING (store_id, product_id)
    LEFT JOIN ({croston_baseline_sql("2022-11-28")}) USING (store_id, product_id))
SELECT demand_class, count(DISTINCT (store_id, product_id)) AS series_count, sum(actual) AS actual_qty,
       sum(abs(quantity - actual)) / nullif(sum(abs(actual)), 0) AS model_wmape,
       sum(quantity - actual) / nullif(sum(abs(actual)), 0) AS model_bias,
       sum(abs(smoothed - actual)) / nullif(sum(abs(actual)), 0) AS smoothing_wmape,
       sum(smoothed - actual) / nullif(sum(abs(actual)), 0) AS smoothing_bias
FROM compared GROUP BY demand_class
"""
