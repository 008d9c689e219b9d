"""DuckDB reference queries for the audits that have exact results."""

from shelfcast.plans.preparation_sql import (
    COMPLETE_LINES,
    ENRICHED_TRANSACTIONS,
    HOLDOUT_ROWS,
    IS_COMPLETE,
    MODELLING_TABLE,
    UNREPAIRED_PANEL,
    WEEKLY_PANEL,
    WEEKLY_SALES,
)

IS_UNKNOWN_STORE = "internal_store_id IS NOT NULL AND NOT EXISTS (FROM stores WHERE pdv = internal_store_id)"
IS_UNKNOWN_PRODUCT = """internal_product_id IS NOT NULL
    AND NOT EXISTS (FROM products WHERE produto = internal_product_id)"""

_FAILED_ROWS = {
    "pos_transactions": {
        "null_date": "count(*) - count(transaction_date)",
        "null_store": "count(*) - count(internal_store_id)",
        "null_product": "count(*) - count(internal_product_id)",
        "null_quantity": "count(*) - count(quantity)",
        "null_net_value": "count(*) - count(net_value)",
        "nonpositive_quantity": "count(*) FILTER (quantity <= 0)",
        "negative_net_value": "count(*) FILTER (net_value < 0)",
        "unknown_store": f"count(*) FILTER ({IS_UNKNOWN_STORE})",
        "unknown_product": f"count(*) FILTER ({IS_UNKNOWN_PRODUCT})",
        "dated_after_load": "count(*) FILTER (transaction_date > loaded_at)",
        "repeated_line": """count(*)
            - count(DISTINCT (transaction_date, internal_store_id, internal_product_id, quantity, net_value))""",
    },
    "stores": {
        "null_key": "count(*) - count(pdv)",
        "repeated_key": "count(pdv) - count(DISTINCT pdv)",
    },
    "products": {
        "null_key": "count(*) - count(produto)",
        "repeated_key": "count(produto) - count(DISTINCT produto)",
    },
}

INPUT_VALIDATION = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS total_rows, {failure_expr} AS failed_rows"
    f" FROM {table}"
    for table, checks in _FAILED_ROWS.items()
    for check, failure_expr in checks.items()
)


def _join_key_audit_sql(dimension: str, master_table: str, master_key: str) -> str:
    return f"""
    SELECT '{dimension}' AS side, key_id, count({master_key}) AS listings, line_count, qty,
           qty * greatest(listings - 1, 0) AS extra_qty
    FROM (SELECT {dimension}_id AS key_id, count(*) AS line_count, sum(quantity) AS qty FROM ({COMPLETE_LINES}) GROUP BY 1)
    LEFT JOIN {master_table} ON key_id = {master_key}
    GROUP BY key_id, line_count, qty HAVING listings <> 1
    """


JOIN_KEY_AUDIT = f"{_join_key_audit_sql('store', 'stores', 'pdv')} UNION ALL {_join_key_audit_sql('product', 'products', 'produto')}"

OUTLIER_WEEK_DETECTION = f"""
WITH weeks AS (SELECT week, sum(qty) AS total_qty, count(*) AS series_count FROM ({WEEKLY_SALES}) GROUP BY week),
peaks AS (
    SELECT week, sold_at::DATE AS peak_day, sum(quantity) AS peak_qty FROM ({COMPLETE_LINES}) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY week ORDER BY peak_qty DESC, peak_day) = 1),
usual AS (
    SELECT w.week, median(n.total_qty) AS usual_qty
    FROM weeks w LEFT JOIN weeks n ON abs(w.week - n.week) BETWEEN 1 AND 28 GROUP BY 1)
SELECT week, total_qty, series_count, usual_qty, (usual_qty > 0 AND total_qty > 3 * usual_qty) IS TRUE AS is_outlier,
       peak_day, peak_qty
FROM weeks JOIN usual USING (week) JOIN peaks USING (week)
"""

OUTLIER_REPAIR_AUDIT = f"""
SELECT store_id, product_id,
       CASE WHEN b.week = a.week THEN 'replaced' WHEN a.week IS NULL THEN 'removed' ELSE 'added' END AS action,
       b.qty AS qty_before, b.net_value AS net_value_before, a.qty AS qty_after, a.net_value AS net_value_after
FROM (FROM ({UNREPAIRED_PANEL}) WHERE week = DATE '2022-09-05') b
FULL JOIN (FROM ({WEEKLY_PANEL}) WHERE week = DATE '2022-09-05') a USING (store_id, product_id)
"""

_AS_PANEL = "SELECT internal_store_id AS store_id, internal_product_id AS product_id, quantity AS qty"
_STAGES = {
    "raw": f"{_AS_PANEL} FROM pos_transactions",
    "joined": f"{_AS_PANEL} FROM ({ENRICHED_TRANSACTIONS})",
    "complete": f"{_AS_PANEL} FROM ({ENRICHED_TRANSACTIONS}) WHERE {IS_COMPLETE}",
    "weekly": UNREPAIRED_PANEL,
    "repaired": WEEKLY_PANEL,
    "modelling": MODELLING_TABLE,
}

PREPARATION_FUNNEL = "\nUNION ALL\n".join(f"""
    SELECT '{stage}' AS stage, count(*) AS row_count,
           count(DISTINCT (store_id, product_id))
               FILTER (store_id IS NOT NULL AND product_id IS NOT NULL) AS series_count,
           coalesce(sum(qty), 0) AS total_qty
    FROM ({stage_sql})
    """ for stage, stage_sql in _STAGES.items())

LOAD_COMPLETENESS = f"""
SELECT *, sum(line_count) OVER (ORDER BY days_after_monday) / sum(line_count) OVER () AS share_so_far
FROM (SELECT (loaded_at::DATE - week + 1)::INT AS days_after_monday, count(*) AS line_count, sum(quantity) AS qty
      FROM ({COMPLETE_LINES}) GROUP BY 1)
"""

POINT_IN_TIME_LAGS = f"""
WITH weekly AS ({WEEKLY_SALES}),
known AS (
    SELECT w.week, store_id, product_id, l.week AS known_week, sum(quantity) AS known_lag_1
    FROM weekly w JOIN ({COMPLETE_LINES}) l USING (store_id, product_id)
    WHERE l.week < w.week AND loaded_at < w.week GROUP BY 1, 2, 3, 4
    QUALIFY known_week = max(known_week) OVER (PARTITION BY w.week, store_id, product_id))
SELECT week, store_id, product_id, lag(qty) OVER (PARTITION BY store_id, product_id ORDER BY week) AS lag_1,
       known_week, known_lag_1
FROM weekly LEFT JOIN known USING (week, store_id, product_id)
"""

_MEASURES = (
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


def _feature_drift_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, avg(v) FILTER (NOT is_valid) AS train_mean, avg(v) FILTER (is_valid) AS valid_mean,
           max(abs(train_share - valid_share)) AS distance
    FROM (SELECT {name} AS v, is_valid,
                 count_if(NOT is_valid) OVER upto / nullif(count_if(NOT is_valid) OVER (), 0) AS train_share,
                 count_if(is_valid) OVER upto / nullif(count_if(is_valid) OVER (), 0) AS valid_share
          FROM holdout WINDOW upto AS (ORDER BY round({name}, 6)))
    """


FEATURE_DRIFT = f"WITH holdout AS ({HOLDOUT_ROWS}) {' UNION ALL '.join(map(_feature_drift_sql, _MEASURES))}"
