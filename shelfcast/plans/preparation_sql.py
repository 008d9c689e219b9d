"""DuckDB SQL equivalents of the preparation queries, run against views named after the input tables."""

ENRICHED_TRANSACTIONS = """
SELECT t.*, s.store_name, s.category, s.sales_region, p.category AS category_right, p.brand, p.description
FROM pos_transactions t
LEFT JOIN stores s ON t.internal_store_id = s.pdv
LEFT JOIN products p ON t.internal_product_id = p.produto
"""

IS_COMPLETE = """(transaction_date IS NOT NULL AND internal_store_id IS NOT NULL
    AND internal_product_id IS NOT NULL AND quantity IS NOT NULL AND net_value IS NOT NULL)"""


def complete_lines_sql(source_sql: str = "FROM pos_transactions") -> str:
    """Return SQL that selects complete transactions with standardized column names, week and load time."""
    return f"""
    SELECT transaction_date AS sold_at, internal_store_id AS store_id, internal_product_id AS product_id,
           quantity, net_value, date_trunc('week', transaction_date)::DATE AS week, loaded_at
    FROM ({source_sql}) WHERE {IS_COMPLETE}
    """


def weekly_sales_sql(source_sql: str) -> str:
    """Return SQL that aggregates the complete transactions in ``source_sql`` by week and series."""
    return f"""
    SELECT week, store_id, product_id, sum(quantity) AS qty, sum(net_value)::DOUBLE AS net_value,
           count(*) AS line_count
    FROM ({complete_lines_sql(source_sql)}) GROUP BY ALL
    """


def repaired(weekly_sql: str) -> str:
    """Return SQL that replaces the outlier week in ``weekly_sql`` with the previous week."""
    return f"""
    WITH weekly AS ({weekly_sql})
    SELECT * FROM weekly WHERE week <> DATE '2022-09-05'
    UNION ALL
    SELECT * REPLACE (DATE '2022-09-05' AS week) FROM weekly WHERE week = DATE '2022-08-29'
    """


CALENDAR_PARTS = """day(week)::INT AS day_of_month, isodow(week)::INT AS day_of_week,
    weekofyear(week)::INT AS week_of_year, month(week)::INT AS month"""

HAS_HOLIDAY = """(DATE '2022-04-21' - week BETWEEN 0 AND 6 OR DATE '2022-09-07' - week BETWEEN 0 AND 6
    OR DATE '2022-10-12' - week BETWEEN 0 AND 6 OR DATE '2022-11-02' - week BETWEEN 0 AND 6
    OR DATE '2022-11-15' - week BETWEEN 0 AND 6) AS has_holiday"""


def with_features(panel_sql: str) -> str:
    """Return SQL that adds model features to ``panel_sql``. Lag and rolling features are null during warm-up."""
    return f"""
    SELECT week, store_id, product_id, qty, net_value, unit_price, {CALENDAR_PARTS},
           lag(qty, 1) OVER s AS lag_1, lag(qty, 2) OVER s AS lag_2, lag(qty, 4) OVER s AS lag_4,
           if(count(qty) OVER r = 4, avg(qty) OVER r, NULL) AS roll_mean_4,
           if(count(qty) OVER r = 4, stddev_samp(qty) OVER r, NULL) AS roll_std_4,
           if(count(qty) OVER r = 4, min(qty) OVER r, NULL) AS roll_min_4,
           if(count(qty) OVER r = 4, max(qty) OVER r, NULL) AS roll_max_4,
           {HAS_HOLIDAY}, lag(unit_price) OVER s AS price_lag_1
    FROM (SELECT *, if(qty > 0, net_value / qty, net_value) AS unit_price FROM ({panel_sql}))
    WINDOW s AS (PARTITION BY store_id, product_id ORDER BY week),
           r AS (PARTITION BY store_id, product_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    """


def modelling_table_sql(panel_sql: str) -> str:
    """Return SQL that applies ``with_features`` and drops the warm-up rows."""
    return f"FROM ({with_features(panel_sql)}) WHERE roll_mean_4 IS NOT NULL"


COMPLETE_LINES = complete_lines_sql()
CLEAN_TRANSACTIONS = f"SELECT * EXCLUDE (week, loaded_at) FROM ({COMPLETE_LINES})"
WEEKLY_SALES = weekly_sales_sql("FROM pos_transactions")
UNREPAIRED_PANEL = (
    f"SELECT * EXCLUDE (line_count) FROM ({weekly_sales_sql(ENRICHED_TRANSACTIONS)})"
)
WEEKLY_PANEL = repaired(UNREPAIRED_PANEL)
PANEL_FEATURES = with_features(WEEKLY_PANEL)
MODELLING_TABLE = modelling_table_sql(WEEKLY_PANEL)

PRICE_FEATURES = f"""
SELECT week, store_id, product_id, unit_price,
       coalesce(f.price_lag_1, avg(f.price_lag_1) OVER ()) AS price_lag_1, f.price_lag_1 IS NULL AS imputed
FROM ({PANEL_FEATURES}) f
"""

LAG_ROLLING_FEATURES = f"""
SELECT week, store_id, product_id, qty,
       lag(qty, 1) OVER s AS lag_1, lag(qty, 8) OVER s AS lag_8, lag(qty, 13) OVER s AS lag_13,
       if(count(qty) OVER r = 8, avg(qty) OVER r, NULL) AS roll_mean_8,
       if(count(qty) OVER r = 8, stddev_samp(qty) OVER r, NULL) AS roll_std_8,
       if(count(qty) OVER r = 8, min(qty) OVER r, NULL) AS roll_min_8,
       if(count(qty) OVER r = 8, max(qty) OVER r, NULL) AS roll_max_8
FROM ({WEEKLY_PANEL})
WINDOW s AS (PARTITION BY store_id, product_id ORDER BY week),
       r AS (PARTITION BY store_id, product_id ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
"""

_DENSE_PANEL = f"""
WITH panel AS ({WEEKLY_PANEL}),
spans AS (SELECT store_id, product_id, min(week) AS first, max(max(week)) OVER () AS last FROM panel GROUP BY 1, 2),
grid AS (SELECT store_id, product_id, unnest(generate_series(first, last, INTERVAL 7 DAY))::DATE AS week FROM spans)
SELECT week, store_id, product_id, coalesce(qty, 0) AS qty, net_value
FROM grid LEFT JOIN panel USING (week, store_id, product_id)
"""

CALENDAR_LAG_FEATURES = f"""
SELECT week, store_id, product_id, qty, net_value IS NULL AS filled, lag_1, lag_2, lag_4, roll_mean_4, roll_std_4
FROM ({with_features(_DENSE_PANEL)})
"""

LOCAL_HOLIDAY_FEATURES = f"""
SELECT week, store_id, product_id, count(DISTINCT holiday_date)::INT AS local_holiday_days,
       count(holiday_date) > 0 AS has_local_holiday
FROM ({WEEKLY_PANEL})
LEFT JOIN (FROM stores JOIN local_holidays USING (sales_region))
       ON pdv = store_id AND holiday_date BETWEEN week AND week + 6
GROUP BY ALL
"""

HOLDOUT_ROWS = f"""
SELECT *, max(week) OVER () - 28 AS cutoff_week, week >= cutoff_week AS is_valid, ln(1 + greatest(qty, 0)) AS label
FROM ({MODELLING_TABLE})
"""

NUMBERED_FEATURES = """day_of_month::DOUBLE AS f01, day_of_week::DOUBLE AS f02, week_of_year::DOUBLE AS f03,
    month::DOUBLE AS f04, lag_1 AS f05, lag_2 AS f06, lag_4 AS f07, roll_mean_4 AS f08, roll_std_4 AS f09,
    roll_min_4 AS f10, roll_max_4 AS f11, has_holiday::DOUBLE AS f12, price_lag_1 AS f13"""

HOLDOUT_FEATURE_MATRIX = f"""
SELECT week, store_id, product_id, is_valid, label, {NUMBERED_FEATURES} FROM ({HOLDOUT_ROWS})
"""
