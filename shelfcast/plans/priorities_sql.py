"""DuckDB SQL queries for priority series selection."""

from shelfcast.plans.preparation_sql import MODELLING_TABLE, WEEKLY_PANEL

SERIES_TOTALS = f"""
SELECT store_id, product_id, sum(qty) AS total_qty FROM ({MODELLING_TABLE}) WHERE month(week) >= 10 GROUP BY ALL
"""

_RANKED_SERIES = f"""
SELECT *, row_number() OVER (ORDER BY total_qty DESC, store_id, product_id) AS series_rank FROM ({SERIES_TOTALS})
"""

TOP_SERIES = f"FROM ({_RANKED_SERIES}) WHERE series_rank <= 300000"

TOP_PRODUCTS_PER_STORE = f"""
SELECT *, (row_number() OVER (store ORDER BY total_qty DESC, product_id))::INT AS store_rank,
       if(sum(total_qty) OVER store > 0, total_qty / sum(total_qty) OVER store, NULL) AS store_share
FROM ({SERIES_TOTALS})
WINDOW store AS (PARTITION BY store_id)
QUALIFY store_rank <= 10
"""

PRIORITY_COVERAGE = f"""
WITH sold AS (SELECT store_id, product_id, sum(qty) AS qty FROM ({WEEKLY_PANEL}) WHERE month(week) >= 10 GROUP BY ALL)
SELECT series_limit, count(store_id) AS series_count, count(DISTINCT store_id) AS store_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(qty), 0) AS covered_qty,
       covered_qty / (SELECT nullif(sum(qty), 0) FROM sold) AS covered_share
FROM (SELECT unnest([300, 3000, 30000, 300000, 3000000])::BIGINT AS series_limit)
LEFT JOIN (FROM ({_RANKED_SERIES}) JOIN sold USING (store_id, product_id)) ON series_rank <= series_limit
GROUP BY series_limit
"""
