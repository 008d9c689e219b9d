"""DuckDB SQL queries that fully recompute the expected final state of the stored tables."""

from shelfcast.plans.preparation_sql import (
    COMPLETE_LINES,
    ENRICHED_TRANSACTIONS,
    MODELLING_TABLE,
    WEEKLY_PANEL,
    WEEKLY_SALES,
    modelling_table_sql,
    repaired,
    weekly_sales_sql,
)
from shelfcast.plans.runs_sql import PUBLISH_FORECAST_RUNS
from shelfcast.settings import FEATURES

LATEST_CORRECTIONS = """
SELECT week_start AS week, pdv AS store_id, produto AS product_id, correction_id, quantity AS new_qty,
       count(DISTINCT correction_id) OVER same_key AS corrections
FROM weekly_corrections
WHERE week_start IS NOT NULL AND pdv IS NOT NULL AND produto IS NOT NULL AND quantity IS NOT NULL
WINDOW same_key AS (PARTITION BY week_start, pdv, produto)
QUALIFY row_number() OVER (same_key ORDER BY entered_at DESC, correction_id DESC) = 1
"""

KEYED_UPDATE = f"""
SELECT week, store_id, product_id, coalesce(new_qty, qty) AS qty, net_value, correction_id
FROM ({WEEKLY_PANEL}) LEFT JOIN ({LATEST_CORRECTIONS}) USING (week, store_id, product_id)
"""

WEEKLY_SALES_MERGE = f"""
SELECT week, store_id, product_id, sum(quantity) AS qty, sum(net_value)::DOUBLE AS net_value, count(*) AS line_count,
       date_trunc('quarter', min(loaded_at))::DATE AS first_batch,
       date_trunc('quarter', max(loaded_at))::DATE AS last_batch
FROM ({COMPLETE_LINES}) GROUP BY ALL
"""

WEEKLY_SALES_BACKFILL = f"""
SELECT *, true AS rebuilt FROM ({WEEKLY_SALES}) WHERE week BETWEEN DATE '2022-10-03' AND DATE '2022-11-21'
UNION ALL
SELECT *, false FROM ({weekly_sales_sql("FROM pos_transactions WHERE loaded_at < DATE '2022-12-01'")})
WHERE week NOT BETWEEN DATE '2022-10-03' AND DATE '2022-11-21'
"""

_OLD_TABLE = modelling_table_sql(
    repaired(
        weekly_sales_sql(f"{ENRICHED_TRANSACTIONS} WHERE loaded_at < DATE '2022-12-26'")
    )
)
_ANY_VALUE_DIFFERS = " OR ".join(
    f"abs(n.{column}::DOUBLE - o.{column}::DOUBLE) > 1e-9 * greatest(abs(n.{column}::DOUBLE), abs(o.{column}::DOUBLE))"
    for column in ("qty", "net_value", "unit_price", *FEATURES)
)

MODELLING_TABLE_REFRESH = f"""
SELECT week, store_id, product_id, if(o.qty IS NULL, 'insert', 'update') AS change,
       n.* EXCLUDE (week, store_id, product_id)
FROM ({MODELLING_TABLE}) n LEFT JOIN ({_OLD_TABLE}) o USING (week, store_id, product_id)
WHERE o.qty IS NULL OR {_ANY_VALUE_DIFFERS}
"""

CURRENT_FORECAST_UPSERT = f"""
SELECT target_week, store_id, product_id, run_week, quantity, lead(quantity) OVER newest_first AS previous_quantity
FROM ({PUBLISH_FORECAST_RUNS})
WINDOW newest_first AS (PARTITION BY target_week, store_id, product_id ORDER BY run_week DESC)
QUALIFY row_number() OVER newest_first = 1
"""
