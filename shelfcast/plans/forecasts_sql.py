"""DuckDB SQL equivalents of the forecasts, using recursive CTEs and range joins on tree node bounds."""

from shelfcast.plans.demand_sql import with_segments
from shelfcast.plans.preparation_sql import (
    CALENDAR_PARTS,
    ENRICHED_TRANSACTIONS,
    HAS_HOLIDAY,
    MODELLING_TABLE,
    WEEKLY_PANEL,
    modelling_table_sql,
    repaired,
    weekly_sales_sql,
)
from shelfcast.plans.priorities_sql import TOP_SERIES
from shelfcast.settings import FEATURES


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name=name) for name in FEATURES)


_ROOT_BOUNDS = _format_per_feature(
    "'-inf'::DOUBLE AS above_{name}, 'inf'::DOUBLE AS upto_{name}"
)
_CHILD_BOUNDS = _format_per_feature(
    """greatest(b.above_{name}, if(b.split_feature = '{name}' AND c.node_no % 2 = 1, b.split_threshold, NULL)),
       least(b.upto_{name}, if(b.split_feature = '{name}' AND c.node_no % 2 = 0, b.split_threshold, NULL))"""
)

# Every reachable node, with its feature bounds and the contribution attributed to its parent's split feature.
NODE_BOUNDS = f"""
WITH RECURSIVE boxes AS (
    SELECT *, NULL::VARCHAR AS credited, 0::DOUBLE AS credit, {_ROOT_BOUNDS} FROM model_nodes WHERE node_no = 1
    UNION ALL
    SELECT c.*, b.split_feature, c.node_value - b.node_value, {_CHILD_BOUNDS}
    FROM boxes b
    JOIN model_nodes c ON c.model_name = b.model_name AND c.tree_no = b.tree_no AND c.node_no // 2 = b.node_no
    WHERE b.split_feature IS NOT NULL AND b.split_threshold IS NOT NULL)
SELECT *, split_feature IS NULL OR split_threshold IS NULL AS is_leaf FROM boxes
"""
IN_NODE_BOUNDS = _format_per_feature(
    "{name}::DOUBLE > above_{name} AND {name}::DOUBLE <= upto_{name}", " AND "
)

FORMULA_SCORE = """0.3 + 0.5 * ln(1 + greatest(lag_1, 0)) + 0.3 * ln(1 + greatest(roll_mean_4, 0))
    + 0.02 * ln(1 + greatest(price_lag_1, 0))"""
PREDICTED_QTY = "greatest(exp(log_score) - 1, 0)"
QUANTITY = f"round_even({PREDICTED_QTY}, 0)::BIGINT"


def with_formula_score(source_sql: str) -> str:
    """Return SQL that adds the fixed formula's ``log_score`` to ``source_sql``."""
    return f"SELECT *, {FORMULA_SCORE} AS log_score FROM ({source_sql})"


def with_tree_score(source_sql: str, model_name: str = "current") -> str:
    """Return SQL that adds an exported model's ``log_score`` to ``source_sql``. Input rows must be distinct."""
    return f"""
    SELECT r.*, sum(node_value) AS log_score
    FROM ({source_sql}) r JOIN (FROM ({NODE_BOUNDS}) WHERE is_leaf AND model_name = '{model_name}') ON ({IN_NODE_BOUNDS}) IS TRUE
    GROUP BY ALL
    """


def _features(state_sql: str, legacy: bool = False) -> str:
    features_sql = f"""
    SELECT *, {CALENDAR_PARTS},
           coalesce(history[-1], 0) AS lag_1, coalesce(history[-2], 0) AS lag_2, coalesce(history[-4], 0) AS lag_4,
           if(len(history) < 4, 0, list_avg(history[-4:])) AS roll_mean_4,
           if(len(history) < 4, 0, list_stddev_samp(history[-4:])) AS roll_std_4,
           if(len(history) < 4, 0, list_min(history[-4:])) AS roll_min_4,
           if(len(history) < 4, 0, list_max(history[-4:])) AS roll_max_4,
           {HAS_HOLIDAY}, price AS price_lag_1
    FROM ({state_sql})
    """
    legacy_sql = f"SELECT * REPLACE (0 AS day_of_month, 0 AS day_of_week, false AS has_holiday) FROM ({features_sql})"
    return legacy_sql if legacy else features_sql


def recursive_forecast_sql(
    state_sql: str, by_trees: bool, horizon: int = 5, legacy: bool = False
) -> str:
    """Return recursive forecast SQL. ``state_sql`` supplies origin, series keys, history (oldest first) and price."""
    features_sql = _features(
        f"SELECT * REPLACE (week + 7 AS week) FROM steps WHERE step < {horizon}", legacy
    )
    return f"""
    WITH RECURSIVE steps AS (
        SELECT origin, store_id, product_id, history, price, origin - 7 AS week, 0 AS step,
               NULL::BIGINT AS quantity, NULL::DOUBLE AS score, NULL::DOUBLE AS lag_used
        FROM ({state_sql})
        UNION ALL
        SELECT origin, store_id, product_id, list_append(history, {QUANTITY}), price, week, step + 1,
               {QUANTITY}, log_score, lag_1
        FROM ({with_tree_score(features_sql) if by_trees else with_formula_score(features_sql)}))
    SELECT *, weekofyear(week)::INT AS week_number, (len(history) - step)::INT AS history_rows
    FROM steps WHERE step > 0
    """


SEED_ROWS = f"FROM ({MODELLING_TABLE}) WHERE week BETWEEN DATE '2022-12-05' AND DATE '2022-12-26'"


def _initial_state_sql(series_sql: str) -> str:
    return f"""
    SELECT DATE '2023-01-02' AS origin, store_id, product_id,
           coalesce(list(qty ORDER BY week) FILTER (week IS NOT NULL), []) AS history,
           coalesce(arg_max(price_lag_1, week), 0) AS price
    FROM ({series_sql}) LEFT JOIN ({SEED_ROWS}) USING (store_id, product_id) GROUP BY ALL
    """


_PRIORITY_INITIAL_STATE = _initial_state_sql(TOP_SERIES)
_LEGACY_INITIAL_STATE = f"""
SELECT * REPLACE (coalesce((SELECT price_lag_1 FROM ({SEED_ROWS})
                            ORDER BY week DESC, store_id DESC, product_id DESC LIMIT 1), 0) AS price)
FROM ({_PRIORITY_INITIAL_STATE})
"""

STEP_FEATURES = f"""
SELECT * EXCLUDE (history, price)
FROM ({_features(f"SELECT origin AS week, store_id, product_id, history, price FROM ({_PRIORITY_INITIAL_STATE})")})
"""

FORMULA_FORECAST = recursive_forecast_sql(_PRIORITY_INITIAL_STATE, by_trees=False)
RECURSIVE_FORECAST = (
    f"SELECT week, store_id, product_id, step, quantity FROM ({FORMULA_FORECAST})"
)

FORECAST_JOB_EXPORTED_MODEL = f"""
SELECT week_number, store_id, product_id, quantity FROM ({recursive_forecast_sql(_PRIORITY_INITIAL_STATE, by_trees=True)})
"""

FORECAST_JOB_LITERAL = f"""
SELECT week_number, store_id, product_id, quantity FROM ({recursive_forecast_sql(_LEGACY_INITIAL_STATE, by_trees=True, legacy=True)})
"""

LEGACY_RULE_IMPACT = f"""
SELECT DATE '2022-12-26' + 7 * week_number AS week, count(*) AS series_count,
       count(*) FILTER (f.quantity <> l.quantity) AS changed_series, sum(f.quantity)::BIGINT AS forecast_qty,
       sum(l.quantity)::BIGINT AS legacy_qty, sum(abs(f.quantity - l.quantity))::BIGINT AS abs_change
FROM ({FORECAST_JOB_EXPORTED_MODEL}) f JOIN ({FORECAST_JOB_LITERAL}) l USING (week_number, store_id, product_id)
GROUP BY 1
"""

LONG_HORIZON_FORECAST = f"""
SELECT week, store_id, product_id, step, quantity FROM ({recursive_forecast_sql(_PRIORITY_INITIAL_STATE, by_trees=True, horizon=26)})
"""


def _cycle_initial_state_sql(run_week: str) -> str:
    origin = f"DATE '{run_week}'"
    snapshot_sql = f"FROM ({ENRICHED_TRANSACTIONS}) WHERE loaded_at < {origin} AND transaction_date < {origin}"
    return f"""(
    SELECT {origin} AS origin, store_id, product_id,
           coalesce(list(qty ORDER BY week) FILTER (week >= {origin} - 28), []) AS history,
           coalesce(arg_max(price_lag_1, week) FILTER (week >= {origin} - 28), 0) AS price
    FROM ({modelling_table_sql(repaired(weekly_sales_sql(snapshot_sql)))}) WHERE week >= {origin} - 91
    GROUP BY store_id, product_id ORDER BY sum(qty) DESC, store_id, product_id LIMIT 300000)
    """


_CYCLE_INITIAL_STATES = " UNION ALL ".join(
    map(
        _cycle_initial_state_sql,
        ["2022-12-12", "2022-12-19", "2022-12-26", "2023-01-02"],
    )
)
WEEKLY_FORECAST_CYCLE = f"""
SELECT origin AS run_week, week AS target_week, store_id, product_id, week_number, step, quantity
FROM ({recursive_forecast_sql(_CYCLE_INITIAL_STATES, by_trees=True)})
"""

FUTURE_WEEKS = f"""
SELECT DATE '2023-01-02' + unnest([0, 7, 14, 21, 28]) AS week, store_id, product_id FROM ({TOP_SERIES})
"""

FORECAST_TIMELINE = f"""
WITH history AS ({SEED_ROWS}),
prices AS (SELECT store_id, product_id, arg_max(price_lag_1, week) AS price FROM history GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY week, store_id, product_id) AS row_no
FROM (SELECT week, store_id, product_id, false AS is_future, qty, net_value, price_lag_1 FROM history
      UNION ALL
      SELECT week, store_id, product_id, true, NULL, NULL, price
      FROM ({FUTURE_WEEKS}) LEFT JOIN prices USING (store_id, product_id))
"""

_REQUESTED_SERIES = """
SELECT DISTINCT try_cast(trim(pdv_text, ' ') AS BIGINT) AS store_id,
                try_cast(trim(produto_text, ' ') AS BIGINT) AS product_id
FROM requested_pairs
WHERE regexp_full_match(pdv_text, ' *-?[0-9]+ *') AND regexp_full_match(produto_text, ' *-?[0-9]+ *')
  AND store_id IS NOT NULL AND product_id IS NOT NULL
"""

REQUESTED_PAIRS_FORECAST = f"""
SELECT week_number, store_id, product_id, quantity, history_rows
FROM ({recursive_forecast_sql(_initial_state_sql(_REQUESTED_SERIES), by_trees=False)})
"""

FULL_COVERAGE_FORECAST = f"""
SELECT week, store_id, product_id, 'recursive' AS method, quantity FROM ({RECURSIVE_FORECAST})
UNION ALL
SELECT DATE '2023-01-02' + unnest([0, 7, 14, 21, 28]), store_id, product_id, 'fallback', quantity
FROM (SELECT store_id, product_id, greatest(round_even(sum(qty) / 13, 0), 0)::BIGINT AS quantity
      FROM ({WEEKLY_PANEL}) WHERE week BETWEEN DATE '2022-10-03' AND DATE '2022-12-26' GROUP BY ALL)
ANTI JOIN ({TOP_SERIES}) USING (store_id, product_id)
"""


def _price_scenario_sql(percent: int) -> str:
    state_sql = f"SELECT * REPLACE (price * ({percent} / 100) AS price) FROM ({_PRIORITY_INITIAL_STATE})"
    return f"""
    SELECT {percent} AS price_percent, product_id, count(DISTINCT store_id) AS series_count,
           sum(quantity)::BIGINT AS forecast_qty
    FROM ({recursive_forecast_sql(state_sql, by_trees=True)}) GROUP BY ALL
    """


PRICE_SCENARIO_FORECAST = f"""
SELECT *, forecast_qty - max(forecast_qty) FILTER (price_percent = 100) OVER (PARTITION BY product_id) AS qty_change
FROM ({_price_scenario_sql(90)} UNION ALL {_price_scenario_sql(100)} UNION ALL {_price_scenario_sql(110)})
"""

FORECAST_SEGMENT_TOTALS = f"""
SELECT week_number, sales_region, category, count(*) AS series_count, count(*) - count(price) AS unpriced_series,
       sum(quantity)::BIGINT AS forecast_qty, coalesce(sum(quantity * price), 0) AS forecast_value
FROM ({with_segments(FORECAST_JOB_EXPORTED_MODEL)})
LEFT JOIN (SELECT store_id, product_id, arg_max(net_value / qty, week) AS price FROM ({WEEKLY_PANEL})
           WHERE week < DATE '2023-01-02' AND qty > 0 AND net_value > 0 GROUP BY ALL) USING (store_id, product_id)
GROUP BY ALL
"""

FORECAST_EXPLANATIONS = f"""
WITH visits AS (
    SELECT store_id, product_id, node_no, node_value, is_leaf, credited, credit
    FROM ({STEP_FEATURES}) JOIN (FROM ({NODE_BOUNDS}) WHERE model_name = 'current') ON ({IN_NODE_BOUNDS}) IS TRUE),
scores AS (
    SELECT store_id, product_id, sum(node_value) FILTER (node_no = 1) AS base_score,
           sum(node_value) FILTER (is_leaf) AS log_score
    FROM visits GROUP BY ALL),
credits AS (SELECT store_id, product_id, credited AS feature, sum(credit) AS credit FROM visits GROUP BY ALL)
SELECT store_id, product_id, feature, coalesce(credit, 0) AS contribution, base_score, log_score
FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM scores) LEFT JOIN credits USING (store_id, product_id, feature)
"""
