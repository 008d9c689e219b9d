"""DuckDB SQL queries for the individual training and forecasting steps."""

from shelfcast.plans.evaluation_sql import SCORE_ROWS, VALIDATION_ROWS
from shelfcast.plans.forecasts_sql import (
    FORECAST_TIMELINE,
    FORMULA_FORECAST,
    FUTURE_WEEKS,
    PREDICTED_QTY,
    QUANTITY,
    SEED_ROWS,
    with_formula_score,
)
from shelfcast.plans.preparation_sql import (
    CLEAN_TRANSACTIONS,
    COMPLETE_LINES,
    HOLDOUT_ROWS,
    MODELLING_TABLE,
    NUMBERED_FEATURES,
    PANEL_FEATURES,
    PRICE_FEATURES,
    UNREPAIRED_PANEL,
    WEEKLY_PANEL,
    WEEKLY_SALES,
    repaired,
)


def _select_with_keys(columns: str, source_sql: str = PANEL_FEATURES) -> str:
    return f"SELECT week, store_id, product_id, {columns} FROM ({source_sql})"


SCAN_SALES = "SELECT * FROM pos_transactions"
JOIN_STORES = "SELECT * EXCLUDE (pdv) FROM pos_transactions LEFT JOIN stores ON internal_store_id = pdv"
JOIN_PRODUCTS = "SELECT * EXCLUDE (produto) FROM pos_transactions LEFT JOIN products ON internal_product_id = produto"
PROJECT_SALES = """
SELECT transaction_date AS sold_at, internal_store_id AS store_id, internal_product_id AS product_id,
       quantity, net_value
FROM pos_transactions
"""
DROP_INCOMPLETE_SALES = CLEAN_TRANSACTIONS
WEEK_START = f"SELECT * EXCLUDE (loaded_at) FROM ({COMPLETE_LINES})"
FILTER_WEEK = f"FROM ({UNREPAIRED_PANEL}) WHERE week <> DATE '2022-09-05'"
REPLACE_OUTLIER_WEEK = repaired(WEEKLY_SALES)
ORDER_TIMELINE = f"SELECT *, row_number() OVER (ORDER BY week, store_id, product_id) AS row_no FROM ({WEEKLY_PANEL})"

UNIT_PRICE = _select_with_keys("qty, net_value, unit_price")
PRICE_LAG = _select_with_keys("unit_price, price_lag_1")
IMPUTE_GLOBAL_MEAN = _select_with_keys("price_lag_1", PRICE_FEATURES)
CALENDAR_FEATURES = _select_with_keys("day_of_month, day_of_week, week_of_year, month")
HOLIDAY_FLAG = _select_with_keys("has_holiday")
SALES_LAGS = _select_with_keys("qty, lag_1, lag_2, lag_4")
ROLLING_MEAN = _select_with_keys("qty, roll_mean_4")
ROLLING_STD = _select_with_keys("qty, roll_std_4")
ROLLING_MIN = _select_with_keys("qty, roll_min_4")
ROLLING_MAX = _select_with_keys("qty, roll_max_4")
DROP_WARMUP = _select_with_keys("qty, COLUMNS('^(lag|roll)_')", MODELLING_TABLE)
ZERO_FILL_FEATURES = _select_with_keys("qty, coalesce(COLUMNS('^(lag|roll)_'), 0)")

LATEST_WEEK = f"SELECT max(week) AS latest_week FROM ({MODELLING_TABLE})"
TIME_HOLDOUT = _select_with_keys("qty, is_valid", HOLDOUT_ROWS)
LOG_TARGET = _select_with_keys("qty, label", HOLDOUT_ROWS)
FEATURE_MATRIX = _select_with_keys(f"qty, {NUMBERED_FEATURES}", MODELLING_TABLE)
INVERSE_TARGET = _select_with_keys(
    f"log_score, {PREDICTED_QTY} AS predicted_qty", with_formula_score(MODELLING_TABLE)
)
ROUND_UNITS = _select_with_keys(
    f"log_score, {QUANTITY} AS quantity", with_formula_score(MODELLING_TABLE)
)
WMAPE = f"""
SELECT sum(abs(qty - {PREDICTED_QTY})) / nullif(sum(abs(qty)), 0) AS wmape FROM ({with_formula_score(VALIDATION_ROWS)})
"""
LOG_MAE = f"SELECT avg(abs(label - log_score)) AS log_mae FROM ({with_formula_score(VALIDATION_ROWS)})"
PERSIST_MODEL = _select_with_keys("log_score", SCORE_ROWS)

RECENT_MONTHS = f"FROM ({MODELLING_TABLE}) WHERE month(week) >= 10"
SEED_HISTORY = SEED_ROWS
FUTURE_GRID = FUTURE_WEEKS
EXTEND_TIMELINE = _select_with_keys(
    "qty, if(is_future, NULL, price_lag_1) AS price_lag_1, is_future", FORECAST_TIMELINE
)
FORWARD_FILL_PRICE = _select_with_keys("qty, price_lag_1, is_future", FORECAST_TIMELINE)
STACK_FORECASTS = f"""
SELECT store_id, product_id, week, step, quantity, score AS log_score, lag_used AS lag_1 FROM ({FORMULA_FORECAST})
"""
FORMAT_FORECAST = (
    f"SELECT week_number, store_id, product_id, quantity FROM ({FORMULA_FORECAST})"
)
WRITE_FORECAST = FORMAT_FORECAST
FORECAST_COUNTS = f"""
SELECT count(DISTINCT (store_id, product_id)) AS series_count, count(*) AS row_count FROM ({FORMULA_FORECAST})
"""
