"""Individual training and forecasting steps, for debugging unexpected results.

Steps that need a score use the fixed formula scorer, so no model has to be trained first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import calendar, metrics, units
from shelfcast.jobs.forecasting import generate_and_write_forecast
from shelfcast.jobs.sales import ALL_COLUMNS, Sales
from shelfcast.models.evaluation import with_predictions
from shelfcast.models.formula import formula_scorer
from shelfcast.models.scoring import TreeScorer
from shelfcast.models.store import load_model, save_model
from shelfcast.operators import (
    features,
    holdout,
    lines,
    panel,
    recursion,
    selection,
    timeline,
)
from shelfcast.plans.defaults import load_current_model
from shelfcast.settings import OUTLIER_WEEK, PANEL_KEYS, Calendar
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import TRANSACTIONS

HISTORY_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_4",
    "roll_mean_4",
    "roll_std_4",
    "roll_min_4",
    "roll_max_4",
)


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sales.load(spark, data_dir).panel()


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sales.load(spark, data_dir).modelling_table()


def _select_history_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return features.with_lag_rolling_features(_panel(spark, data_dir)).select(
        *PANEL_KEYS, "qty", *columns
    )


def _predict_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_predictions(
        holdout.get_validation_rows(_table(spark, data_dir)), formula_scorer
    )


def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of all three inputs and return the raw transaction lines."""
    return Sales.load(spark, data_dir, ALL_COLUMNS).transactions


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join store attributes to the raw transaction lines."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    return sales.masters.join_stores(sales.transactions)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product attributes to the raw transaction lines."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    return sales.masters.join_products(sales.transactions)


def project_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five required sales columns from all transaction lines."""
    return lines.project_lines(TRANSACTIONS.load(spark, data_dir))


def drop_incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transaction lines with a missing value in any of the five required columns."""
    return lines.get_complete_lines(TRANSACTIONS.load(spark, data_dir))


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the week start date to each complete transaction line."""
    return drop_incomplete_sales(spark, data_dir).withColumn(
        "week", calendar.week_start("sold_at")
    )


def filter_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the outlier week from the weekly panel without replacing it."""
    return panel.exclude_week(
        Sales.load(spark, data_dir).unrepaired_panel(), OUTLIER_WEEK
    )


def replace_outlier_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the outlier week in weekly sales, skipping the master table joins and any fan-out they cause."""
    weekly_sales = lines.aggregate_weekly_sales(TRANSACTIONS.load(spark, data_dir))
    return lines.cast_net_value_to_double(panel.replace_outlier_week(weekly_sales))


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number to the weekly panel, ordered by week, store and product."""
    return timeline.with_timeline_row_number(_panel(spark, data_dir))


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unit price to each panel row."""
    return _panel(spark, data_dir).withColumn("unit_price", units.unit_price())


def price_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's unit price and its one-row lag within the series."""
    return features.with_prices(_panel(spark, data_dir)).select(
        *PANEL_KEYS, "unit_price", "price_lag_1"
    )


def impute_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's lagged price, imputing the global mean where there is no previous row."""
    return features.impute_mean(price_lag(spark, data_dir), "price_lag_1").select(
        *PANEL_KEYS, "price_lag_1"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each panel row's week start date (Monday)."""
    return (
        _panel(spark, data_dir)
        .select(*PANEL_KEYS)
        .withColumns(calendar.calendar_parts("week"))
    )


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag panel rows whose week contains a national holiday."""
    has_holiday = calendar.holiday_flag("week", Calendar().holidays)
    return _panel(spark, data_dir).select(*PANEL_KEYS, has_holiday.alias("has_holiday"))


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's quantity with its one-, two- and four-row lags."""
    return _select_history_features(spark, data_dir, "lag_1", "lag_2", "lag_4")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quantity over the four rows preceding each panel row."""
    return _select_history_features(spark, data_dir, "roll_mean_4")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of quantity over the four rows preceding each panel row."""
    return _select_history_features(spark, data_dir, "roll_std_4")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum quantity over the four rows preceding each panel row."""
    return _select_history_features(spark, data_dir, "roll_min_4")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum quantity over the four rows preceding each panel row."""
    return _select_history_features(spark, data_dir, "roll_max_4")


def drop_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with any missing lag or rolling feature, as in training."""
    return features.drop_warmup(
        _select_history_features(spark, data_dir, *HISTORY_FEATURES)
    )


def zero_fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing lag and rolling features with 0, as in forecasting."""
    return features.zero_fill(
        _select_history_features(spark, data_dir, *HISTORY_FEATURES), HISTORY_FEATURES
    )


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week in the modelling table, which determines the holdout cutoff."""
    return panel.latest_week(_table(spark, data_dir))


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each modelling row to the training or validation set."""
    return holdout.split_holdout(
        _table(spark, data_dir).select(*PANEL_KEYS, "qty")
    ).rows.drop("label")


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelling row's quantity and log-transformed training label."""
    return holdout.with_label(_table(spark, data_dir).select(*PANEL_KEYS, "qty"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelling row's quantity and its numeric features in model input order."""
    return holdout.build_feature_matrix(_table(spark, data_dir), "qty")


def inverse_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelling row's score and the unrounded predicted quantity used for validation."""
    return with_predictions(_table(spark, data_dir), formula_scorer).select(
        *PANEL_KEYS, "log_score", "predicted_qty"
    )


def round_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelling row's score and the whole-unit quantity used in forecast output."""
    return with_predictions(_table(spark, data_dir), formula_scorer).select(
        *PANEL_KEYS, "log_score", "quantity"
    )


def wmape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the formula scorer's validation WMAPE, the metric used for hyperparameter tuning."""
    return _predict_validation_rows(spark, data_dir).select(
        metrics.wmape("qty", "predicted_qty").alias("wmape")
    )


def log_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the formula scorer's log-scale validation MAE, the metric used for early stopping."""
    mae = metrics.mean_absolute_error("label", "log_score")
    return _predict_validation_rows(spark, data_dir).select(mae.alias("log_mae"))


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exported model in this library's format, reload it and score each modelling row."""
    path = new_scratch_path(spark, "model")
    save_model(spark, path, load_current_model(spark, data_dir))
    return TreeScorer(load_model(spark, path).model)(_table(spark, data_dir)).select(
        *PANEL_KEYS, "log_score"
    )


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the October to December modelling rows used to prioritise series."""
    return _table(spark, data_dir).filter(selection.in_recent_months())


def seed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling rows used to initialise the forecast."""
    return timeline.get_seed_history(_table(spark, data_dir))


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid of weeks and series to forecast."""
    return timeline.build_future_grid(
        selection.select_priority_series(
            selection.compute_series_totals(_table(spark, data_dir))
        )
    )


def extend_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend recent history with placeholder rows for the forecast weeks."""
    return timeline.build_priority_timeline(
        _table(spark, data_dir).select(*PANEL_KEYS, "qty", "price_lag_1")
    )


def forward_fill_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series' lagged price into the forecast weeks of the extended timeline."""
    return timeline.forward_fill(extend_timeline(spark, data_dir), "price_lag_1")


def stack_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five forecast weeks in one DataFrame, with the score and lag used for each quantity."""
    return recursion.Forecaster(formula_scorer).forecast(
        recursion.build_priority_state(_table(spark, data_dir))
    )


def format_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the forecast to the four-column delivery format."""
    return recursion.to_delivery_format(stack_forecasts(spark, data_dir))


def write_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast output files and read them back."""
    return generate_and_write_forecast(
        Sales.load(spark, data_dir), formula_scorer, new_scratch_path(spark, "forecast")
    ).delivered


def forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series and rows in the forecast."""
    forecast = stack_forecasts(spark, data_dir)
    return forecast.agg(
        F.expr("count_if(step = 1) AS series_count"), F.expr("count(*) AS row_count")
    )
