"""Evaluation queries for exported models and baselines."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import backtests
from shelfcast.jobs.sales import Sales
from shelfcast.models import evaluation
from shelfcast.models.ensemble import load_exported_model, load_exported_models
from shelfcast.models.scoring import TreeScorer
from shelfcast.operators.accuracy import compute_backtest_accuracy
from shelfcast.operators.holdout import split_holdout, get_validation_rows
from shelfcast.plans.defaults import (
    BACKTEST_ORIGINS,
    CANDIDATE_MODEL,
    CURRENT_MODEL,
    load_current_model,
)
from shelfcast.settings import PANEL_KEYS
from shelfcast.sources.tables import MODEL_NODES


def _load_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_validation_rows(Sales.load(spark, data_dir).modelling_table())


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the modelling table with the current model, returning predictions on the log scale and in units."""
    modelling_df = Sales.load(spark, data_dir).modelling_table()
    scored_df = evaluation.with_predictions(
        modelling_df, TreeScorer(load_current_model(spark, data_dir))
    )
    return scored_df.select(
        *PANEL_KEYS, "qty", "log_score", "predicted_qty", "quantity"
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WMAPE and log-scale MAE for each exported model on the last five weeks."""
    models = load_exported_models(MODEL_NODES.load(spark, data_dir))
    return evaluation.model_errors(_load_validation_rows(spark, data_dir), models)


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported model's validation loss after each tree, to find the best tree count."""
    models = load_exported_models(MODEL_NODES.load(spark, data_dir))
    return evaluation.loss_curves(_load_validation_rows(spark, data_dir), models)


def model_comparison_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate and current models' errors per store on the last five weeks."""
    nodes_df = MODEL_NODES.load(spark, data_dir)
    current = load_exported_model(nodes_df, CURRENT_MODEL)
    candidate = load_exported_model(nodes_df, CANDIDATE_MODEL)
    return evaluation.compare_by_store(
        _load_validation_rows(spark, data_dir), current, candidate
    )


def baseline_wmape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation WMAPE for five naive baselines, such as repeating the previous week."""
    df = Sales.load(spark, data_dir).modelling_table()
    return evaluation.baseline_errors(
        split_holdout(df.select(*PANEL_KEYS, "qty", "lag_1", "lag_4", "roll_mean_4"))
    )


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current model's multi-step error by backtesting from three forecast origins."""
    backtest_df = backtests.run_backtest(
        Sales.load(spark, data_dir),
        load_current_model(spark, data_dir),
        BACKTEST_ORIGINS,
    )
    return compute_backtest_accuracy(backtest_df)


def accuracy_by_demand_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model to the Croston baseline on smooth, erratic, intermittent and lumpy series."""
    sales = Sales.load(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return backtests.accuracy_by_demand_class(sales, model, origin=BACKTEST_ORIGINS[-1])
