"""Jobs that train a model and save it for the forecast job."""

import logging
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.metrics import total_absolute_error, wmape
from shelfcast.functions.units import expected_units
from shelfcast.jobs.sales import Sales, SalesPaths
from shelfcast.models.boosting import (
    ResumableBooster,
    Budget,
    TreeSettings,
    compute_fit_fingerprint,
    fit_model,
)
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.mllib import training_matrix
from shelfcast.models.scoring import TreeScorer
from shelfcast.models.search import AdaptiveStudy, Study, Trial, ranked
from shelfcast.models.store import ModelRegistry, save_model
from shelfcast.operators.holdout import Holdout, split_holdout
from shelfcast.settings import PANEL_KEYS, Calendar, FeatureList
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import create_report_df, overwrite_partitions
from shelfcast.sources.tables import MODEL_NODES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """A trained model's hyperparameter search and its best trial."""

    study: Study
    best: Trial

    def summary(self) -> dict[str, Any]:
        """Return the best trial's holdout WMAPE, tree count and hyperparameters, plus the training budget."""
        return {
            "best_wmape": self.best.wmape,
            "best_trees": self.best.best_trees,
            "settings": asdict(self.best.settings),
            "budget": asdict(self.study.budget),
        }


class PromotionResult(NamedTuple):
    """The promotion decision and the validation predictions (``current_qty``, ``new_qty``) it was based on."""

    promoted: bool
    predictions: DataFrame


def run_training(
    spark: SparkSession,
    paths: SalesPaths,
    model_path: str,
    budget: Budget = Budget(),
    calendar: Calendar = Calendar(),
    study_cls: type[Study] = AdaptiveStudy,
    features: FeatureList = FeatureList(),
) -> TrainingReport:
    """Prepare the raw sales, tune hyperparameters on a time-based holdout, refit on all rows and save the model.

    Trials and the final fit's trees are checkpointed under ``model_path``, so rerunning the job on the same data
    resumes it. The final fit has no holdout for early stopping and uses the full tree budget.
    """
    holdout = split_holdout(
        Sales.read(spark, paths, calendar).modelling_table(features, stored=True),
        is_stored=True,
    )
    study = study_cls(holdout, f"{model_path}/trials", budget, features=features)
    report = TrainingReport(study, ranked(study.run())[0])
    log.info("finished the search: %s", report.summary())
    settings = report.best.settings
    run_final_fit(
        holdout.rows,
        model_path,
        settings,
        budget.trees,
        calendar,
        features,
        search=report.summary(),
    )
    return report


def run_final_fit(
    modelling_df: DataFrame,
    model_path: str,
    settings: TreeSettings = TreeSettings(),
    trees: int = Budget.trees,
    calendar: Calendar = Calendar(),
    features: FeatureList = FeatureList(),
    **metadata: Any,
) -> TreeEnsemble:
    """Fit on all rows of a materialized modelling table and save the model, overwriting any existing one.

    The settings and the calendar used to prepare the table are also saved for downstream jobs. Completed trees are
    checkpointed under ``model_path``, keyed by a fingerprint of the rows and settings, so an interrupted fit resumes.
    """
    matrix = training_matrix(modelling_df, features)
    model = ResumableBooster(
        matrix,
        settings,
        f"{model_path}/progress/{compute_fit_fingerprint(matrix, settings)}",
    ).grow_to(trees)
    save_model(
        modelling_df.sparkSession,
        model_path,
        model,
        settings=asdict(settings),
        calendar=calendar.to_json(),
        **metadata,
    )
    log.info("saved a model of %d trees at %s", trees, model_path)
    return model


def export_nodes(
    model: TreeEnsemble, model_name: str, modelling_df: DataFrame, nodes_path: str
) -> DataFrame:
    """Write a model to the nodes table, overwriting its ``model_name`` partition, and return the reloaded table.

    Each node's ``row_count`` is the number of modelling rows that reach it, and a split node's value is the mean over
    those rows. Explanations of the exported model therefore use the mean score of the modelling rows as the base value.
    """
    nodes = model.weighted_nodes(TreeScorer(model).rows_per_leaf(modelling_df))
    rows = ((model_name, *node, count) for node, count in nodes)
    nodes_df = create_report_df(
        modelling_df.sparkSession, rows, f"{MODEL_NODES.schema}, row_count bigint"
    )
    return overwrite_partitions(nodes_df, nodes_path, "model_name")


def run_promotion(
    holdout: Holdout,
    registry: ModelRegistry,
    name: str,
    settings: TreeSettings = TreeSettings(),
    trees: int = Budget.trees,
) -> PromotionResult:
    """Fit a model on the training set and promote it only if its validation error is lower than the active model's.

    The new model is always saved under ``name``, along with both models' WMAPE.
    """
    active_name, active_model = registry.active()
    if name == active_name:
        raise ValueError(f"'{name}' is the active model; give the new one another name")
    new_model = fit_model(holdout.train, settings, trees)
    scores = {
        "current_qty": TreeScorer(active_model).log_score(),
        "new_qty": TreeScorer(new_model).log_score(),
    }
    quantities = (expected_units(column).alias(column) for column in scores)
    predictions = materialize(
        holdout.valid.withColumns(scores).select(*PANEL_KEYS, "qty", *quantities)
    )
    is_better = total_absolute_error("qty", "new_qty") < total_absolute_error(
        "qty", "current_qty"
    )
    promoted, current_wmape, new_wmape = predictions.select(
        is_better, *(wmape("qty", c) for c in scores)
    ).first()
    registry.save(
        name,
        new_model,
        wmape=new_wmape,
        rival=active_name,
        rival_wmape=current_wmape,
        settings=asdict(settings),
    )
    if promoted:
        registry.activate(name)
    log.info(
        "WMAPE of %s: %s, of %s: %s; promoted: %s",
        name,
        new_wmape,
        active_name,
        current_wmape,
        promoted,
    )
    return PromotionResult(promoted, predictions)
