"""Train gradient-boosted trees with absolute-error loss, following MLlib's algorithm one block of trees at a time."""

import hashlib
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from shelfcast.errors import InputError, OptionError, ShelfcastError
from shelfcast.models.ensemble import Node, TreeEnsemble
from shelfcast.models.growing import FitSpec, grow_boosted_trees
from shelfcast.models.histograms import TargetFn
from shelfcast.models.leaf_finder import leaf_sums
from shelfcast.models.mllib import SPLIT_CANDIDATES, TrainingMatrix, training_matrix
from shelfcast.models.scoring import TreeScorer
from shelfcast.session import map_concurrently
from shelfcast.settings import SEED, FeatureList
from shelfcast.sources.files import Journal

log = logging.getLogger(__name__)

# Minimum rows per leaf with no L2 penalty, and minimum split gain per unit of L1 penalty.
BASE_LEAF_ROWS = 20
GAIN_PER_L1 = 1e-4


@dataclass(frozen=True)
class Budget:
    """Limits for a hyperparameter search: number of trials, trees per fit, and early-stopping patience in trees."""

    trials: int = 50
    trees: int = 2000
    patience: int = 100

    def __post_init__(self) -> None:
        if min(self.trials, self.trees, self.patience) < 1:
            raise OptionError("trials, trees and patience must be at least 1")


@dataclass(frozen=True)
class TreeSettings:
    """Tunable hyperparameters common to gradient boosting libraries.

    Three have no MLlib equivalent and are approximated: ``leaves`` maps to the smallest depth that allows that many
    leaves, ``l1`` to the minimum split gain, and ``l2`` to the minimum rows per leaf. Trees are trained in blocks of
    ``block_trees``, which bounds both the work lost to an interruption and how far early stopping can overshoot.
    """

    learning_rate: float = 0.05
    leaves: int = 31
    row_share: float = 0.8
    feature_share: float = 0.8
    l1: float = 0.0
    l2: float = 0.0
    block_trees: int = 50

    @property
    def depth(self) -> int:
        """The maximum tree depth derived from ``leaves``."""
        return math.ceil(math.log2(self.leaves))

    @property
    def min_gain(self) -> float:
        """The minimum split gain derived from ``l1``."""
        return GAIN_PER_L1 * self.l1

    @property
    def min_leaf_rows(self) -> int:
        """The minimum rows per leaf derived from ``l2``."""
        return round(BASE_LEAF_ROWS * (1 + self.l2))

    @property
    def penalties(self) -> str:
        """The L1 and L2 penalties and their MLlib approximations, formatted for reports."""
        return f"L1 {self.l1:.3f} as split gain {self.min_gain:.2e}, L2 {self.l2:.3f} as {self.min_leaf_rows} leaf rows"


class EarlyStoppedFit(NamedTuple):
    """The model truncated to its best iteration, and the validation error per iteration until early stopping."""

    model: TreeEnsemble
    curve: list[float]

    @property
    def best_trees(self) -> int:
        """The tree count with the lowest validation error."""
        return len(self.model.trees)


class ResumableBooster:
    """A booster that can resume training in this process or, given a ``progress_folder``, in another one.

    Each block is fitted to the residuals of the preceding trees and checkpointed as soon as it completes. Completed
    trees are never retrained, and interrupting between blocks does not change the model.
    """

    def __init__(
        self,
        matrix: TrainingMatrix,
        settings: TreeSettings = TreeSettings(),
        progress_folder: str | None = None,
    ) -> None:
        self.matrix, self.settings = matrix, settings
        self._nodes: list[Node] = []
        self._blocks = (
            None
            if progress_folder is None
            else Journal(matrix.rows.sparkSession, progress_folder)
        )
        for block in () if self._blocks is None else self._blocks.records():
            if block["identity"] != compute_fit_fingerprint(matrix, settings):
                raise ShelfcastError(
                    f"{progress_folder} holds trees fitted on other rows or with other settings"
                )
            self._nodes += [Node(*fields) for fields in block["nodes"]]

    @property
    def trees(self) -> int:
        """The number of trees fitted so far."""
        return self._nodes[-1].tree_no if self._nodes else 0

    def grow_to(self, trees: int) -> TreeEnsemble:
        """Return a model with the given number of trees, training any that are missing."""
        train_jointly([self], trees)
        return TreeEnsemble(
            tuple(node for node in self._nodes if node.tree_no <= trees),
            self.matrix.features,
        )

    def next_block(self, limit: int) -> FitSpec:
        """Return the spec for the next block, without exceeding ``limit`` trees in total."""
        block_size = min(self.settings.block_trees, limit - self.trees)
        return FitSpec(
            boosting_estimator(self.settings, block_size, SEED + self.trees),
            self.matrix,
            self._target(),
        )

    def add_block(self, nodes: Sequence[Node]) -> None:
        """Append the trees trained for ``next_block``, checkpointing them if a progress folder is set."""
        block = [node._replace(tree_no=node.tree_no + self.trees) for node in nodes]
        if self._blocks is not None:
            self._blocks.append(
                {
                    "identity": compute_fit_fingerprint(self.matrix, self.settings),
                    "nodes": block,
                }
            )
        self._nodes += block
        log.info("fitted %d trees", self.trees)

    def _target(self) -> TargetFn:
        """Return the target function: labels for the first block, then residuals clipped to the learning rate.

        MLlib's first tree predicts the target mean at full weight; only later trees step along the residual's sign.
        Clipping makes that mean behave like such a step. It also keeps a single block from changing a score by much
        more than the learning rate.
        """
        if not self._nodes:
            return lambda labels, features: labels
        scorer = TreeScorer(self.grow_to(self.trees))
        rate = self.settings.learning_rate
        finders = scorer.finders
        leaf_values = scorer.leaf_values
        return lambda labels, features: np.clip(
            labels - leaf_sums(finders, list(features), leaf_values), -rate, rate
        )


def train_jointly(fits: Sequence[ResumableBooster], trees: int) -> None:
    """Train each fit to ``trees`` trees. Fits on the same block share data passes without affecting their results."""
    while pending := [fit for fit in fits if fit.trees < trees]:
        block_key = min((fit.trees, fit.settings.block_trees) for fit in pending)
        batch = [
            fit for fit in pending if (fit.trees, fit.settings.block_trees) == block_key
        ]
        for fit, nodes in zip(
            batch,
            grow_boosted_trees([fit.next_block(trees) for fit in batch]),
            strict=True,
        ):
            fit.add_block(nodes)


def compute_fit_fingerprint(matrix: TrainingMatrix, settings: TreeSettings) -> str:
    """Hash the inputs that determine a fit's trees: the data checksum, features and settings."""
    return hashlib.sha256(
        repr((matrix.checksum, matrix.features, settings)).encode()
    ).hexdigest()[:16]


def boosting_estimator(
    settings: TreeSettings, trees: int, seed: int = SEED
) -> GBTRegressor:
    """Build the MLlib estimator for the given settings."""
    return GBTRegressor(
        lossType="absolute",
        maxIter=trees,
        seed=seed,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInfoGain=settings.min_gain,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=SPLIT_CANDIDATES,
    )


def fit_model(
    rows: DataFrame,
    settings: TreeSettings = TreeSettings(),
    trees: int = Budget.trees,
    features: FeatureList = FeatureList(),
) -> TreeEnsemble:
    """Train one global model across all series on all stored modelling rows, without early stopping."""
    return ResumableBooster(training_matrix(rows, features), settings).grow_to(trees)


def fit_models(
    train_dfs: Sequence[DataFrame],
    settings: TreeSettings = TreeSettings(),
    trees: int = Budget.trees,
) -> list[TreeEnsemble]:
    """Train one model per DataFrame as ``fit_model`` would, using no more data passes than a single fit."""
    matrices = map_concurrently(train_dfs[0].sparkSession, training_matrix, train_dfs)
    fits = [ResumableBooster(matrix, settings) for matrix in matrices]
    train_jointly(fits, trees)
    return [fit.grow_to(trees) for fit in fits]


def fit_early_stopping(
    fit: ResumableBooster, validation_df: DataFrame, budget: Budget = Budget()
) -> EarlyStoppedFit:
    """Train until the validation error has not improved for ``budget.patience`` trees or the tree limit is reached."""
    num_trees = min(fit.trees or fit.settings.block_trees, budget.trees)
    while True:
        model = fit.grow_to(num_trees)
        curve = _compute_validation_curve(model, validation_df)
        best_iter = find_best_iteration(curve, budget.patience)
        if num_trees >= min(best_iter + budget.patience, budget.trees):
            return EarlyStoppedFit(
                model.first_trees(best_iter), curve[: best_iter + budget.patience]
            )
        num_trees = min(num_trees + fit.settings.block_trees, budget.trees)


def train_jointly_with_early_stopping(
    fits: Mapping[int, ResumableBooster], validation_df: DataFrame, budget: Budget
) -> Iterator[list[int]]:
    """Train fits jointly with the stopping rule of ``fit_early_stopping``, yielding their IDs as they finish."""

    def should_stop(fit: ResumableBooster) -> bool:
        if fit.trees >= budget.trees:
            return True
        best_iter = find_best_iteration(
            _compute_validation_curve(fit.grow_to(fit.trees), validation_df),
            budget.patience,
        )
        return fit.trees >= best_iter + budget.patience

    while fits:
        num_trees = min(
            budget.trees,
            *(fit.trees + fit.settings.block_trees for fit in fits.values()),
        )
        batch_ids = [
            fit_id
            for fit_id, fit in fits.items()
            if min(fit.trees + fit.settings.block_trees, budget.trees) == num_trees
        ]
        train_jointly([fits[fit_id] for fit_id in batch_ids], num_trees)
        stopped_ids = list(
            compress(
                batch_ids,
                map_concurrently(
                    validation_df.sparkSession, should_stop, map(fits.get, batch_ids)
                ),
            )
        )
        yield stopped_ids
        fits = {
            fit_id: fit for fit_id, fit in fits.items() if fit_id not in stopped_ids
        }


def _compute_validation_curve(
    model: TreeEnsemble, validation_df: DataFrame
) -> list[float]:
    curve = [
        error
        for _, error in sorted(TreeScorer(model).loss_curve(validation_df).collect())
    ]
    if not curve:
        raise InputError("there are no validation rows to stop on")
    return curve


def find_best_iteration(curve: Sequence[float], patience: int) -> int:
    """Return the tree count with the lowest error, searching at most ``patience`` trees past the best so far."""
    best_iter = 1
    for iteration, error in enumerate(curve, start=1):
        if error < curve[best_iter - 1]:
            best_iter = iteration
        elif iteration - best_iter >= patience:
            break
    return best_iter
