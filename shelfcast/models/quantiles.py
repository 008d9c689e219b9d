"""Demand quantile estimation with a quantile regression forest.

MLlib has no quantile loss. Instead, a random forest groups rows with similar demand, each leaf stores the quantiles
of its training labels, and a row's estimate is the mean over its leaves (based on Meinshausen,
"Quantile Regression Forests", JMLR 2006). This rules out quantile crossing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.growing import grow_forest
from shelfcast.models.mllib import SPLIT_CANDIDATES, training_matrix
from shelfcast.models.scoring import TreeScorer
from shelfcast.settings import FEATURES, SEED

FOREST_TREES = 100
FOREST_DEPTH = 8
# Large enough that a leaf's tail quantiles are based on several rows.
MIN_LEAF_ROWS = 50
# Gives the quantiles a relative resolution of about 0.1%.
BINS_PER_LOG_UNIT = 1000


@dataclass(frozen=True)
class QuantileForest:
    """A fitted forest with per-leaf label quantiles at ``percents``."""

    forest: TreeScorer
    percents: tuple[int, ...]
    leaf_quantiles: np.ndarray

    def with_estimates(self, df: DataFrame) -> DataFrame:
        """Add ``score_p<percent>`` for each percentile, on the label's log scale."""
        mean_quantiles = self.forest.sum_over_trees(
            self.leaf_quantiles / len(self.forest.model.trees)
        )
        estimate_exprs = (
            f"_means[{i}] AS score_p{percent}"
            for i, percent in enumerate(self.percents)
        )
        return df.withColumn("_means", mean_quantiles).selectExpr(
            *df.columns, *estimate_exprs
        )


def fit_quantile_forest(
    train_df: DataFrame,
    percents: Sequence[int] = (10, 50, 90),
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> QuantileForest:
    """Fit a quantile regression forest for ``label`` on materialized training rows."""
    estimator = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=MIN_LEAF_ROWS,
        featureSubsetStrategy="0.6",
        maxBins=SPLIT_CANDIDATES,
        seed=seed,
    )
    forest = TreeScorer(
        TreeEnsemble(tuple(grow_forest(estimator, training_matrix(train_df))), FEATURES)
    )
    # Pre-aggregate a histogram per leaf before the shuffle. Its size does not grow with the leaf's row count.
    label_counts_df = forest.labels_per_leaf(train_df)
    histograms_df = label_counts_df.groupBy(
        "leaf", F.expr(f"floor(label * {BINS_PER_LOG_UNIT})")
    ).agg(F.expr("min(label) AS label"), F.expr("sum(n) AS n"))
    quantiles = F.percentile(
        "label", [percent / 100 for percent in percents], F.col("n")
    )
    leaf_quantiles = np.zeros((len(forest.leaf_values), len(percents)))
    for leaf, values in histograms_df.groupBy("leaf").agg(quantiles).collect():
        leaf_quantiles[leaf] = values
    return QuantileForest(forest, tuple(percents), leaf_quantiles)
