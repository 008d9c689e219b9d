"""Train boosted trees and random forests from histograms aggregated over all rows, with one Spark job per level.

MLlib's ``fit`` caches several JVM objects per row. Once they spill out of executor memory, every level reads them
back from disk one by one. This module instead caches rows in large blocks, at a few dozen bytes per row. It follows
the estimator's split rules and random sampling, so it produces the same trees. Fits trained jointly share every job,
and fits on the same matrix also share its cached rows.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import tee
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.ensemble import Node
from shelfcast.models.histograms import (
    BLOCK_SCHEMA,
    PAGE_CELLS,
    SHARED_BLOCK_SCHEMA,
    Splits,
    TargetFn,
    Tree,
    add_by_fit,
    bin_drawn_rows,
    bin_rows,
    next_round,
    sum_forest_moments,
    sum_round_moments,
)
from shelfcast.models.mllib import TrainingMatrix
from shelfcast.models.packed_rows import pick_rows
from shelfcast.session import map_concurrently

# Approximate sample size for computing bin thresholds. The trees themselves are trained on all rows.
THRESHOLD_ROWS = 10_000
# At the minimum, a task takes well under a second per level. Sums are exact, so partitioning never changes a model.
MIN_TASK_ROWS, MAX_TASK_ROWS = 500_000, 16_000_000
MAX_COLLECTED_HISTOGRAMS = 512
# Bytes per bin counted against a forest's ``maxMemoryInMB``, which limits the number of nodes per data pass.
BIN_BYTES = 24
EPSILON = np.finfo(float).eps

Estimator = GBTRegressor | RandomForestRegressor


class FitSpec(NamedTuple):
    """An absolute-loss estimator with its training matrix and target function."""

    estimator: GBTRegressor
    matrix: TrainingMatrix
    target: TargetFn


def grow_boosted_trees(fits: Sequence[FitSpec]) -> list[list[Node]]:
    """Train each fit's trees, with tree weights applied. All estimators must share a seed, bin count and tree count."""
    spark = fits[0].matrix.rows.sparkSession
    [(seed, max_bins, num_trees)] = {
        (gbt.getSeed(), gbt.getMaxBins(), gbt.getMaxIter()) for gbt, _, _ in fits
    }
    targets_by_matrix: dict[TrainingMatrix, dict[int, TargetFn]] = {}
    for fit_id, fit in sorted(
        enumerate(fits), key=lambda pair: -pair[1].estimator.getSubsamplingRate()
    ):
        targets_by_matrix.setdefault(fit.matrix, {})[fit_id] = fit.target
    thresholds = dict(
        zip(
            targets_by_matrix,
            map_concurrently(
                spark,
                lambda matrix: _compute_bin_thresholds(matrix, max_bins, seed),
                targets_by_matrix,
            ),
        )
    )
    shapes = [
        (len(fit.matrix.features), max(map(len, thresholds[fit.matrix])) + 1)
        for fit in fits
    ]
    rates_by_matrix = {
        matrix: [
            fits[fit_id].estimator.getSubsamplingRate()
            for fit_id in targets_by_matrix[matrix]
        ]
        for matrix in targets_by_matrix
    }
    bagged_df = _with_bagging_masks(rates_by_matrix, num_trees, seed).coalesce(
        _compute_task_count(*targets_by_matrix)
    )
    binnings = [
        (thresholds[matrix], target_fns)
        for matrix, target_fns in targets_by_matrix.items()
    ]
    trees: list[tuple[Tree, ...]] = [()] * len(fits)
    with _cached(
        bagged_df.mapInArrow(partial(bin_rows, binnings), SHARED_BLOCK_SCHEMA).rdd
    ) as blocks:
        for tree_idx in range(num_trees):
            with _cached(blocks.map(partial(next_round, tuple(trees)))) as sampled_rdd:
                for fit_id, builder in enumerate(
                    _run_boosting_round(sampled_rdd, fits, shapes, seed + tree_idx)
                ):
                    trees[fit_id] += (
                        builder.weighted(
                            fits[fit_id].estimator.getStepSize() if tree_idx else 1.0
                        ),
                    )
    return [
        _trees_to_nodes(fit_trees, fit.matrix.features, thresholds[fit.matrix])
        for fit_trees, fit in zip(trees, fits, strict=True)
    ]


def grow_forest(estimator: RandomForestRegressor, matrix: TrainingMatrix) -> list[Node]:
    """Train a random forest, weighted so that summing the trees averages them. The trees share every data pass."""
    spark = matrix.rows.sparkSession
    seed = estimator.getSeed()
    num_trees = estimator.getNumTrees()
    thresholds = _compute_bin_thresholds(matrix, estimator.getMaxBins(), seed)
    bins_per_feature = [len(edges) + 1 for edges in thresholds]
    subsets = _sample_feature_subsets(
        spark, len(bins_per_feature), float(estimator.getFeatureSubsetStrategy()), seed
    )
    builders = [_TreeBuilder(estimator) for _ in range(num_trees)]
    node_stack = [(tree_idx, 1) for tree_idx in range(num_trees)]
    bagged_df = _with_bootstrap(matrix, num_trees, estimator.getSubsamplingRate(), seed)
    with _cached(
        bagged_df.mapInArrow(
            partial(bin_drawn_rows, thresholds, num_trees), BLOCK_SCHEMA
        ).rdd
    ) as blocks:
        while node_stack:
            batch = _pop_node_batch(
                node_stack,
                subsets,
                bins_per_feature,
                estimator.getMaxMemoryInMB() * 2**20,
            )
            requests = {
                tree_idx: (
                    dict(builders[tree_idx].splits),
                    builders[tree_idx].to_sum(nodes),
                )
                for tree_idx, nodes in batch.items()
            }
            partial_sums = blocks.mapPartitions(
                partial(
                    sum_forest_moments,
                    requests,
                    (len(bins_per_feature), max(bins_per_feature)),
                )
            )
            histograms = partial_sums.reduceByKey(
                add, min(len(requests), blocks.getNumPartitions())
            ).collectAsMap()
            for tree_idx in _sort_in_scala_map_order(spark, batch):
                builders[tree_idx].absorb(
                    requests[tree_idx][1], histograms.pop(tree_idx)
                )
                for node, subset in batch[tree_idx].items():
                    node_stack += [
                        (tree_idx, child)
                        for child in builders[tree_idx].split(node, subset)
                    ]
    return _trees_to_nodes(
        [builder.weighted(1 / num_trees) for builder in builders],
        matrix.features,
        thresholds,
    )


class _TreeBuilder:
    """Tracks a partially built tree's splits and the histograms needed to split it further."""

    def __init__(self, estimator: Estimator) -> None:
        self.splits: Splits = {}
        self._estimator = estimator
        self._moments: dict[int, np.ndarray] = {}
        self._histograms: dict[int, np.ndarray] = {}

    def to_sum(self, nodes: Iterable[int]) -> list[int]:
        """Return the nodes to aggregate before ``nodes`` can be split. Only the smaller of two siblings is needed."""
        if not self.splits:
            return [1]
        sibling_pairs = {
            (node & ~1, node | 1) for node in nodes if node not in self._histograms
        }
        return sorted(
            min(pair, key=lambda node: self._moments[node][0]) for pair in sibling_pairs
        )

    def absorb(self, nodes: Sequence[int], histograms: np.ndarray) -> None:
        """Store the nodes' histograms and derive each sibling's by subtraction from the parent's."""
        for node, histogram in zip(nodes, histograms, strict=True):
            self._histograms[node] = histogram
            if self.splits:
                self._histograms[node ^ 1] = self._histograms.pop(node // 2) - histogram
            else:
                self._moments[node] = histogram[:, 0].sum(axis=1)

    def split(self, node: int, subset: list[int]) -> list[int]:
        """Apply the best valid split in the feature subset, if any, and return the children that can split further."""
        histogram = self._histograms.pop(node)
        max_depth = self._estimator.getMaxDepth()
        if node.bit_length() > max_depth or not (
            best_split := _find_best_split(histogram, subset, self._estimator)
        ):
            return []
        self.splits[node], *child_moments = best_split
        children = []
        for child, moments in enumerate(child_moments, start=2 * node):
            self._moments[child] = moments.copy()
            if child.bit_length() <= max_depth and abs(_variance(moments)) >= EPSILON:
                self._histograms[node] = histogram
                children.append(child)
        return children

    def weighted(self, weight: float) -> Tree:
        """Return the finished tree, where each node's value is its mean target scaled by ``weight``."""
        return self.splits, {
            node: weight * _mean(moments) for node, moments in self._moments.items()
        }


def _with_bagging_masks(
    rates_by_matrix: Mapping[TrainingMatrix, Sequence[float]], trees: int, seed: int
) -> DataFrame:
    """Build the input for ``bin_rows``. Each matrix's sampling rates must be descending; they share one random draw."""

    def build_mask_expr(tree_idx: int, rates: Sequence[float]) -> str:
        rand_expr = f"rand({seed + tree_idx + 1})"
        if all(len(matrix_rates) == 1 for matrix_rates in rates_by_matrix.values()):
            return f"transform(array_repeat(0, size), _ -> {rand_expr} < {rates[0]}D)"
        cases = " ".join(
            f"WHEN draw < {rates[i]}D THEN {i + 1}S"
            for i in reversed(range(len(rates)))
        )
        return f"transform(transform(array_repeat(0, size), _ -> {rand_expr}), draw -> CASE {cases} ELSE 0S END)"

    dfs = []
    for matrix_idx, (matrix, rates) in enumerate(rates_by_matrix.items()):
        mask_exprs = ", ".join(
            build_mask_expr(tree_idx, rates) for tree_idx in range(trees)
        )
        dfs.append(
            matrix.blocks.selectExpr(
                f"{matrix_idx} AS matrix", "packed", f"array({mask_exprs}) AS bags"
            )
        )
    return reduce(DataFrame.union, dfs)


def _with_bootstrap(
    matrix: TrainingMatrix, trees: int, share: float, seed: int
) -> DataFrame:
    """Return the ``packed`` rows with a ``bags`` column of bootstrap sample counts per row and tree."""
    spark = matrix.rows.sparkSession
    # The lambda makes Spark stream a block's cells. Two consecutive plain explodes would buffer them all in memory.
    offsets_df = matrix.blocks.selectExpr(
        "block", f"explode(transform(sequence(0, size - 1), n -> n * {trees})) AS start"
    )
    cells_df = offsets_df.selectExpr(
        "*", f"explode(sequence(0, {trees - 1})) AS tree"
    ).selectExpr("0 AS stratum", "struct(block, start + tree AS cell)")
    # Of Spark's APIs for sampling with replacement, only the JVM's stratified sampler matches the estimator's draws.
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    cell_encoder = encoders.tuple(encoders.LONG(), encoders.INT())
    keyed_rdd = getattr(cells_df._jdf, "as")(
        encoders.tuple(encoders.INT(), cell_encoder)
    ).javaRDD()
    pair_rdd = spark._jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(keyed_rdd)
    sampled_rdd = pair_rdd.sampleByKey(True, {0: share}, seed + 1).values().rdd()
    sampled_df = DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd, cell_encoder).toDF(), spark
    ).toDF("block", "cell")
    word_exprs = ", ".join(
        f"sum(if(shiftright(cell % {PAGE_CELLS}, 3) = {word_idx}, shiftleft(1L, cell % 8 * 8), 0))"
        for word_idx in range(PAGE_CELLS // 8)
    )
    pages_df = sampled_df.groupBy(
        "block", F.expr(f"cell DIV {PAGE_CELLS} AS page")
    ).agg(F.expr(f"array({word_exprs}) AS words"))
    packed_df, pages_df = (
        df.repartition(_compute_task_count(matrix), "block")
        for df in (matrix.blocks, pages_df)
    )
    bags_df = pages_df.groupBy("block").agg(
        F.expr("collect_list(struct(page, words)) AS bags")
    )
    return packed_df.join(bags_df.hint("merge"), "block", "left").select(
        "packed", "bags"
    )


def _pop_node_batch(
    node_stack: list[tuple[int, int]],
    subsets: Iterator[list[int]],
    bins_per_feature: Sequence[int],
    available_bytes: int,
) -> dict[int, dict[int, list[int]]]:
    """Pop as many nodes as fit in ``available_bytes`` (at least one) and return their features by tree and node."""
    batch: dict[int, dict[int, list[int]]] = {}
    while node_stack:
        subset = next(subsets)
        available_bytes -= BIN_BYTES * sum(
            bins_per_feature[feature] for feature in subset
        )
        if batch and available_bytes < 0:
            break
        tree_idx, node = node_stack.pop()
        batch.setdefault(tree_idx, {})[node] = subset
    return batch


def _sort_in_scala_map_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Sort tree indices in Scala map order to match MLlib. The order determines each node's feature subset."""
    ordered_keys = (
        spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(trees), 0))
        .keysIterator()
        .mkString(" ")
    )
    return [int(key) for key in ordered_keys.split()]


def _trees_to_nodes(
    trees: Sequence[Tree], features: Sequence[str], thresholds: Sequence[np.ndarray]
) -> list[Node]:
    def flatten_subtree(tree_no: int, node: int) -> list[Node]:
        splits, node_values = trees[tree_no - 1]
        leaf = Node(tree_no, node, None, None, node_values[node])
        if node not in splits:
            return [leaf]
        descendants = flatten_subtree(tree_no, 2 * node) + flatten_subtree(
            tree_no, 2 * node + 1
        )
        if (
            len(descendants) == 2
            and descendants[0].node_value == descendants[1].node_value
        ):
            return [leaf]
        feature, split_bin = splits[node]
        threshold = float(thresholds[feature][split_bin])
        return [
            leaf._replace(split_feature=features[feature], split_threshold=threshold),
            *descendants,
        ]

    return [
        node
        for tree_no in range(1, len(trees) + 1)
        for node in flatten_subtree(tree_no, 1)
    ]


def _compute_task_count(*matrices: TrainingMatrix) -> int:
    """Return the task count per data pass, rounded up to a multiple of the core count if there are enough rows."""
    num_cores = matrices[0].rows.sparkSession.sparkContext.defaultParallelism
    num_rows = sum(matrix.count for matrix in matrices)
    min_tasks = max(num_cores, math.ceil(num_rows / MAX_TASK_ROWS))
    return min(math.ceil(num_rows / MIN_TASK_ROWS), min_tasks + -min_tasks % num_cores)


@contextmanager
def _cached(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def _run_boosting_round(
    sampled_rdd: RDD,
    fits: Sequence[FitSpec],
    shapes: Sequence[tuple[int, int]],
    seed: int,
) -> list[_TreeBuilder]:
    """Build the next tree for every fit, running one Spark job per level."""
    builders = [_TreeBuilder(fit.estimator) for fit in fits]
    subsets = _feature_subsets_by_fit(fits, seed)
    frontiers = {fit_id: [1] for fit_id in range(len(fits))}
    reduce_depth = (
        1
        if sampled_rdd.getNumPartitions() * len(fits) <= MAX_COLLECTED_HISTOGRAMS
        else 2
    )
    while frontiers:
        requests = {
            fit_id: (
                dict(builders[fit_id].splits),
                builders[fit_id].to_sum(frontiers[fit_id]),
                shapes[fit_id],
            )
            for fit_id in frontiers
        }
        histograms = sampled_rdd.mapPartitions(
            partial(sum_round_moments, requests)
        ).treeReduce(add_by_fit, reduce_depth)
        for fit_id, (_, aggregated_nodes, _) in requests.items():
            builders[fit_id].absorb(aggregated_nodes, histograms.pop(fit_id))
            if children := [
                child
                for node in frontiers.pop(fit_id)
                for child in builders[fit_id].split(node, next(subsets[fit_id]))
            ]:
                frontiers[fit_id] = children[::-1]
    return builders


def _feature_subsets_by_fit(
    fits: Sequence[FitSpec], seed: int
) -> list[Iterator[list[int]]]:
    """Return a ``_sample_feature_subsets`` iterator per fit, sampling once per distinct feature count and fraction."""
    spark = fits[0].matrix.rows.sparkSession
    configs = [
        (len(fit.matrix.features), float(fit.estimator.getFeatureSubsetStrategy()))
        for fit in fits
    ]
    iterators = {
        config: list(
            tee(_sample_feature_subsets(spark, *config, seed), configs.count(config))
        )
        for config in set(configs)
    }
    return [iterators[config].pop() for config in configs]


def _find_best_split(
    histogram: np.ndarray, subset: list[int], estimator: Estimator
) -> tuple[tuple[int, int], np.ndarray, np.ndarray] | None:
    """Return the valid split with the largest variance reduction and both children's moments, or None if none helps."""
    left = histogram[:, subset].cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    num_rows = np.maximum(total[0], 1)
    gains = (
        _variance(total)
        - left[0] / num_rows * _variance(left)
        - right[0] / num_rows * _variance(right)
    )
    gains[np.minimum(left[0], right[0]) < estimator.getMinInstancesPerNode()] = 0
    gains[gains < estimator.getMinInfoGain()] = 0
    subset_idx, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[subset_idx, split_bin] <= 0:
        return None
    return (
        (subset[subset_idx], split_bin),
        left[:, subset_idx, split_bin],
        right[:, subset_idx, split_bin],
    )


def _mean(moments: np.ndarray) -> float:
    return float(moments[1] / max(moments[0], 1))


def _variance(moments: np.ndarray) -> np.ndarray:
    num_rows = np.maximum(moments[0], 1)
    return (moments[2] + moments[3] - moments[1] * moments[1] / num_rows) / num_rows


def _sample_feature_subsets(
    spark: SparkSession, features: int, share: float, seed: int
) -> Iterator[list[int]]:
    """Yield candidate split features for successive nodes, reservoir-sampled with Spark's own RNG."""
    seed_rng = spark._jvm.java.util.Random(seed)
    rng_class = spark._jvm.org.apache.spark.util.random.XORShiftRandom
    while True:
        subset = list(range(math.ceil(share * features)))
        rng = rng_class(seed_rng.nextLong())
        for feature in range(len(subset), features):
            if (subset_idx := int(rng.nextDouble() * (feature + 1))) < len(subset):
                subset[subset_idx] = feature
        yield subset


def _compute_bin_thresholds(
    matrix: TrainingMatrix, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute thresholds that split each feature into about ``bins`` bins, or one bin per distinct value if fewer."""
    positions_df = matrix.blocks.selectExpr("block", "explode(sequence(0, size - 1))")
    spark = matrix.rows.sparkSession
    fraction = min(THRESHOLD_ROWS / matrix.count, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = positions_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        positions_df = DataFrame(
            spark._jsparkSession.createDataFrame(
                sampled_rdd, positions_df._jdf.schema()
            ),
            spark,
        )
    positions_by_block: dict[int, list[int]] = {}
    for block, position in positions_df.collect():
        positions_by_block.setdefault(block, []).append(position)
    sampled_df = matrix.blocks.coalesce(_compute_task_count(matrix)).mapInArrow(
        partial(pick_rows, positions_by_block), "numbers array<double>"
    )
    _, *columns = np.array([row.numbers for row in sampled_df.collect()]).T
    return [
        _equal_frequency_thresholds(
            column, fraction * matrix.count, min(bins, matrix.count)
        )
        for column in columns
    ]


def _equal_frequency_thresholds(
    sample: np.ndarray, expected_count: float, bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. Any shortfall from ``expected_count`` is zero-filled."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_count - counts.sum()) > EPSILON * counts.sum() * 100:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum().tolist()
    if len(midpoints) < bins:
        return midpoints
    thresholds = []
    target_count = expected_count / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:], strict=False
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_count / bins
    return np.array(thresholds)
