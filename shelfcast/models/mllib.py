"""MLlib adapters: prepare training input for tree estimators and convert the fitted models."""

import logging
import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.units import log_units
from shelfcast.models.ensemble import Node, TreeEnsemble
from shelfcast.models.histograms import TARGET_STEPS
from shelfcast.models.packed_rows import PACKED_SCHEMA, pack_rows
from shelfcast.settings import FEATURES, PANEL_KEYS, FeatureList
from shelfcast.sources.scratch import checkpoint, temporary_folder

log = logging.getLogger(__name__)

# Each level of each tree scans all partitions, so they should be neither tiny nor huge. The partition count scales
# with the row count up to ``WIDE_PARTITIONS``, then stays fixed until partitions reach ``MAX_PARTITION_ROWS``.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 2_000_000
WIDE_PARTITIONS = 256
# Candidate split thresholds per feature: enough for every week of the year.
SPLIT_CANDIDATES = 64
# A sort prefix that is non-decreasing in (week, store). Spark compares the first sort key without fetching the rows.
# With week alone, nearly every comparison would tie and require random access to rows in the partition.
COARSE_ORDER = "unix_date(week) * 128D + coalesce(signum(store_id) * log1p(abs(double(store_id))), -64)"
# Read schema for a saved MLlib ensemble's node table, limited to the fields used here.
SAVED_NODES = """treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


@dataclass(frozen=True)
class TrainingMatrix:
    """Training rows (``label`` and features) in a deterministic order, reusable across fits."""

    rows: DataFrame
    features: tuple[str, ...]

    @cached_property
    def blocks(self) -> DataFrame:
        """The rows, packed once and checkpointed. Each block has a ``block`` ID and stays in its source partition."""
        hash_args = ", ".join(f"float({name})" for name in self.rows.columns)
        # Spark transfers one array column to Python faster than many scalar columns.
        values_col = (
            F.array("label", *self.features).cast("array<double>").alias("numbers")
        )
        hashed_df = self.rows.select(
            F.expr(f"xxhash64({hash_args}) AS hash"), values_col
        )
        return checkpoint(
            hashed_df.mapInArrow(pack_rows, PACKED_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )

    @property
    def checksum(self) -> int:
        """A checksum of the rows, hashed in single precision to ignore run-to-run floating-point noise in sums."""
        return (int(self._totals.high_hashes) << 32) + int(self._totals.low_hashes)

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self._totals.size)

    @cached_property
    def _totals(self) -> Row:
        columns = ("size", "high_hashes", "low_hashes")
        return self.blocks.selectExpr(
            *(f"zeroifnull(sum(CAST({c} AS decimal(28)))) AS {c}" for c in columns)
        ).first()

    def with_target(self, target: Column) -> DataFrame:
        """Return MLlib training input: a ``features`` vector and the rounded ``target`` as ``label``."""
        return self.rows.select(
            array_to_vector(F.array(*self.features)).alias("features"),
            rounded_target(target),
        )


def rounded_target(target: Column) -> Column:
    """Round ``target`` to the nearest multiple of ``1 / TARGET_STEPS`` and alias it as ``label``."""
    return (F.rint(target * TARGET_STEPS) / TARGET_STEPS).alias("label")


def training_matrix(
    rows: DataFrame, features: FeatureList = FeatureList()
) -> TrainingMatrix:
    """Eagerly pack the output of ``build_training_rows`` so concurrent fits do not repeat the work."""
    matrix = TrainingMatrix(build_training_rows(rows, features), features.names)
    row_count = matrix.count
    log.info("packed %d training rows", row_count)
    return matrix


def build_training_rows(
    rows: DataFrame, features: FeatureList = FeatureList()
) -> DataFrame:
    """Repartition and sort materialized feature rows, then select the label and features for training.

    MLlib samples by row position. Here the position depends only on the keys and the row count, so the model is
    independent of the input file layout and cluster size. Large stores are spread across all partitions to avoid skew.
    """
    row_count = rows.count()
    if row_count == 0:
        raise InputError(
            f"there are no rows to train on; a series needs more than {features.depth} weeks with sales"
        )
    num_partitions = max(
        min(math.ceil(row_count / MIN_PARTITION_ROWS), WIDE_PARTITIONS),
        math.ceil(row_count / MAX_PARTITION_ROWS),
    )
    partitioned_df = rows.repartition(num_partitions, *PANEL_KEYS).withColumn(
        "_coarse_order", F.expr(COARSE_ORDER)
    )
    sorted_df = partitioned_df.sortWithinPartitions("_coarse_order", *PANEL_KEYS)
    feature_cols = (F.col(name).cast("double") for name in features.names)
    return sorted_df.select(log_units("qty").alias("label"), *feature_cols)


def to_ensemble(
    spark: SparkSession,
    fitted: GBTRegressionModel | RandomForestRegressionModel,
    features: tuple[str, ...] = FEATURES,
) -> TreeEnsemble:
    """Convert a fitted MLlib model to a ``TreeEnsemble`` via its saved node table, scaling values by tree weight.

    A split node's prediction is the mean target of its rows, i.e. the mean of its children weighted by row count.
    """
    with temporary_folder(spark, "trees") as model_dir:
        fitted.write().session(spark).save(model_dir)
        node_rows = (
            spark.read.schema(SAVED_NODES).parquet(f"{model_dir}/data").collect()
        )
    saved_nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
    nodes = []

    def read_subtree(tree_id: int, saved_id: int, node_no: int, weight: float) -> None:
        node = saved_nodes[tree_id, saved_id]
        if node.leftChild < 0:
            nodes.append(
                Node(tree_id + 1, node_no, None, None, weight * node.prediction)
            )
            return
        feature_index, [threshold] = node.split
        nodes.append(
            Node(
                tree_id + 1,
                node_no,
                features[feature_index],
                threshold,
                weight * node.prediction,
            )
        )
        read_subtree(tree_id, node.leftChild, 2 * node_no, weight)
        read_subtree(tree_id, node.rightChild, 2 * node_no + 1, weight)

    weights = fitted.treeWeights
    weight_divisor = (
        len(weights) if isinstance(fitted, RandomForestRegressionModel) else 1
    )
    for tree_id, weight in enumerate(weights):
        read_subtree(tree_id, 0, 1, weight / weight_divisor)
    return TreeEnsemble(tuple(nodes), features)
