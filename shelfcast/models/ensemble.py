"""A common representation for tree ensembles, whether trained here or exported from another tool."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError, ModelNotFoundError
from shelfcast.settings import FEATURES

# Capped because models are sent to every executor. The limit is four times the size of 2,000 trees of depth six.
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A tree node. The root is 1; node n routes a row to 2n if its feature is at most the threshold, else to 2n + 1.

    ``node_value`` is the prediction at a leaf, or the expected prediction at an internal node.
    """

    tree_no: int
    node_no: int
    split_feature: str | None
    split_threshold: float | None
    node_value: float

    @property
    def is_leaf(self) -> bool:
        """Whether the node is a leaf, meaning its split feature or threshold is missing."""
        return self.split_feature is None or self.split_threshold is None


class Leaf(NamedTuple):
    """A leaf with the per-feature bounds and contributions accumulated along its decision path."""

    node_no: int
    value: float
    lower: dict[str, float]
    upper: dict[str, float]
    credits: dict[str, float]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose leaf values sum to a log score. See ``shelfcast.models.scoring`` for inference."""

    nodes: tuple[Node, ...]
    features: tuple[str, ...] = FEATURES

    def __post_init__(self) -> None:
        if not 0 < len(self.nodes) <= MAX_NODES:
            raise InputError(f"a model must have between 1 and {MAX_NODES:,} nodes")
        if unknown_features := {
            node.split_feature for node in self.nodes if not node.is_leaf
        } - set(self.features):
            raise InputError(
                f"the model splits on unknown features: {sorted(unknown_features)}"
            )

    @cached_property
    def trees(self) -> dict[int, dict[int, Node]]:
        """The nodes keyed by tree number and node number, in boosting order."""
        trees: dict[int, dict[int, Node]] = {}
        for node in self.nodes:
            trees.setdefault(node.tree_no, {})[node.node_no] = node
        return dict(sorted(trees.items()))

    @cached_property
    def leaves(self) -> list[list[Leaf]]:
        """The leaves of each tree, from left to right."""
        return [
            list(_iter_subtree_leaves(tree, 1, {}, {}, {}))
            for tree in self.trees.values()
        ]

    @property
    def base_score(self) -> float:
        """The expected score before any feature contributions: the sum of the root values."""
        return math.fsum(tree[1].node_value for tree in self.trees.values())

    def first_trees(self, count: int) -> "TreeEnsemble":
        """Return the model truncated to its first ``count`` trees."""
        selected_trees = list(self.trees.values())[:count]
        return TreeEnsemble(
            tuple(node for tree in selected_trees for node in tree.values()),
            self.features,
        )

    def weighted_nodes(
        self, rows_per_leaf: Sequence[int]
    ) -> Iterator[tuple[Node, int]]:
        """Yield each node and its row count, with internal nodes set to the row-weighted mean of their children."""
        leaf_row_counts = iter(rows_per_leaf)
        for tree, leaves in zip(self.trees.values(), self.leaves, strict=True):
            row_counts = {leaf.node_no: next(leaf_row_counts) for leaf in leaves}
            values = {leaf.node_no: leaf.value for leaf in leaves}
            for node_no, node in sorted(tree.items(), reverse=True):
                if not node.is_leaf:
                    left, right = 2 * node_no, 2 * node_no + 1
                    row_counts[node_no] = row_counts[left] + row_counts[right]
                    left_weight = (
                        row_counts[left] / row_counts[node_no]
                        if row_counts[node_no]
                        else 0.5
                    )
                    values[node_no] = (
                        left_weight * values[left] + (1 - left_weight) * values[right]
                    )
                yield node._replace(node_value=values[node_no]), row_counts[node_no]


def _iter_subtree_leaves(
    tree: dict[int, Node],
    node_no: int,
    lower: dict[str, float],
    upper: dict[str, float],
    contributions: dict[str, float],
) -> Iterator[Leaf]:
    node = tree[node_no]
    if node.is_leaf:
        yield Leaf(node_no, node.node_value, lower, upper, contributions)
        return
    feature = node.split_feature
    threshold = node.split_threshold

    def compute_contributions(child_no: int) -> dict[str, float]:
        return contributions | {
            feature: contributions.get(feature, 0.0)
            + (tree[child_no].node_value - node.node_value)
        }

    left_upper = upper | {feature: min(threshold, upper.get(feature, math.inf))}
    right_lower = lower | {feature: max(threshold, lower.get(feature, -math.inf))}
    yield from _iter_subtree_leaves(
        tree, 2 * node_no, lower, left_upper, compute_contributions(2 * node_no)
    )
    yield from _iter_subtree_leaves(
        tree,
        2 * node_no + 1,
        right_lower,
        upper,
        compute_contributions(2 * node_no + 1),
    )


def load_exported_models(model_nodes: DataFrame) -> dict[str, TreeEnsemble]:
    """Load all models, keyed by name, from a table with one row per node. Enforces the size limit on collect."""
    rows = (
        model_nodes.select("model_name", *Node._fields).limit(MAX_NODES + 1).collect()
    )
    if len(rows) > MAX_NODES:
        raise InputError(
            f"the exported models have more than {MAX_NODES:,} nodes; load fewer at a time"
        )
    nodes_by_model: dict[str, list[Node]] = {}
    for name, *fields in sorted(rows, key=lambda row: row[:3]):
        nodes_by_model.setdefault(name, []).append(Node(*fields))
    return {name: TreeEnsemble(tuple(nodes)) for name, nodes in nodes_by_model.items()}


def load_exported_model(model_nodes: DataFrame, name: str) -> TreeEnsemble:
    """Load the named model from a table with one row per node."""
    models = load_exported_models(model_nodes.filter(F.col("model_name") == name))
    if name not in models:
        raise ModelNotFoundError(f"no exported model is named '{name}'")
    return models[name]
