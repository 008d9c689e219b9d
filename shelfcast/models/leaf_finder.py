"""Vectorized leaf lookup for a batch of rows, run inside a Spark task.

Each leaf is defined by an interval on every feature. For each feature and each bin between its thresholds, a bitmask
marks the leaves whose interval covers the bin. ANDing a row's masks leaves one bit per tree, identifying its leaf
(based on Lucchese et al., "QuickScorer", SIGIR 2015). This takes a few array operations per feature and no branching.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

LEAVES_PER_MASK = 64
# Small enough for a slice's bitmasks to fit in the CPU cache.
ROWS_PER_SLICE = 512


class LeafFinder:
    """Maps input rows to leaf indices for a set of trees.

    ``lower`` (exclusive) and ``upper`` (inclusive) hold the leaf bounds, with one row per leaf and one column per
    feature. ``trees`` gives the range of leaf indices for each tree.
    """

    def __init__(
        self, lower: np.ndarray, upper: np.ndarray, trees: Sequence[range]
    ) -> None:
        groups = [
            tree[i : i + LEAVES_PER_MASK]
            for tree in trees
            for i in range(0, len(tree), LEAVES_PER_MASK)
        ]
        self._first_leaf = np.array([group.start for group in groups])
        self._first_group = np.searchsorted(
            self._first_leaf, [tree.start for tree in trees]
        )
        bounds = upper[trees[0].start : trees[-1].stop]
        self._gap_ends = [np.union1d(column, [np.inf]) for column in bounds.T]
        self._masks = [
            np.column_stack(
                [
                    _build_leaf_bitmask(
                        edges, lower[group, feature], upper[group, feature]
                    )
                    for group in groups
                ]
            )
            for feature, edges in enumerate(self._gap_ends)
        ]

    def locate(
        self, features: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice with its leaf indices per row and tree. Missing values follow the right branch."""
        bins = [
            np.searchsorted(edges[:-1], column)
            for edges, column in zip(self._gap_ends, features, strict=True)
        ]
        for start in range(0, len(features[0]), ROWS_PER_SLICE):
            row_slice = slice(start, start + ROWS_PER_SLICE)
            leaf_masks = self._masks[0].take(bins[0][row_slice], axis=0)
            for masks, bin_indices in zip(self._masks[1:], bins[1:], strict=True):
                leaf_masks &= masks.take(bin_indices[row_slice], axis=0)
            leaves = self._first_leaf + np.bitwise_count(leaf_masks - np.uint64(1))
            if len(self._first_group) < len(self._first_leaf):
                # A large tree spans several masks, only one of which is nonzero.
                leaves = np.add.reduceat(
                    np.where(leaf_masks != 0, leaves, 0), self._first_group, axis=1
                )
            yield row_slice, leaves


def leaf_sums(
    finders: Sequence[LeafFinder], features: Sequence[np.ndarray], per_leaf: np.ndarray
) -> np.ndarray:
    """Sum ``per_leaf`` over the leaves that each row reaches."""
    sums = np.zeros((len(features[0]), *per_leaf.shape[1:]))
    for finder in finders:
        for row_slice, leaves in finder.locate(features):
            sums[row_slice] += per_leaf.take(leaves, axis=0).sum(axis=1)
    return sums


def arrow_to_numpy(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays, mapping nulls to NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a ``(width, num_rows)`` matrix, mapping null elements to NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T


def numpy_to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def _build_leaf_bitmask(
    bin_edges: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    in_bounds = (lower < bin_edges[:, None]) & (bin_edges[:, None] <= upper)
    return np.bitwise_or.reduce(
        in_bounds.astype(np.uint64) << np.arange(len(lower), dtype=np.uint64), axis=1
    )


# Pickle this module by value so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
