"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, built and searched one level at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

FINGERPRINT_BITS = 64
LEAF_SIZE = 16
VANTAGE_TRIALS = 4
QUERY_BATCH_SIZE = 2048
COMPARISON_BATCH_SIZE = 2**20


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of bits that differ between unsigned fingerprints."""
    return np.bitwise_count(left ^ right).view(np.int8)


class Queries(NamedTuple):
    """Query fingerprints, each with a ``free`` mask of the bits in which a neighbour can still differ."""

    points: np.ndarray
    free: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "Queries":
        """Create queries in which every bit is allowed to differ."""
        return cls(points, np.full(len(points), 2**FINGERPRINT_BITS - 1, np.uint64))


class VantageTree:
    """A complete binary tree. Node ``n`` routes points inside its vantage radius to ``2n``, others to ``2n + 1``.

    By the triangle inequality, if two points are at most ``reach`` apart, their distances to any vantage point differ
    by at most ``reach``. A search therefore only visits the other child when it is within ``reach`` of the radius.

    The bound is tight only if every differing bit changes the distance to the vantage point in the same direction.
    Crossing a radius with no slack, which is always the case at a reach of 2, therefore rules out half of the bits.
    About one bit remains after six crossings, so few searches cross more often, regardless of tree depth.
    """

    def __init__(self, points: np.ndarray, depth: int, reach: int) -> None:
        self.depth, self._reach = depth, reach
        self._vantages = np.zeros(2**depth, np.uint64)
        self._radii = np.zeros(2**depth, np.int8)
        nodes = np.ones(len(points), np.int64)
        for level in range(depth):
            order = np.argsort(nodes, kind="stable")
            points, nodes = points[order], nodes[order]
            self._split_level(points, nodes - 2**level, 2**level)
            nodes = 2 * nodes + (self._beyond_radius(points, nodes) > 0)

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond_radius(points, nodes) > 0)
        return nodes - 2**self.depth

    def reachable_leaves(
        self, queries: Queries
    ) -> Iterator[tuple[Queries, np.ndarray]]:
        """Yield batches of (query, leaf) pairs that cannot be pruned by the triangle inequality."""
        for start in range(0, len(queries.points), QUERY_BATCH_SIZE):
            batch = Queries(
                *(values[start : start + QUERY_BATCH_SIZE] for values in queries)
            )
            nodes = np.ones(len(batch.points), np.int64)
            for _ in range(self.depth):
                batch, nodes = self._descend(batch, nodes)
            yield batch, nodes - 2**self.depth

    def _descend(
        self, queries: Queries, nodes: np.ndarray
    ) -> tuple[Queries, np.ndarray]:
        """Route each query to its child node, and also to the sibling if its free bits allow crossing the radius."""
        margins = self._beyond_radius(queries.points, nodes)
        children = 2 * nodes + (margins > 0)
        boundary_indices = np.flatnonzero(
            (margins <= self._reach) & (margins > -self._reach)
        )
        points = queries.points[boundary_indices]
        free_bits = queries.free[boundary_indices]
        margins = margins[boundary_indices]
        differing_bits = points ^ self._vantages[nodes[boundary_indices]]
        min_flips = np.maximum(margins, 1 - margins)
        crossing_bits = free_bits & np.where(
            margins > 0, differing_bits, ~differing_bits
        )
        crossing_indices = np.flatnonzero(np.bitwise_count(crossing_bits) >= min_flips)
        # Each bit flip in the wrong direction needs a second flip to offset it.
        free_bits = np.where(min_flips + 2 > self._reach, crossing_bits, free_bits)
        next_queries = Queries(
            np.concatenate([queries.points, points[crossing_indices]]),
            np.concatenate([queries.free, free_bits[crossing_indices]]),
        )
        return next_queries, np.concatenate(
            [children, children[boundary_indices[crossing_indices]] ^ 1]
        )

    def _beyond_radius(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return hamming_distance(points, self._vantages[nodes]) - self._radii[nodes]

    def _split_level(
        self, points: np.ndarray, nodes: np.ndarray, num_nodes: int
    ) -> None:
        """Pick each node's candidate vantage point with the lowest search cost, using the median distance as radius."""
        sizes = np.bincount(nodes, minlength=num_nodes)
        rows = np.arange(num_nodes)
        starts = lengths_to_offsets(sizes)[:-1]
        best_cost = np.full(num_nodes, np.inf)
        for trial in range(VANTAGE_TRIALS):
            vantage_points = points.take(
                starts + sizes * trial // VANTAGE_TRIALS, mode="clip"
            )
            counts = np.bincount(
                nodes * (FINGERPRINT_BITS + 1)
                + hamming_distance(points, vantage_points[nodes]),
                minlength=num_nodes * (FINGERPRINT_BITS + 1),
            )
            cumulative_counts = counts.reshape(num_nodes, FINGERPRINT_BITS + 1).cumsum(
                axis=1
            )
            imbalance = np.abs(2 * cumulative_counts - sizes[:, None])
            radii = imbalance.argmin(axis=1)
            lower_bounds = np.maximum(radii - self._reach, 0)
            upper_bounds = np.minimum(radii + self._reach, FINGERPRINT_BITS)
            boundary_counts = (
                cumulative_counts[rows, upper_bounds]
                - cumulative_counts[rows, lower_bounds]
            )
            cost = boundary_counts + imbalance[rows, radii]
            improved_nodes = np.flatnonzero(cost < best_cost)
            (
                self._vantages[num_nodes + improved_nodes],
                self._radii[num_nodes + improved_nodes],
            ) = (vantage_points[improved_nodes], radii[improved_nodes])
            best_cost[improved_nodes] = cost[improved_nodes]


class NeighbourIndex:
    """A vantage-point tree index over the fingerprints of one shard."""

    def __init__(self, points: np.ndarray, reach: int) -> None:
        self._reach = reach
        self._tree = VantageTree(points, (len(points) // LEAF_SIZE).bit_length(), reach)
        leaves = self._tree.home_leaves(points)
        self._points = points[np.argsort(leaves)]
        self._sizes = np.bincount(leaves, minlength=2**self._tree.depth)
        self._starts = lengths_to_offsets(self._sizes)

    def pairs(self, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, indexed point) pairs within Hamming distance ``reach``, in batches."""
        for batch, leaves in self._tree.reachable_leaves(queries):
            sizes = self._sizes[leaves]
            for batch_slice in bounded_slices(sizes, COMPARISON_BATCH_SIZE):
                left = np.repeat(batch.points[batch_slice], sizes[batch_slice])
                right = self._points[
                    concat_ranges(self._starts[leaves[batch_slice]], sizes[batch_slice])
                ]
                match_indices = np.flatnonzero(
                    hamming_distance(left, right) <= self._reach
                )
                yield left[match_indices], right[match_indices]
