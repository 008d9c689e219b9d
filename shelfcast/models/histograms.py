"""Executor-side tree training: bin rows and aggregate their targets by node, feature and bin.

Rows are stored in columnar blocks, with one byte per feature value.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfcast.models.packed_rows import unpack

BLOCK_SCHEMA = "bins binary, labels binary, bags binary"
# Bins shared by several boosted fits, with per-fit labels and bags. The first fit's bags are a superset of the others.
SHARED_BLOCK_SCHEMA = (
    "fits array<int>, bins binary, labels array<binary>, bags array<binary>"
)
PACKED_PER_BLOCK = 8
# One-byte counters per page of a forest's bootstrap sample counts, packed eight per long.
PAGE_CELLS = 64
# Small enough for the counters to fit in the CPU cache.
JOINT_CELLS = 2**15
# Targets are quantized to multiples of 1 / TARGET_STEPS so that sums are exact regardless of task completion order.
TARGET_STEPS = 4096
# Moments are the row count, target sum and sum of squares, the last split in two so each part is exact in any order.
MOMENTS, SQUARE_STEPS = 4, 4096

# Maps a node number to its split feature and the last bin routed to the left child.
Splits = dict[int, tuple[int, int]]
# A tree's splits and node values.
Tree = tuple[Splits, dict[int, float]]
# Computes training targets from the labels and features of a batch of rows.
TargetFn = Callable[[np.ndarray, Iterable[np.ndarray]], np.ndarray]
# A matrix's bin thresholds, and the target functions of the fits trained on it, keyed by fit ID.
Binning = tuple[Sequence[np.ndarray], Mapping[int, TargetFn]]
# Binned rows and, keyed by fit ID, their targets plus a sampling mask unless the fit uses all of those rows.
BoostingRound = tuple[np.ndarray, dict[int, tuple[np.ndarray, ...]]]


def bin_rows(
    binnings: Sequence[Binning], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin packed rows into ``SHARED_BLOCK_SCHEMA`` batches.

    Each input record has a ``matrix`` index, its ``packed`` rows, and ``bags``: per tree, the number of fits that
    sample each row.
    """

    def bin_packed_block(
        matrix_idx: int, packed: pa.BinaryScalar, bags: pa.ListScalar
    ) -> tuple[np.ndarray, ...]:
        thresholds, target_fns = binnings[matrix_idx]
        bins, labels = _bin_block(thresholds, target_fns.values(), packed)
        fit_counts = (
            bags.values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, bins.shape[1])
        )
        return bins, labels, np.array([fit_counts > i for i in range(len(target_fns))])

    rows = (
        row
        for batch in batches
        for row in zip(batch["matrix"].to_pylist(), batch["packed"], batch["bags"])
    )
    for matrix_idx, blocks in groupby(rows, itemgetter(0)):
        for bins, labels, masks in _concat_blocks(starmap(bin_packed_block, blocks)):
            block = {
                "fits": pa.array([list(binnings[matrix_idx][1])], pa.list_(pa.int32())),
                "bins": [bins.tobytes()],
                "labels": [[fit_labels.tobytes() for fit_labels in labels]],
                "bags": [
                    [fit_bags.tobytes() for fit_bags in np.packbits(masks, axis=2)]
                ],
            }
            yield pa.record_batch(block)


def bin_drawn_rows(
    thresholds: Sequence[np.ndarray], trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a forest's rows like ``bin_rows``. Here ``bags`` holds indexed pages of sample counts per row and tree."""

    def bin_packed_block(
        packed: pa.BinaryScalar, bags: pa.BinaryScalar
    ) -> tuple[np.ndarray, ...]:
        bins, [labels] = _bin_block(
            thresholds, [lambda labels, features: labels], packed
        )
        counts = np.zeros(
            (math.ceil(len(labels) * trees / PAGE_CELLS), PAGE_CELLS), np.uint8
        )
        if bags.is_valid:
            pages, words = bags.values.flatten()
            counts[pages.to_numpy()] = (
                words.flatten()
                .to_numpy()
                .astype("<i8")
                .view(np.uint8)
                .reshape(-1, PAGE_CELLS)
            )
        return (
            bins,
            labels,
            counts.ravel()[: len(labels) * trees].reshape(-1, trees).T.copy(),
        )

    binned_blocks = (
        bin_packed_block(*row)
        for batch in batches
        for row in zip(batch["packed"], batch["bags"], strict=True)
    )
    for block in _concat_blocks(binned_blocks):
        yield _serialize_block(*block)


def _bin_block(
    thresholds: Sequence[np.ndarray],
    target_fns: Iterable[TargetFn],
    packed: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray]:
    (labels, label_codes), *features = unpack(packed)
    targets = np.array(
        [
            fn(
                labels.take(label_codes),
                (values.take(codes) for values, codes in features),
            )
            for fn in target_fns
        ]
    )
    bins = [
        np.searchsorted(edges, values).astype(np.uint8).take(codes)
        for edges, (values, codes) in zip(thresholds, features, strict=True)
    ]
    return np.array(bins), (np.rint(targets * TARGET_STEPS) / TARGET_STEPS).astype(
        np.float32
    )


def _concat_blocks(
    binned_blocks: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    while chunk := list(islice(binned_blocks, PACKED_PER_BLOCK)):
        yield [np.concatenate(arrays, axis=-1) for arrays in zip(*chunk, strict=True)]


def _serialize_block(
    bins: np.ndarray, labels: np.ndarray, bags: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bins": [bins.tobytes()],
            "labels": [labels.tobytes()],
            "bags": [bags.tobytes()],
        }
    )


def next_round(earlier: Sequence[Sequence[Tree]], block: Sequence) -> BoostingRound:
    """Build the next boosting round's training data from a shared block, given each fit's earlier trees."""
    fit_ids, shared_bins, labels, bags = block
    bins, targets = compute_next_targets(
        earlier[fit_ids[0]], (shared_bins, labels[0], bags[0])
    )
    labels, targets_by_fit = [np.frombuffer(buffer, np.float32) for buffer in labels], {
        fit_ids[0]: (targets,)
    }
    superset_mask = _unpack_bagging_mask(
        bags[0], len(labels[0]), len(earlier[fit_ids[0]])
    )
    router = _Router(bins)
    for fit_id, fit_labels, fit_bags in zip(
        fit_ids[1:], labels[1:], bags[1:], strict=True
    ):
        fit_mask = _unpack_bagging_mask(
            fit_bags, len(superset_mask), len(earlier[fit_id])
        )
        targets_by_fit[fit_id] = _compute_targets(
            earlier[fit_id], router, fit_labels.compress(superset_mask)
        ), fit_mask.compress(superset_mask)
    return bins, targets_by_fit


def compute_next_targets(
    earlier: Sequence[Tree], block: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next tree's sampled bins and targets. Targets are labels for the first tree, then residual signs."""
    labels = np.frombuffer(block[1], np.float32)
    row_indices = np.flatnonzero(
        _unpack_bagging_mask(block[2], len(labels), len(earlier))
    )
    bins = (
        np.frombuffer(block[0], np.uint8)
        .reshape(-1, len(labels))
        .take(row_indices, axis=1)
    )
    return bins, _compute_targets(earlier, _Router(bins), labels[row_indices])


def _unpack_bagging_mask(bags: bytes, num_rows: int, tree_idx: int) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(bags, np.uint8).reshape(-1, (num_rows + 7) // 8)[tree_idx],
        count=num_rows,
    ).view(bool)


def _compute_targets(
    earlier: Sequence[Tree], router: "_Router", labels: np.ndarray
) -> np.ndarray:
    if not earlier:
        return labels
    scores = np.zeros(len(labels))
    for splits, node_values in earlier:
        leaves = [node for node in node_values if node not in splits]
        leaf_values = np.array([node_values[leaf] for leaf in leaves])
        leaf_indices = router.places(splits, leaves)
        for start in range(0, len(labels), JOINT_CELLS):
            scores[start : start + JOINT_CELLS] += leaf_values.take(
                leaf_indices[start : start + JOINT_CELLS]
            )
    return labels >= scores


def sum_round_moments(
    wanted: Mapping[int, tuple[Splits, Sequence[int], tuple[int, int]]],
    blocks: Iterable[BoostingRound],
) -> Iterator[dict[int, np.ndarray]]:
    """Compute ``sum_moments`` in a single pass for each requested fit that has rows in these blocks."""
    histograms: dict[int, np.ndarray] = {}
    for bins, targets_by_fit in blocks:
        for fit_id in wanted.keys() & targets_by_fit.keys():
            histograms[fit_id] = sum(
                sum_moments(*wanted[fit_id], [(bins, *targets_by_fit[fit_id])]),
                histograms.get(fit_id, 0),
            )
    yield histograms


def add_by_fit(
    first: Mapping[int, np.ndarray], second: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Merge two tasks' histograms, summing those with the same fit ID."""
    return {**first, **second} | {
        fit_id: first[fit_id] + second[fit_id]
        for fit_id in first.keys() & second.keys()
    }


def sum_moments(
    splits: Splits,
    nodes: Sequence[int],
    shape: tuple[int, int],
    blocks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[np.ndarray]:
    """Aggregate all blocks into one histogram with axes (node, moment, feature, bin). ``shape`` gives the last two.

    Each block holds bins and targets, optionally followed by a mask of the rows to include.
    """
    histogram = np.zeros((len(nodes), MOMENTS, *shape))
    for bins, targets, *masks in blocks:
        node_indices = _Router(bins).places(splits, nodes)
        if splits or masks:
            row_indices = np.flatnonzero(
                reduce(np.logical_and, masks, node_indices < len(nodes))
            )
            bins = bins.take(row_indices, axis=1)
            targets = targets.take(row_indices)
            node_indices = node_indices.take(row_indices)
        if targets.dtype == bool:
            # Sign targets only need counts, which are much faster to compute than weighted sums.
            counts = _count(
                bins,
                node_indices + targets * np.uint32(len(nodes)),
                2 * len(nodes),
                shape[1],
            )
            negatives, positives = counts.reshape(2, len(nodes), *shape)
            histogram[:, :3] += np.stack(
                [positives + negatives, positives - negatives, positives + negatives],
                axis=1,
            )
        else:
            _accumulate_moments(histogram, bins, targets, node_indices)
    yield histogram


def sum_forest_moments(
    wanted: Mapping[int, tuple[Splits, Sequence[int]]],
    shape: tuple[int, int],
    blocks: Iterable[Sequence[bytes]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Aggregate a histogram per requested tree like ``sum_moments``, weighting rows by their bootstrap counts."""
    histograms = {
        tree_idx: np.zeros((len(nodes), MOMENTS, *shape))
        for tree_idx, (_, nodes) in wanted.items()
    }
    for block in blocks:
        labels = np.frombuffer(block[1], np.float32)
        bins, bags = (
            np.frombuffer(block[field_idx], np.uint8).reshape(-1, len(labels))
            for field_idx in (0, 2)
        )
        router = _Router(bins)
        for tree_idx, (splits, nodes) in wanted.items():
            node_indices = router.places(splits, nodes)
            row_indices = np.flatnonzero(
                (node_indices < len(nodes)) & (bags[tree_idx] > 0)
            )
            _accumulate_moments(
                histograms[tree_idx],
                *(
                    array.take(row_indices, axis=-1)
                    for array in (bins, labels, node_indices, bags[tree_idx])
                ),
            )
    yield from histograms.items()


def _accumulate_moments(
    histogram: np.ndarray,
    bins: np.ndarray,
    targets: np.ndarray,
    node_indices: np.ndarray,
    sample_counts: np.ndarray | None = None,
) -> None:
    num_bins = histogram.shape[-1]
    targets = targets.astype(float)
    offsets = node_indices.astype(np.intp) * num_bins
    quantized_squares = np.floor(targets * targets * SQUARE_STEPS) / SQUARE_STEPS
    moments = [None, targets, quantized_squares, targets * targets - quantized_squares]
    if sample_counts is not None:
        moments = [
            sample_counts.astype(float),
            *(sample_counts * values for values in moments[1:]),
        ]
    for feature, flat_indices in enumerate(offsets + column for column in bins):
        for moment, weights in enumerate(moments):
            histogram[:, moment, feature] += np.bincount(
                flat_indices, weights, len(histogram) * num_bins
            ).reshape(-1, num_bins)


def _count(
    bins: np.ndarray, keys: np.ndarray, num_keys: int, num_bins: int
) -> np.ndarray:
    """Count rows by key, feature and bin. Features share a pass as long as their joint histogram stays small."""
    counts = np.zeros((num_keys, len(bins), num_bins), np.int64)
    bins_per_feature = (bins.max(axis=1, initial=0) + 1).tolist()
    max_joint_bins = min(JOINT_CELLS, len(keys) // 2) // num_keys
    feature_groups = []
    for feature in sorted(
        range(len(bins)), key=bins_per_feature.__getitem__, reverse=True
    ):
        candidates = [
            group
            for group in feature_groups
            if math.prod(group.values()) * bins_per_feature[feature] <= max_joint_bins
        ]
        if candidates:
            candidates[0][feature] = bins_per_feature[feature]
        else:
            feature_groups.append({feature: bins_per_feature[feature]})
    keys = keys.astype(np.min_scalar_type(max(JOINT_CELLS, num_keys * num_bins)))
    for group in feature_groups:
        flat_indices = keys
        for feature, cardinality in group.items():
            flat_indices = flat_indices * cardinality + bins[feature]
        joint_counts = np.bincount(
            flat_indices, minlength=num_keys * math.prod(group.values())
        ).reshape(num_keys, -1)
        for feature, cardinality in group.items():
            joint_counts = joint_counts.reshape(num_keys, cardinality, -1)
            counts[:, feature, :cardinality], joint_counts = joint_counts.sum(
                axis=2
            ), joint_counts.sum(axis=1)
    return counts


class _Router:
    """Routes a block's rows through trees using bitmasks with one bit per row. Split masks are cached across trees."""

    def __init__(self, bins: np.ndarray) -> None:
        self._bins = bins
        self._goes_right: dict[tuple[int, int], np.ndarray] = {}

    def places(self, splits: Splits, nodes: Sequence[int]) -> np.ndarray:
        """Return the index in ``nodes`` of each row's leaf, or ``len(nodes)`` if that leaf is not listed."""
        num_rows = self._bins.shape[1]
        node_masks = {1: np.full((num_rows + 7) // 8, 255, np.uint8)}
        for node, split in sorted(splits.items()):
            if split not in self._goes_right:
                self._goes_right[split] = np.packbits(
                    self._bins[split[0]] > split[1], bitorder="little"
                )
            node_masks[2 * node + 1] = node_masks[node] & self._goes_right[split]
            node_masks[2 * node] = node_masks.pop(node) ^ node_masks[2 * node + 1]
        index_by_node = {node: i for i, node in enumerate(nodes)}
        node_indices = np.zeros(num_rows, np.min_scalar_type(len(nodes)))
        for bit in reversed(range(len(nodes).bit_length())):
            node_indices += node_indices
            if masks := [
                mask
                for leaf, mask in node_masks.items()
                if index_by_node.get(leaf, len(nodes)) >> bit & 1
            ]:
                node_indices |= np.unpackbits(
                    reduce(np.bitwise_or, masks), count=num_rows, bitorder="little"
                )
        return node_indices


# Pickle this module by value so that executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
