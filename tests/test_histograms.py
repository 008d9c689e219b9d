"""Tests for per-task computations on a block of binned rows against naive tree traversal and counting."""

from unittest.mock import Mock

import numpy as np
import pytest

from shelfcast.models.histograms import compute_next_targets, sum_moments

BINS_PER_FEATURE = (31, 1, 53, 12, 64, 64, 40, 2)


def make_random_bins(num_rows):
    return (
        np.random.default_rng(num_rows)
        .integers(0, BINS_PER_FEATURE, (num_rows, len(BINS_PER_FEATURE)), np.uint8)
        .T.copy()
    )


def assign_leaves(bins, splits):
    nodes = np.ones(bins.shape[1], int)
    for node, (feature, threshold_bin) in sorted(splits.items()):
        nodes = np.where(
            nodes == node, 2 * node + (bins[feature] > threshold_bin), nodes
        )
    return nodes


@pytest.mark.parametrize("size", [1, 6, 31, 300])
def test_compute_next_targets_evaluates_each_distinct_split_once(monkeypatch, size):
    bins = make_random_bins(1001)
    rng = np.random.default_rng(size)
    splits = {
        node: (4 + node % 3, int(rng.integers(15, 25))) for node in range(1, size + 1)
    }
    trees = [
        (splits, {node: rng.random() for node in range(1, 2 * size + 2)})
        for _ in range(3)
    ] + [({}, {1: 0.5})]
    labels = 4 * rng.random(1001, np.float32)
    bag_masks = rng.random((5, 1001)) < 0.8
    block = bins.tobytes(), labels.tobytes(), np.packbits(bag_masks, axis=1).tobytes()
    monkeypatch.setattr(np, "packbits", Mock(wraps=np.packbits))
    sampled_bins, signs = compute_next_targets(trees, block)
    scores = sum(
        np.array([leaf_values[leaf] for leaf in assign_leaves(bins, tree_splits)])
        for tree_splits, leaf_values in trees
    )
    assert (sampled_bins.tolist(), signs.tolist()) == (
        bins[:, bag_masks[4]].tolist(),
        (labels >= scores)[bag_masks[4]].tolist(),
    )
    assert np.packbits.call_count == len(set(splits.values()))


@pytest.mark.parametrize(("rows", "passes"), [(0, 8), (9, 8), (200_000, 4)])
def test_sum_moments_shares_bincount_passes_across_features(monkeypatch, rows, passes):
    bins = make_random_bins(rows)
    signs = np.random.default_rng(1).random(rows) < 0.4
    splits, nodes = {1: (4, 30), 3: (2, 10)}, [2, 7]
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    [histograms] = sum_moments(
        splits, nodes, (len(BINS_PER_FEATURE), 64), [(bins, signs)]
    )
    assert np.bincount.call_count <= passes
    for moments, node in zip(histograms, nodes, strict=True):
        in_node = assign_leaves(bins, splits) == node
        for actual, weights in zip(
            moments,
            (in_node, in_node * (2 * signs - 1), in_node, 0 * in_node),
            strict=True,
        ):
            assert actual.tolist() == [
                np.bincount(column, weights, 64).tolist() for column in bins
            ]
    assert (
        histograms[:, 0, 0].sum() == np.isin(assign_leaves(bins, splits), nodes).sum()
    )
