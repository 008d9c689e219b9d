"""Multikey quicksort (Bentley and Sedgewick, 1997) for slices of a buffer, using 8-byte keys."""

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, read_uint64, concat_ranges


def multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the slices, and a mask of the sorted slices that differ from their predecessor.

    Each group of slices with a common prefix is partitioned three ways around a pivot's next key, and only the equal
    partition advances to the following key. All groups are partitioned in the same step. The sort is stable. If
    ``group_sizes`` is given, consecutive groups of those sizes are sorted independently. Slices compare as if
    zero-padded, and ``data`` must be padded.
    """
    order = np.arange(len(starts))
    is_run_start = np.zeros(len(starts), bool)
    sizes = np.array([len(starts)]) if group_sizes is None else group_sizes
    offsets = lengths_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    max_length = lengths.max(initial=0)
    rng = np.random.default_rng(0)
    while True:
        is_run_start[offsets[sizes > 0]] = True
        unsorted = (sizes > 1) & (depths < max_length)
        if not unsorted.any():
            return order, is_run_start
        offsets = offsets[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[concat_ranges(offsets, sizes)]
        depth = np.repeat(depths, sizes)
        bounds = lengths_to_offsets(sizes)
        keys = read_uint64(
            data, np.minimum(starts[rows] + depth, len(data) - 8), lengths[rows] - depth
        ).byteswap()
        pivots = np.repeat(keys[bounds[:-1] + rng.integers(sizes)], sizes)

        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            indices = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(indices, bounds))
            order[concat_ranges(offsets, counts)] = rows[indices]
            partitions.append((offsets, counts, depths + depth_step))
            offsets = offsets + counts
        offsets, sizes, depths = (
            np.column_stack(column).ravel() for column in zip(*partitions)
        )
