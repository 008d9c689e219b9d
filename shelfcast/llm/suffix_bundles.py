"""A compact suffix representation for shuffling, and the local sort that finds first occurrences.

Only the first ``length`` bytes of a suffix matter: its *window*. A window's *minimizer* (``lead`` in field and column
names) is its lowest-hashing substring of a third of its length, and is the primary sort key. The minimizer depends only
on the window's bytes, so equal windows have equal minimizers. Consecutive windows usually share the same minimizer
occurrence (Schleimer, Wilkerson and Aiken, "Winnowing", 2003) and are shuffled together as one *bundle*: about 35
windows of 100 bytes fit in 134 bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    PADDING,
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    hash_slices,
    concat_ranges,
    run_start_mask,
)
from shelfcast.llm.string_sort import multikey_quicksort

HASH_BATCH_WINDOWS = 2**15
SORT_BATCH_WINDOWS = 2**16


class Bundles(NamedTuple):
    """The bundles of the texts concatenated in ``data``.

    Each bundle has a text index (``texts``), a first window offset (``firsts``), a window count (``windows``) and a
    minimizer offset (``leads``).
    """

    data: np.ndarray
    length: int
    text_bounds: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], length: int) -> "Bundles":
        """Assign every window of every text to exactly one bundle."""
        data = np.frombuffer(b"".join([*texts, bytes(length + PADDING)]), np.uint8)
        bounds = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
        minimizers = np.empty(bounds[-1], np.int64)
        for start in range(0, len(minimizers), HASH_BATCH_WINDOWS):
            count = min(HASH_BATCH_WINDOWS, len(minimizers) - start)
            minimizers[start : start + count] = start + _find_minimizer_positions(
                data[start : start + count + length - 1], length
            )
        tail_lengths = np.minimum(np.diff(bounds), length - 1)
        minimizers[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = -1
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        window_counts = np.diff(run_starts, append=len(minimizers))
        is_valid = minimizers[run_starts] >= 0
        run_starts = run_starts[is_valid]
        text_indices = np.searchsorted(bounds, run_starts, "right") - 1
        return cls(
            data,
            length,
            bounds,
            text_indices,
            run_starts,
            window_counts[is_valid],
            minimizers[run_starts],
        )

    def starts(self) -> np.ndarray:
        """Return each bundle's start offset within its text."""
        return self.firsts - self.text_bounds[self.texts]

    def lead_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each bundle's minimizer."""
        return hash_slices(
            self.data,
            self.leads,
            np.full(len(self.leads), minimizer_length(self.length)),
        )

    def covered(self) -> pa.Array:
        """Return the bytes covered by each bundle's windows."""
        lengths = self.windows + self.length - 1
        return binary_array(
            self.data[concat_ranges(self.firsts, lengths)], lengths_to_offsets(lengths)
        )


def minimizer_length(length: int) -> int:
    """Return the minimizer length in bytes. Shorter minimizers give fewer bundles but more chance matches."""
    return max(length // 3, 1)


def iter_first_occurrences(
    bucket: pa.Table, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Sort the windows of a bucket's bundles and yield the runs of first occurrences.

    Rows must have ``bytes`` and ``lead_at`` (the minimizer's offset in ``bytes``) and be in corpus order. The sort is
    stable, so the earliest of any equal windows comes first. Each run consists of a row index, its first window's
    offset in that row, its window count, and whether the row sorts first or last in the bucket, in which case an
    adjacent bucket may hold a duplicate.
    """
    data, starts, lengths = _to_padded_buffer(bucket["bytes"])
    minimizer_starts = starts + bucket["lead_at"].to_numpy()
    by_minimizer, is_group_start = multikey_quicksort(
        data, minimizer_starts, np.full(len(starts), minimizer_length(length))
    )
    group_ids = np.cumsum(is_group_start)

    # Deduplicate whole bundles first, so that only one copy's windows need sorting.
    by_size = by_minimizer[
        np.argsort(group_ids * 2 * length + lengths[by_minimizer], kind="stable")
    ]
    subgroup_sizes = _run_lengths(is_group_start | run_start_mask(lengths[by_size]))
    order, is_first = multikey_quicksort(
        data, starts[by_size], lengths[by_size], subgroup_sizes
    )
    distinct = by_size[order][is_first]
    group_ids = group_ids[is_first]

    rows = distinct[np.lexsort([distinct, group_ids])]
    window_counts = lengths[rows] - length + 1
    group_bounds = lengths_to_offsets(_run_lengths(run_start_mask(group_ids)))
    windows_per_group = np.diff(lengths_to_offsets(window_counts)[group_bounds])
    for batch in bounded_slices(windows_per_group, SORT_BATCH_WINDOWS):
        span = slice(group_bounds[batch.start], group_bounds[batch.stop])
        positions = concat_ranges(starts[rows[span]], window_counts[span])
        window_rows = np.repeat(rows[span], window_counts[span])
        order, is_first = multikey_quicksort(
            data, positions, np.full(len(positions), length), windows_per_group[batch]
        )
        earliest = np.sort(order[is_first])
        is_run_start = run_start_mask(window_rows[earliest]) | run_start_mask(
            earliest - np.arange(len(earliest))
        )
        run_rows = window_rows[earliest[is_run_start]]
        run_starts = positions[earliest[is_run_start]]
        yield run_rows, run_starts - starts[run_rows], _run_lengths(is_run_start), (
            run_rows == distinct[0]
        ) | (run_rows == distinct[-1])


def _find_minimizer_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimizer offset, leftmost on ties. Hashes and sliding minima are computed by doubling."""
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(minimizer_length(length)):
        hashes = hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]
        hashes ^= hashes >> 15
    packed_keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.int64) << 24 | np.arange(
        len(hashes)
    )
    for step in _doubling_steps(length - minimizer_length(length) + 1):
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
    return packed_keys & (2**24 - 1)


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _to_padded_buffer(
    values: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate binary values into a padded buffer and return it with each value's offset and length."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    return (
        np.frombuffer(b"".join([*values.to_numpy(), bytes(PADDING)]), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
