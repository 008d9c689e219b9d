"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Bytes to append to a buffer so that an 8-byte read from its last position stays in bounds.
PADDING = 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_rows], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking all occurrences of values that appear more than once."""
    order = np.argsort(values)
    equals_previous = ~run_start_mask(values[order])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equals_previous | np.roll(equals_previous, -1)]] = True
    return is_duplicate


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays to compressed bytes, downcasting each to the smallest dtype that fits."""
    downcast = [
        values.astype(np.min_scalar_type(values.max(initial=0))) for values in arrays
    ]
    batch = pa.record_batch(
        {
            str(n): pa.LargeListArray.from_arrays([0, len(a)], a)
            for n, a in enumerate(downcast)
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress_arrays(compressed: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of ``compress_arrays``. The arrays keep their downcast, unsigned dtypes."""
    batch = pa.ipc.open_stream(
        compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return [column.values.to_numpy() for column in batch.columns]


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset of a padded buffer as a little-endian integer."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hashes_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(num_buckets)``."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each slice of a padded buffer."""
    hashes = mix64(
        read_uint64(data, starts, lengths)
        + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_uint64(data, starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    for row in pending:
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + lengths[row]]
        )
    return hashes
