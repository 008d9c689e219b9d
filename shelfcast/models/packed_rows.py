"""Pack training rows into columnar blocks, which tasks read much faster than individual rows.

Each column is dictionary-encoded. The encoding is lossless and preserves row order.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The high and low 32 bits of the row hashes are summed separately to avoid overflow.
PACKED_SCHEMA = "size int, high_hashes long, low_hashes long, packed binary"
BATCHES_PER_BLOCK = 6


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows with a ``hash`` and a ``numbers`` array into blocks matching ``PACKED_SCHEMA``."""
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        hashes = np.concatenate([batch["hash"].to_numpy() for batch in block_batches])
        values = np.concatenate(
            [
                batch["numbers"].flatten().to_numpy(zero_copy_only=False)
                for batch in block_batches
            ]
        )
        if not np.isfinite(values).all():
            raise ValueError("labels and features must not be null, NaN or infinite")
        encoded_batch = pa.record_batch(
            {
                str(i): _dictionary_encode(c)
                for i, c in enumerate(values.reshape(len(hashes), -1).T)
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded_batch.schema) as writer:
            writer.write_batch(encoded_batch)
        block = {
            "size": pa.array([len(hashes)], pa.int32()),
            "high_hashes": [(hashes >> 32).sum()],
            "low_hashes": [(hashes & (2**32 - 1)).sum()],
            "packed": [sink.getvalue().to_pybytes()],
        }
        yield pa.record_batch(block)


def unpack(packed: pa.BinaryScalar) -> list[tuple[np.ndarray, np.ndarray]]:
    """Deserialize a block into one ``(dictionary, indices)`` pair per column."""
    columns = pa.ipc.open_stream(packed.as_py()).read_next_batch().columns
    return [
        (column.dictionary.to_numpy(), column.indices.to_numpy()) for column in columns
    ]


def pick_rows(
    wanted: Mapping[int, Sequence[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode the ``numbers`` arrays of the rows in ``wanted``, a mapping of block ID to row indices."""
    for batch in batches:
        for block_id, packed in zip(
            batch["block"].to_pylist(), batch["packed"], strict=True
        ):
            if block_id in wanted:
                rows = np.column_stack(
                    [
                        dictionary[indices[wanted[block_id]]]
                        for dictionary, indices in unpack(packed)
                    ]
                )
                yield pa.record_batch({"numbers": rows.tolist()})


def _dictionary_encode(column: np.ndarray) -> pa.DictionaryArray:
    encoded = pa.array(column).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return pa.DictionaryArray.from_arrays(indices, encoded.dictionary)


# Pickle this module by value so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
