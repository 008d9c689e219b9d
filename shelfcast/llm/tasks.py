"""Helpers for running NumPy code in Spark tasks, on blocks of text small enough to keep memory usage bounded."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import bounded_slices
from shelfcast.sources.files import resolve_hadoop_path
from shelfcast.sources.scratch import new_scratch_path

Columns = Mapping[str, Any]

BLOCK_BYTES = 2**19
# Per-row overhead added to the text size, so that millions of empty texts do not end up in one block.
ROW_BYTES = 64
HISTOGRAM_SLICES = 128


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``block_bytes`` of text each. A longer text gets its own block."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, block_bytes
    )


def text_udf(
    func: Callable[..., Columns], schema_ddl: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a UTF-8 binary column, plus any extra columns, to a ``schema_ddl`` struct.

    ``func`` receives one list per column for each block of rows, and returns a mapping of field names to values.
    """
    schema = arrow_schema(schema_ddl)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(c[block].to_pylist() for c in columns))
            for block in blocks(columns[0], block_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), schema).to_struct_array()
                for result in results
            ]
        )

    distribute_library()
    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(evaluate, StructType.fromDDL(schema_ddl)).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to values."""
    schema = arrow_schema(schema_ddl)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (pa.record_batch(dict(result), schema) for result in func(batches))
        # This worker may sit idle while the next stage's workers run, and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    distribute_library()
    return df.mapInArrow(evaluate, schema_ddl)


def sum_histograms(
    df: DataFrame, count_func: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Sum the histograms of ``num_bins`` integers that ``count_func`` returns for each block of ``df``.

    The ``text`` column must be binary. Each task sums its own blocks, and the partial sums are merged slice by slice on
    the executors. Only the total is collected, so the data sent to the driver does not grow with the corpus.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = (
            count_func(batch[block])
            for batch in batches
            for block in blocks(batch["text"], 2 * BLOCK_BYTES)
        )
        parts = np.array_split(
            sum(counts, np.zeros(num_bins, np.int64)), HISTOGRAM_SLICES
        )
        yield {
            "slice": range(HISTOGRAM_SLICES),
            "counts": [part.tobytes() for part in parts],
        }

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(part, np.int64)
            for batch in batches
            for part in batch["counts"].to_pylist()
        )
        yield pa.record_batch({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    slices = sorted(
        map_batches(df, sum_partition, schema)
        .groupBy("slice")
        .applyInArrow(sum_slice, schema)
        .collect()
    )
    return (
        np.frombuffer(b"".join(row.counts for row in slices), np.int64)
        if slices
        else np.zeros(num_bins, np.int64)
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def distribute_library() -> None:
    """Make this library importable in the tasks of the active session, whether or not executors have it installed."""
    _distribute_library_once(SparkSession.active().sparkContext)


@cache
def _distribute_library_once(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which spark-submit already distributes.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    file_system, zip_path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    stream = file_system.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(zip_path)
    context.addPyFile(file_system.makeQualified(zip_path).toString())
