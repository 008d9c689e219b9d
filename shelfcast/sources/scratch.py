"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.sources.files import resolve_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ShelfcastError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/shelfcast/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back. The files are deleted when the application exits.

    Use this before reading a DataFrame more than once. Parquet is preferred to ``checkpoint()`` because it gives
    downstream queries column pruning, predicate pushdown and accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "intermediate")
    materialized_df = _materialize(rows, path, partition_by)
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively when the context exits."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` and delete it when the context exits, as long-running streams require."""
    with temporary_folder(rows.sparkSession, "intermediate") as path:
        yield _materialize(rows, path)


def _materialize(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read it back. Fail if ``path`` exists, so cleanup never deletes unrelated data."""
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to truncate lineage. Unlike ``materialize``, this keeps partitions and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
