"""Write results as plain Parquet that any tool can read."""

import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import ShelfcastError
from shelfcast.sources import files

# Matches data files, partition directories, and the markers and staging directories of a finished or interrupted write.
SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-|\w+=|\.?_SUCCESS|_temporary$|\.spark-staging"
)


def require_no_path_overlap(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise if the output path equals, contains or is inside an input path. Raw inputs can look like earlier output."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, output_path)
    qualified_output = (
        f"{file_system.makeQualified(hadoop_path).toString().rstrip('/')}/"
    )
    for path in (
        f"{match}/"
        for pattern in input_paths
        for match in files.list_qualified_paths(spark, pattern)
    ):
        if path.startswith(qualified_output) or qualified_output.startswith(path):
            raise ShelfcastError(
                f"refusing to write to {output_path}: it overlaps the input {path}"
            )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads the written files.

    Raises if the path contains anything but a single Spark-written table, to limit the damage from a mistyped path.
    """
    unexpected = [
        name
        for name in files.names(df.sparkSession, f"{path}/*")
        if not SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected or files.is_file(df.sparkSession, path):
        raise ShelfcastError(
            f"refusing to replace {path}: it is not the output of an earlier run"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return a DataFrame that reads the full table.

    The rebalance hint writes one file per small partition and splits large partitions across tasks.
    """
    writer = df.hint("rebalance", partition_by).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small report DataFrame (e.g. one row per trial) as a local relation that needs no tasks to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
