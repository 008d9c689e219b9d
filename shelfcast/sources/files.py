"""Utilities for small metadata files on the cluster's shared file system."""

import json
from collections import deque
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> JavaObject | tuple[()]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any existing file or directory."""
    return len(_glob_status(spark, pattern)) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single existing file, rather than a directory or glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories matching a glob pattern."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def list_qualified_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the fully qualified paths matching a path or glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of everything matching a path or glob pattern, recursing into directories."""
    file_system, _ = resolve_hadoop_path(spark, pattern)
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in _glob_status(spark, pattern)
    )


class Journal:
    """A directory of sequentially numbered JSON records, where the latest record holds the current state.

    Writes are atomic: each record is written to a temporary file and then renamed. Records are never overwritten.
    Only one writer at a time is supported. If ``keep`` is set, the instance retains only that many of its own most
    recent records; records from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._own_records: deque[JavaObject] = deque()

    def __len__(self) -> int:
        """Return the latest record's sequence number, or 0 if empty. Relies on Hadoop sorting glob results."""
        statuses = _glob_status(self._spark, f"{self._folder}/record-*.json")
        count = len(statuses)
        return count and int(
            statuses[count - 1]
            .getPath()
            .getName()
            .removeprefix("record-")
            .removesuffix(".json")
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        sequence_number = len(self)
        return self._read(sequence_number) if sequence_number else None

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first. Requires that no records have been deleted."""
        return [
            self._read(sequence_number) for sequence_number in range(1, len(self) + 1)
        ]

    def append(
        self, record: dict[str, Any], expected_number: int | None = None
    ) -> None:
        """Commit a new record. If ``expected_number`` is set, fail if another writer has taken that sequence number."""
        file_system, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/draft-{uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        next_number = len(self) + 1
        _, target_path = resolve_hadoop_path(
            self._spark, self._record_path(next_number)
        )
        if expected_number not in (None, next_number) or not file_system.rename(
            temp_path, target_path
        ):
            raise OSError(
                f"cannot add a record to {self._folder}: is another job writing to it?"
            )
        if self._keep is not None:
            self._own_records.append(target_path)
            if len(self._own_records) > self._keep:
                file_system.delete(self._own_records.popleft(), False)

    def _read(self, sequence_number: int) -> dict[str, Any]:
        file_system, hadoop_path = resolve_hadoop_path(
            self._spark, self._record_path(sequence_number)
        )
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _record_path(self, sequence_number: int) -> str:
        return f"{self._folder}/record-{sequence_number:08d}.json"
