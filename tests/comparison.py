"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module, util
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.catalog import Query
from shelfcast.sources.tables import ALL_TABLES

# Disable automatic broadcast joins and AQE partition coalescing.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_queries(
    spark: SparkSession, queries: Iterable[Query], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Return a completed future per query name. Queries run concurrently because none saturates the machine."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query.__name__: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for query in queries
        }


def load_reference_sql(query: Query) -> str | None:
    """Return a built-in query's reference SQL from its sibling module, or None if it has no exact SQL equivalent."""
    sql_module = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module), query.__name__.upper(), None)
        if util.find_spec(sql_module)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with a view registered for each input table in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path_in(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + double_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in double_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of column {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def count_returned_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    """Count the rows that a filtered scan returns and the rows that it reads from its files."""
    returned_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return returned_count, scan.metrics().apply("numOutputRows").value()
