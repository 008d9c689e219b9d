"""Streaming ingestion of sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.lines import (
    IS_COMPLETE,
    get_incomplete_lines,
    with_partition_columns,
)
from shelfcast.operators.masters import MasterTables
from shelfcast.sources.tables import SALE_WEEK, TRANSACTIONS
from shelfcast.streaming.base import paced

# Partition columns by sink name.
SINK_PARTITION_COLUMNS = {"landed": [SALE_WEEK], "quarantine": None}


class IngestStream:
    """Appends complete lines to ``landed`` and incomplete ones to ``quarantine``, each tagged with an ``outcome``.

    Both are Spark file sinks, whose metadata logs guarantee exactly-once output across restarts. Landed lines are
    partitioned by sale week and include the load date, so downstream jobs can prune on either.
    """

    def __init__(self, spark: SparkSession, folder: str, masters: MasterTables) -> None:
        self._spark = spark
        self._folder = folder
        self._masters = masters

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one streaming query per sink."""
        landed_df = self._masters.with_unknown_flags(
            lines_df.filter(IS_COMPLETE)
        ).selectExpr(
            *lines_df.columns,
            """CASE WHEN unknown_store THEN 'unknown_store'
                    WHEN unknown_product THEN 'unknown_product'
                    ELSE 'ok' END AS outcome""",
        )
        quarantine_df = get_incomplete_lines(lines_df).withColumn(
            "outcome", F.lit("incomplete")
        )
        return [
            paced(df.writeStream, trigger_interval)
            .option("checkpointLocation", f"{self._folder}/checkpoints/{name}")
            .start(
                f"{self._folder}/{name}",
                format="parquet",
                partitionBy=SINK_PARTITION_COLUMNS[name],
            )
            for name, df in zip(
                SINK_PARTITION_COLUMNS,
                (with_partition_columns(landed_df), quarantine_df),
                strict=True,
            )
        ]

    def catch_up(self, lines_df: DataFrame) -> None:
        """Ingest all currently available data, then stop."""
        queries = self.start(lines_df)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def result(self) -> DataFrame:
        """Return the ingested line count and total quantity per ``load_day`` and ``outcome``."""
        schema = f"{TRANSACTIONS.schema}, outcome string"
        landed_df, quarantine_df = (
            self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")
            for name in SINK_PARTITION_COLUMNS
        )
        grouped = (
            landed_df.drop(SALE_WEEK)
            .union(quarantine_df)
            .groupBy(F.expr("to_date(loaded_at) AS load_day"), "outcome")
        )
        return grouped.agg(
            F.expr("count(*) AS line_count"),
            F.expr("coalesce(sum(quantity), 0) AS qty"),
        )
