"""Manual corrections from planners that override aggregated weekly quantities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import union_and_range_partition
from shelfcast.settings import PANEL_KEYS


def get_valid_corrections(corrections_df: DataFrame) -> DataFrame:
    """Rename the key columns to match the panel and drop corrections with a null in any required field."""
    return corrections_df.selectExpr(
        "week_start AS week",
        "pdv AS store_id",
        "produto AS product_id",
        "correction_id",
        "entered_at",
        "quantity",
    ).dropna()


def get_latest_corrections(valid_df: DataFrame) -> DataFrame:
    """Return the latest ``correction`` struct per key by ``entered_at``, breaking ties by the highest ID.

    ``corrections`` is the key's row count before deduplication.
    """
    return valid_df.groupBy(*PANEL_KEYS).agg(
        F.expr("max(struct(entered_at, correction_id, quantity)) AS correction"),
        F.expr("count(*) AS corrections"),
    )


def with_correction_columns(panel: DataFrame) -> DataFrame:
    """Add audit columns: ``original_qty``, and null placeholders for the applied correction's ID and timestamp."""
    return panel.selectExpr(
        "*",
        "qty AS original_qty",
        "bigint(NULL) AS correction_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS entered_at",
    )


def apply_corrections(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """Update ``qty`` where ``winners`` has a correction newer than any already applied. Rows are never inserted.

    The update is idempotent and order-independent. The result is range-partitioned by key.
    """
    union_df = union_and_range_partition(
        panel.withColumn("_is_stored", F.lit(True)),
        winners.select(*PANEL_KEYS, "correction"),
    )
    latest_correction = F.max("correction").over(Window.partitionBy(*PANEL_KEYS))
    joined_df = union_df.withColumn("correction", latest_correction).filter(
        "_is_stored"
    )
    is_newer = """correction IS NOT NULL AND (
        correction_id IS NULL OR (correction.entered_at, correction.correction_id) > (entered_at, correction_id))"""
    column_to_field = {
        "qty": "quantity",
        "correction_id": "correction_id",
        "entered_at": "entered_at",
    }
    updates = {
        name: F.expr(f"if({is_newer}, correction.{field}, {name})")
        for name, field in column_to_field.items()
    }
    return joined_df.withColumns(updates).select(panel.columns)
