"""Incremental maintenance of stored tables.

Each job is idempotent, rewrites only the affected weeks, and leaves the last committed version
readable if it is interrupted.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import list_week_starts
from shelfcast.operators.corrections import (
    apply_corrections,
    get_valid_corrections,
    get_latest_corrections,
)
from shelfcast.operators.features import modelling_table
from shelfcast.operators.joins import get_changed_rows, fits_broadcast, upsert
from shelfcast.operators.lines import (
    LINE_COLUMNS,
    add_totals_in_ranges,
    filter_by_sale_date,
    aggregate_weekly_sales,
    cast_net_value_to_double,
)
from shelfcast.operators.masters import MasterTables
from shelfcast.operators.panel import build_weekly_panel
from shelfcast.operators.runs import to_current_forecast_schema, keep_newest_runs
from shelfcast.settings import SERIES_KEYS, Calendar, require_monday
from shelfcast.sources.scratch import materialize
from shelfcast.sources.versioned import Delivery, VersionedTable


def split_by_load_quarter(transactions: DataFrame) -> dict[date, DataFrame]:
    """Split transactions into batches keyed by the start date of their load quarter, oldest first.

    The input is scanned once and materialized with one partition per quarter, so each batch reads only its partition.
    """
    batched_df = transactions.selectExpr(
        *LINE_COLUMNS, "trunc(to_date(loaded_at), 'quarter') AS batch"
    )
    partitioned_df = materialize(batched_df, partition_by="batch")
    quarters = sorted(
        quarter for (quarter,) in partitioned_df.select("batch").distinct().collect()
    )
    return {
        quarter: partitioned_df.filter(F.col("batch") == quarter)
        for quarter in quarters
    }


def merge_sales_batch(
    weekly_sales: VersionedTable, lines: DataFrame, batch: date
) -> None:
    """Merge a batch of raw transactions into the weekly sales, skipping it if ``batch`` was already merged.

    Each row records the ``first_batch`` and ``last_batch`` that contributed to it.
    """
    totals_df = aggregate_weekly_sales(lines).selectExpr(
        "*", f"DATE '{batch}' AS first_batch", f"DATE '{batch}' AS last_batch"
    )

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return add_totals_in_ranges(
            existing_df, incoming_df, first_batch="min", last_batch="max"
        )

    weekly_sales.merge(
        totals_df, merge_totals, Delivery(f"load batch {batch}"), in_ranges=True
    )


def store_weekly_sales(weekly_sales: VersionedTable, transactions: DataFrame) -> None:
    """Overwrite the weekly sales with a full load, using the schema that ``backfill_weeks`` expects."""
    weekly_sales.replace(
        aggregate_weekly_sales(transactions).withColumn("rebuilt", F.lit(False))
    )


def backfill_weeks(
    weekly_sales: VersionedTable,
    transactions: DataFrame,
    first_week: date,
    last_week: date,
) -> None:
    """Rebuild an inclusive range of weeks from the raw transactions and flag their rows as ``rebuilt``."""
    require_monday(first_week, "first_week")
    require_monday(last_week, "last_week")
    backfill_df = filter_by_sale_date(
        transactions, first_week, last_week + timedelta(weeks=1)
    )
    weeks = list_week_starts(first_week, (last_week - first_week).days // 7 + 1)
    weekly_sales.replace(
        aggregate_weekly_sales(backfill_df).withColumn("rebuilt", F.lit(True)), weeks
    )


def apply_panel_corrections(panel: VersionedTable, corrections: DataFrame) -> None:
    """Apply planners' corrections to a panel that was written using ``with_correction_columns``."""
    panel.update(
        get_latest_corrections(get_valid_corrections(corrections)),
        apply_corrections,
        in_ranges=True,
    )


def upsert_run(current_forecast: VersionedTable, run_df: DataFrame) -> None:
    """Upsert one run's forecasts, keeping the latest forecast per week and series."""
    current_forecast.merge(to_current_forecast_schema(run_df), keep_newest_runs)


class ModellingStore:
    """A modelling table stored with its weekly panel, so a refresh avoids rescanning historical transactions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        masters: MasterTables,
        calendar: Calendar = Calendar(),
    ) -> None:
        self.table = VersionedTable(spark, f"{folder}/modelling_table")
        self._panel = VersionedTable(spark, f"{folder}/weekly_panel")
        self._masters = masters
        self._calendar = calendar

    def rebuild(self, transactions: DataFrame) -> None:
        """Rebuild both tables from scratch."""
        self._panel.replace(self._totals(transactions))
        self.table.replace(self._features(self._panel.read()))

    def refresh(self, new_transactions: DataFrame, batch: str) -> DataFrame:
        """Merge a named batch of new and late-arriving transactions, and return the inserted or updated rows.

        A late-arriving transaction affects later rows of its series, so each affected series is fully recomputed.
        New transactions never remove rows, so no deletes are needed.
        """
        new_totals_df = materialize(self._totals(new_transactions))
        self._panel.merge(
            new_totals_df, add_totals_in_ranges, Delivery(batch), in_ranges=True
        )
        series_keys_df = materialize(new_totals_df.select(*SERIES_KEYS).distinct())
        if fits_broadcast(series_keys_df):
            series_keys_df = F.broadcast(series_keys_df)
            existing_df = self.table.read().join(
                series_keys_df, list(SERIES_KEYS), "left_semi"
            )
        else:
            existing_df = (
                self.table.read()
            )  # Filtering to the affected series is not worth the extra shuffle.
        affected_df = self._panel.read().join(
            series_keys_df, list(SERIES_KEYS), "left_semi"
        )
        week_filter = F.col("week") >= (
            new_totals_df.select(F.min("week")).first()[0] or date.max
        )
        changes_df = materialize(
            get_changed_rows(
                existing_df.filter(week_filter),
                self._features(affected_df).filter(week_filter),
            )
        )
        self.table.update(changes_df.drop("change"), upsert, in_ranges=True)
        return changes_df

    def _totals(self, transactions: DataFrame) -> DataFrame:
        return build_weekly_panel(
            transactions, self._masters, self._calendar.outlier_week
        )

    def _features(self, panel: DataFrame) -> DataFrame:
        return modelling_table(cast_net_value_to_double(panel), self._calendar.holidays)
