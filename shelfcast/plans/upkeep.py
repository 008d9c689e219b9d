"""Incremental maintenance of stored tables, processing input in arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import upkeep
from shelfcast.jobs.sales import ALL_COLUMNS, Sales
from shelfcast.operators.corrections import with_correction_columns
from shelfcast.operators.lines import cast_net_value_to_double
from shelfcast.operators.runs import get_run_forecasts, list_run_weeks
from shelfcast.settings import PANEL_KEYS
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.tables import CORRECTIONS, SCORE_LOG, TRANSACTIONS
from shelfcast.sources.versioned import VersionedTable


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply planner corrections to the stored weekly panel and return it with each row's latest correction ID."""
    panel = VersionedTable(spark, new_scratch_path(spark, "weekly_panel"))
    panel.replace(with_correction_columns(Sales.load(spark, data_dir).panel()))
    upkeep.apply_panel_corrections(panel, CORRECTIONS.load(spark, data_dir))
    return panel.read().select(*PANEL_KEYS, "qty", "net_value", "correction_id")


def weekly_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarterly load batches into weekly sales, simulating a restart that replays the second batch."""
    transactions = TRANSACTIONS.load(spark, data_dir)
    path = new_scratch_path(spark, "weekly_sales")
    batches = list(upkeep.split_by_load_quarter(transactions).items()) or [
        (date.min, transactions)
    ]
    for attempt_batches in (batches[:2], batches[1:]):
        weekly_sales = VersionedTable(spark, path)
        for quarter, batch_df in attempt_batches:
            upkeep.merge_sales_batch(weekly_sales, batch_df, quarter)
    return cast_net_value_to_double(VersionedTable(spark, path).read())


def weekly_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly sales as of the end of November, then backfill eight autumn weeks to include late-arriving data."""
    transactions = TRANSACTIONS.load(spark, data_dir)
    weekly_sales = VersionedTable(spark, new_scratch_path(spark, "weekly_sales"))
    upkeep.store_weekly_sales(
        weekly_sales, transactions.filter("loaded_at < DATE '2022-12-01'")
    )
    upkeep.backfill_weeks(
        weekly_sales, transactions, date(2022, 10, 3), date(2022, 11, 21)
    )
    return cast_net_value_to_double(weekly_sales.read())


def modelling_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 26 December snapshot of the modelling table with all later loads and return the changed rows."""
    sales = Sales.load(spark, data_dir, ALL_COLUMNS)
    modelling_store = upkeep.ModellingStore(
        spark, new_scratch_path(spark, "modelling_store"), sales.masters
    )
    modelling_store.rebuild(sales.transactions.filter("loaded_at < DATE '2022-12-26'"))
    return modelling_store.refresh(
        sales.transactions.filter("loaded_at >= DATE '2022-12-26'"),
        batch="since 2022-12-26",
    )


def current_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs, replay the stale first run, and return the latest forecast per week and series."""
    forecasts = materialize(
        get_run_forecasts(SCORE_LOG.load(spark, data_dir)), partition_by="run_week"
    )
    forecast_table = VersionedTable(
        spark, new_scratch_path(spark, "current_forecast"), partition_by="target_week"
    )
    run_weeks = list_run_weeks(forecasts) or [date.min]
    for run_week in [*run_weeks, run_weeks[0]]:
        upkeep.upsert_run(
            forecast_table, forecasts.filter(f"run_week = DATE '{run_week}'")
        )
    return forecast_table.read().drop("previous_run")
