"""Check that jobs on stored tables minimize shuffle volume."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs import upkeep
from shelfcast.jobs.cycle import WeeklyCycle
from shelfcast.jobs.sales import Sales, SalesPaths
from shelfcast.operators.features import fill_missing_weeks, modelling_table
from shelfcast.operators.lines import cast_net_value_to_double
from shelfcast.operators.panel import build_panel_from_totals
from shelfcast.settings import PANEL_KEYS, FeatureList
from tests.builders import day, masters, values
from tests.comparison import assert_same_rows

SERIES, WEEKS = 200, 10
ROWS = SERIES * WEEKS


@pytest.fixture(scope="module")
def sales(spark):
    transactions_df = spark.range(ROWS, numPartitions=2).selectExpr(
        f"CAST(date_add(DATE '2022-01-03', int(7 * (id % {WEEKS}))) AS TIMESTAMP_NTZ) AS transaction_date",
        f"id DIV {WEEKS} AS internal_store_id",
        "1L AS internal_product_id",
        "2D AS quantity",
        "CAST(3 AS decimal(18, 2)) AS net_value",
    )
    return Sales(
        transactions_df.selectExpr("*", "transaction_date AS loaded_at"), masters(spark)
    )


@pytest.fixture
def corrections(spark):
    """Return one correction per week for store 7 and for a store that is not in the panel."""
    return spark.range(2 * WEEKS).selectExpr(
        f"date_add(DATE '2022-01-03', int(7 * (id % {WEEKS}))) AS week_start",
        f"if(id < {WEEKS}, 7L, -1L) AS pdv",
        "1L AS produto",
        "id AS correction_id",
        "TIMESTAMP_NTZ '2022-06-01 00:00:00' AS entered_at",
        "9D AS quantity",
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = jvm_sc.statusStore()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions, the status store evicts skipped stages first. They wrote no shuffle records.
    retained_stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert len(stage_ids) - len(retained_stages) <= sum(
        status_store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    return sum(stage.shuffleWriteRecords() for stage in retained_stages)


def test_weekly_run_shuffles_history_once(spark, sales, tmp_path):
    cycle = WeeklyCycle(
        spark, SalesPaths.under(str(tmp_path)), f"{tmp_path}/state", f"{tmp_path}/runs"
    )
    df = modelling_table(
        cast_net_value_to_double(
            build_panel_from_totals(
                cycle._known_sales(sales, day("04-04")), sales.masters
            )
        )
    )
    assert 0 < count_shuffled_rows(spark, df.collect) < 1.2 * ROWS


def test_partition_sizing_accounts_for_gap_filled_weeks(spark, monkeypatch):
    monkeypatch.setattr(
        "shelfcast.operators.features.FILLED_ROWS_PER_TASK", 2000, raising=False
    )
    single_week_df = spark.range(600).selectExpr(
        "DATE '2022-01-03' AS week", "id AS store_id", "1L AS product_id", "1D AS qty"
    )
    partition_counts = dict(
        fill_missing_weeks(single_week_df, day("12-12"))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_counts.values()) == 600 * 50
    assert max(partition_counts.values()) < 4000


def test_refresh_shuffles_each_stored_table_once(spark, sales, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    store = upkeep.ModellingStore(spark, str(tmp_path), sales.masters)
    store.rebuild(sales.transactions)
    late_df = sales.transactions.filter("internal_store_id = 7")
    table_row_count = SERIES * (WEEKS - 4)
    assert (
        0
        < count_shuffled_rows(spark, lambda: store.refresh(late_df, "late"))
        < 1.2 * (ROWS + table_row_count)
    )
    assert values(store.table.read().groupBy("qty").count()) == [
        (2, table_row_count - 6),
        (4, 6),
    ]


def test_tables_for_multiple_feature_lists_scan_transactions_once(spark, sales):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feature_lists = FeatureList(("lag_1", "lag_8")), FeatureList()
    instrumented_sales = Sales(
        sales.transactions.mapInArrow(count_rows, sales.transactions.schema),
        sales.masters,
    )
    tables = [values(df) for df in instrumented_sales.modelling_tables(*feature_lists)]
    assert tables == [
        values(sales.modelling_table(features)) for features in feature_lists
    ]
    assert ([len(table) for table in tables], rows_read.value) == (
        [2 * SERIES, 6 * SERIES],
        ROWS,
    )


@pytest.mark.parametrize(
    "features", [FeatureList(), FeatureList(("month", "lag_6", "roll_std_3"))]
)
def test_stored_modelling_table_omits_derivable_columns(spark, odd_data, features):
    edge_case_sales = Sales.load(spark, odd_data)
    stored_df = edge_case_sales.modelling_table(features, stored=True)
    lag_columns = [f"lag_{i + 1}" for i in range(features.depth)]
    assert spark.read.parquet(*stored_df.inputFiles()).columns == [
        *PANEL_KEYS,
        "qty",
        "net_value",
        "price_lag_1",
        *lag_columns,
    ]
    assert_same_rows(stored_df, edge_case_sales.modelling_table(features))
