"""Incrementally updated tables match a full rebuild, even when input arrives out of order or is replayed."""

from unittest.mock import Mock

import pytest

from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs import upkeep
from shelfcast.jobs.sales import ALL_COLUMNS, Sales
from shelfcast.operators.runs import get_run_forecasts
from shelfcast.plans import preparation_sql
from shelfcast.plans.upkeep import current_forecast_upsert, weekly_sales_merge
from tests.builders import day, make_transaction, masters, transactions, values
from tests.comparison import assert_same_rows, count_returned_and_scanned_rows, run_sql


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, odd_data, tmp_path):
    sales = Sales.load(spark, odd_data, ALL_COLUMNS)
    store = upkeep.ModellingStore(spark, str(tmp_path), sales.masters)
    store.rebuild(sales.transactions.filter("loaded_at < DATE '2022-09-01'"))
    incremental_df = sales.transactions.filter("loaded_at >= DATE '2022-09-01'")
    assert set(values(store.refresh(incremental_df, "autumn"), "change")) == {
        ("insert",),
        ("update",),
    }
    assert store.refresh(incremental_df, "autumn").isEmpty()
    assert_same_rows(
        store.table.read(), run_sql(preparation_sql.MODELLING_TABLE, odd_data)
    )


def test_late_transaction_propagates_to_repaired_week_and_next_four_rows(
    spark, tmp_path
):
    weeks = list_week_starts(day("08-01"), 12)
    store = upkeep.ModellingStore(spark, str(tmp_path), masters(spark))
    store.rebuild(
        transactions(
            spark,
            *(
                make_transaction(str(week), store_id, 1, 1.0, 2)
                for week in weeks
                for store_id in (1, 2)
            )
        )
    )
    changes_df = store.refresh(
        transactions(spark, make_transaction("2022-08-30", 1, 1, 5.0, 10)), "late"
    )
    assert values(changes_df, "week", "store_id", "change") == [
        (week, 1, "update") for week in weeks[4:10]
    ]


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (weekly_sales_merge, "merge_sales_batch"),
        (current_forecast_upsert, "upsert_run"),
    ],
)
def test_batch_is_read_from_staged_files_without_rescanning_source(
    spark, odd_data, monkeypatch, query, step
):
    step_mock = Mock(side_effect=KeyboardInterrupt)
    monkeypatch.setattr(upkeep, step, step_mock)
    with pytest.raises(KeyboardInterrupt):
        query(spark, odd_data)
    returned_count, scanned_count = count_returned_and_scanned_rows(
        step_mock.call_args.args[1]
    )
    assert 0 < returned_count == scanned_count
