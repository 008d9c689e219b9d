"""Tests for input readers, scratch storage and versioned tables."""

from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.errors import InputError, ShelfcastError
from shelfcast.sources.files import Journal, exists
from shelfcast.sources.scratch import materialize, get_scratch_root, temporary_copy
from shelfcast.sources.sinks import create_report_df, write_table
from shelfcast.sources.tables import TRANSACTIONS
from tests.builders import (
    PANEL_SCHEMA,
    make_arrow_table,
    day,
    make_transaction,
    series,
    values,
)


def weekly(spark, **quantities):
    weeks = {"first": day("01-03"), "second": day("01-10"), "third": day("01-17")}
    return create_report_df(
        spark,
        series(1, 1, map(weeks.get, quantities), quantities.values()),
        PANEL_SCHEMA,
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    table = make_arrow_table(
        TRANSACTIONS, [make_transaction("2022-01-03", 1, 1, 1.0, 1)]
    )
    pq.write_table(
        table.drop(["quantity", "net_value"]).append_column(
            "quantity", pa.array(["1"])
        ),
        tmp_path / "t",
    )
    with pytest.raises(
        InputError,
        match="quantity is string, expected double; column net_value is missing",
    ):
        TRANSACTIONS.read(spark, str(tmp_path / "t"))


def test_missing_input_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read pos_transactions"):
        TRANSACTIONS.load(spark, str(tmp_path))
    with pytest.raises(InputError, match="cannot stream pos_transactions"):
        TRANSACTIONS.stream(spark, str(tmp_path / "inbox"))


def test_read_casts_compatible_types(spark, tmp_path):
    pq.write_table(
        pa.table({"transaction_date": [day("01-03")], "quantity": [3], "extra": [1]}),
        tmp_path / "t",
    )
    df = TRANSACTIONS.only("transaction_date", "quantity").read(
        spark, str(tmp_path / "t")
    )
    assert df.dtypes == [("transaction_date", "timestamp_ntz"), ("quantity", "double")]
    assert values(df) == [(datetime(2022, 1, 3), 3.0)]


def test_materialize_writes_to_shared_scratch_directory(spark):
    materialized_df = materialize(spark.range(5))
    assert values(materialized_df) == list(zip(range(5)))
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with temporary_copy(spark.range(5)) as temp_df:
        paths = temp_df.inputFiles()
        assert temp_df.count() == 5
    assert paths and not any(exists(spark, path) for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_has_no_local_fallback_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ShelfcastError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    write_table(
        weekly(spark, first=1, second=2), f"{tmp_path}/out", partition_by=["week"]
    )
    assert write_table(weekly(spark, third=3), f"{tmp_path}/out").count() == 1
    assert write_table(weekly(spark, first=1, second=2), f"{tmp_path}/out").count() == 2
    (tmp_path / "notes.txt").write_text("keep")
    for protected_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ShelfcastError, match="refusing to replace"):
            write_table(weekly(spark, first=1), str(protected_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_journal_ignores_partially_written_records(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for number in range(11):
        journal.append({"number": number, "text": "purées"})
    (tmp_path / "draft-interrupted").write_text('{"number": ')
    assert Journal(spark, str(tmp_path)).latest() == {"number": 10, "text": "purées"}
