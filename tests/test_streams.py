"""Streaming results match the batch results regardless of arrival order or point of failure."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs.sales import load_masters
from shelfcast.operators.lines import filter_by_load_date, filter_by_sale_date
from shelfcast.plans import streams_sql
from shelfcast.sources.files import Journal
from shelfcast.sources.tables import SCORE_LOG, TRANSACTIONS
from shelfcast.streaming.ingest import IngestStream
from shelfcast.streaming.monitoring import (
    AccuracyStream,
    SpikeAlertStream,
    union_scores_and_sales,
)
from tests.builders import (
    make_arrow_table,
    day,
    make_transaction,
    masters,
    make_edge_case_tables,
    transactions,
    values,
)
from tests.comparison import assert_same_rows, count_returned_and_scanned_rows, run_sql

NUM_PARTS = 3


class StreamSourceDir:
    """A directory that serves as the streaming file source for one table."""

    def __init__(self, spark, parent: Path, table=TRANSACTIONS):
        self.table = table
        self.folder = parent / f"{table.name}-inbox"
        self.folder.mkdir()
        self.rows = table.stream(spark, str(self.folder))

    def deliver(self, rows):
        staging_path = self.folder / ".incoming"
        pq.write_table(make_arrow_table(self.table, rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def deliver_odd_part(self, part_index):
        """Write one part of the shuffled edge-case table, so that rows arrive out of time order."""
        rows = make_edge_case_tables()[self.table.name]
        self.deliver(random.Random(1).sample(rows, len(rows))[part_index::NUM_PARTS])


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSourceDir(spark, tmp_path)


@pytest.fixture
def feed(monkeypatch):
    """Return a function that writes the edge-case tables in parts, restarting the stream for each part.

    The second part fails right after its first journal append, before Spark commits the micro-batch.
    """
    original_append = Journal.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("made-up power cut")

    def run(stream_factory, source_df, *sources):
        for part_index in range(NUM_PARTS):
            for source in sources:
                source.deliver_odd_part(part_index)
            if part_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Journal, "append", append_then_fail)
                    stream_factory().catch_up(source_df)
            stream_factory().catch_up(source_df)
        return stream_factory()

    return run


def test_ingest_writes_each_transaction_exactly_once(spark, odd_data, tmp_path, inbox):
    for part_index in range(NUM_PARTS):
        inbox.deliver_odd_part(part_index)
        stream = IngestStream(spark, f"{tmp_path}/out", load_masters(spark, odd_data))
        stream.catch_up(inbox.rows)
    stream.catch_up(inbox.rows)
    assert_same_rows(stream.result(), run_sql(streams_sql.STREAM_INGEST, odd_data))


def test_spike_alerts(spark, odd_data, tmp_path, inbox, feed):
    stream = feed(lambda: SpikeAlertStream(spark, f"{tmp_path}/out"), inbox.rows, inbox)
    assert_same_rows(
        stream.result(), run_sql(streams_sql.STREAM_SPIKE_ALERTS, odd_data)
    )


def test_forecast_accuracy(spark, odd_data, tmp_path, inbox, feed):
    score_source = StreamSourceDir(spark, tmp_path, SCORE_LOG)
    combined_df = union_scores_and_sales(score_source.rows, inbox.rows)
    stream = feed(
        lambda: AccuracyStream(spark, f"{tmp_path}/out"),
        combined_df,
        score_source,
        inbox,
    )
    assert_same_rows(
        stream.result(), run_sql(streams_sql.STREAM_FORECAST_ACCURACY, odd_data)
    )


def test_late_transaction_retracts_alert_for_later_week(spark, tmp_path, inbox):
    stream = SpikeAlertStream(spark, f"{tmp_path}/out")
    inbox.deliver(
        [
            *(make_transaction(f"2022-01-{n}", 1, 1, 1.0, 1) for n in range(16, 20)),
            make_transaction("2022-02-13", 1, 1, 11.0, 1),
        ]
    )
    stream.catch_up(inbox.rows)
    assert values(stream.result()) == [(1, day("02-13"), 11, 4, 4)]
    inbox.deliver([make_transaction("2022-01-16", 1, 2, 1.0, 1)])
    stream.catch_up(inbox.rows)
    assert stream.result().isEmpty()


def make_weekly_transactions(weeks, quantity):
    return [
        make_transaction(str(week), store_id, 1, quantity, 12)
        for week in weeks
        for store_id in range(30)
    ]


def test_date_filters_prune_scan_of_ingested_transactions(spark, tmp_path, inbox):
    inbox.deliver(
        [
            make_transaction(str(day("01-03") + timedelta(day_offset)), 1, 1, 1.0, 1)
            for day_offset in range(140)
        ]
    )
    IngestStream(spark, f"{tmp_path}/out", masters(spark)).catch_up(inbox.rows)
    ingested_df = TRANSACTIONS.read(spark, f"{tmp_path}/out/landed")
    assert count_returned_and_scanned_rows(
        filter_by_sale_date(ingested_df, day("02-09"), day("02-21"))
    ) == (12, 14)
    assert count_returned_and_scanned_rows(
        filter_by_load_date(ingested_df, day("02-09"), day("02-21"))
    ) == (12, 14)
