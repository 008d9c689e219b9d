"""Tests that sketches and samples stay within their documented error bounds relative to exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import profiling, selection
from shelfcast.plans import (
    audits,
    preparation,
    preparation_sql,
    priorities,
    priorities_sql,
)
from shelfcast.settings import SERIES_KEYS
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def make_high_cardinality_transactions(spark, num_partitions):
    """Generate enough distinct series in one week to push the sketches into estimation mode."""
    return spark.range(0, 60_000, numPartitions=num_partitions).selectExpr(
        "TIMESTAMP_NTZ '2022-03-01' AS transaction_date",
        "id AS internal_store_id",
        "id div 7 AS internal_product_id",
        "1D AS quantity",
        "1.00 AS net_value",
    )


def test_active_counts_are_within_five_percent(spark, data):
    exact_rows = run_sql(
        f"""
        SELECT unnest(['week', 'month', 'total']) AS level,
               unnest([week, date_trunc('month', week)::DATE, NULL]) AS period_start, store_id, product_id
        FROM ({preparation_sql.COMPLETE_LINES})
        """,
        data,
    ).to_pylist()
    keys_by_period = {}
    for row in exact_rows:
        keys_by_period.setdefault((row["level"], row["period_start"]), []).append(
            (row["store_id"], row["product_id"])
        )
    estimates = audits.approx_active_counts(spark, data).collect()
    assert len(estimates) == len(keys_by_period)
    for level, period_start, line_count, *counts in estimates:
        series_keys = keys_by_period[level, period_start]
        assert line_count == len(series_keys)
        assert counts == pytest.approx(
            [len(set(ids)) for ids in (*zip(*series_keys), series_keys)],
            rel=0.05,
            abs=2,
        )


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    count_columns = "store_count", "product_count", "series_count"
    baseline = values(
        profiling.estimate_active_counts(make_high_cardinality_transactions(spark, 1)),
        *count_columns,
    )
    assert baseline[0] == pytest.approx((60_000, 8_572, 60_000), rel=0.03)
    assert (
        values(
            profiling.estimate_active_counts(
                make_high_cardinality_transactions(spark, 1).sortWithinPartitions(
                    F.rand(1)
                )
            ),
            *count_columns,
        )
        == baseline
    )
    assert (
        values(
            profiling.estimate_active_counts(
                make_high_cardinality_transactions(spark, 40).union(
                    make_high_cardinality_transactions(spark, 3)
                )
            ),
            *count_columns,
        )
        == baseline
    )


def test_feature_quantile_rank_error_is_within_half_a_percentile(spark, data):
    table = run_sql(preparation_sql.MODELLING_TABLE, data)
    estimates = values(audits.approx_feature_quantiles(spark, data))
    assert len(estimates) == 99 * len(profiling.SALES_MEASURES)
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[2]))
    for feature, percentile, estimate, row_count in estimates:
        column = table[feature].to_numpy()
        is_equal = np.isclose(column, estimate, rtol=1e-9, atol=1e-12)
        assert row_count == len(column) and is_equal.any()
        assert ((column < estimate) & ~is_equal).mean() <= (percentile + 0.5) / 100
        assert ((column < estimate) | is_equal).mean() >= (percentile - 0.5) / 100


def test_priority_set_approximates_top_quintile_including_ties(spark, data):
    totals = [
        tuple(row.values())
        for row in run_sql(priorities_sql.SERIES_TOTALS, data).to_pylist()
    ]
    priority_rows = values(priorities.approx_priority_set(spark, data))
    [threshold] = {row[3] for row in priority_rows}
    assert [row[:3] for row in priority_rows] == sorted(
        row for row in totals if row[2] >= threshold
    )
    assert sum(row[2] > threshold for row in totals) <= 0.21 * len(totals)
    assert len(priority_rows) >= 0.19 * len(totals)


def test_sampling_preserves_complete_series(spark, medium_data):
    sample = preparation.series_sample(spark, medium_data).toArrow()
    sampled_keys = sample.group_by(list(SERIES_KEYS)).aggregate([])
    table = run_sql(preparation_sql.MODELLING_TABLE, medium_data)
    assert_same_rows(
        sample, table.join(sampled_keys, list(SERIES_KEYS), join_type="left semi")
    )
    series_count = table.group_by(list(SERIES_KEYS)).aggregate([]).num_rows
    assert (
        abs(sampled_keys.num_rows - 0.1 * series_count)
        <= 1.5 * math.sqrt(series_count) + 1
    )


def test_sampling_depends_only_on_ids_fraction_and_seed(spark):
    single_store_df = spark.range(10_000).selectExpr(
        "5L AS store_id", "id AS product_id"
    )

    def sample_keys(df, fraction, seed):
        return set(values(selection.sample_series(df, fraction, seed)))

    baseline = sample_keys(single_store_df, 0.1, 42)
    assert len(baseline) == pytest.approx(1000, abs=150)
    assert sample_keys(
        single_store_df.filter("product_id < 500").repartition(3), 0.1, 42
    ) == {key for key in baseline if key[1] < 500}
    assert baseline < sample_keys(single_store_df, 0.3, 42)
    assert len(baseline & sample_keys(single_store_df, 0.1, 43)) == pytest.approx(
        100, abs=50
    )
