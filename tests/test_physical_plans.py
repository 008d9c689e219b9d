"""Tests for the physical plan properties that determine performance on large and skewed data."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs.sales import Sales
from shelfcast.models.scoring import create_forecaster
from shelfcast.operators import joins
from shelfcast.operators.features import impute_mean
from shelfcast.operators.holdout import with_validation_flag
from shelfcast.operators.joins import Lookup
from shelfcast.operators.recursion import build_priority_state
from shelfcast.plans import audits, demand, preparation, priorities
from shelfcast.sources.scratch import materialize
from tests.builders import random_model


def get_explain_output(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_series_shuffles(plan):
    return len(
        re.findall(r"Exchange hashpartitioning\([^)]*store_id[^)]*product_id", plan)
    )


@pytest.fixture
def sales(spark, small_data):
    return Sales.load(spark, small_data)


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table in which a third of the rows belong to one store."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS store_id", "id"
    )


def test_feature_plan_has_one_scan_two_shuffles_and_one_window(sales):
    plan = get_explain_output(sales.modelling_table())
    assert plan.count("FileScan parquet [transaction_date") == 1
    assert (
        count_series_shuffles(plan),
        plan.count("Window ["),
        plan.count("Sort ["),
    ) == (2, 1, 1)
    assert (
        "partial_sum(quantity" in plan
        and "PushedFilters: [IsNotNull(transaction_date)" in plan
    )
    assert "ReadSchema: struct<pdv:bigint>" in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        priorities.series_totals,
        demand.series_profile,
        demand.smoothing_baseline,
        demand.price_elasticity,
        demand.sales_versus_recent_weeks,
        audits.point_in_time_lags,
    ],
)
def test_per_series_queries_reuse_partitioning(spark, small_data, query):
    plan = get_explain_output(query(spark, small_data))
    assert count_series_shuffles(plan) == 2
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "operator", [with_validation_flag, lambda df: impute_mean(df, "price_lag_1")]
)
def test_global_aggregate_reuses_exchange_instead_of_rescanning(sales, operator):
    df = operator(sales.modelling_table())
    df.toArrow()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(store_id", get_explain_output(df)
    )


def test_sampling_runs_before_first_shuffle(spark, small_data):
    plan = get_explain_output(preparation.series_sample(spark, small_data))
    assert re.search(r"Filter .*xxhash64\(42, internal_store_id", plan)


@pytest.mark.parametrize(
    ("model", "python_steps"), [(random_model(1, trees=2, depth=2), 1)]
)
def test_recursive_forecast_does_not_shuffle(sales, model, python_steps):
    plan = get_explain_output(
        create_forecaster(model).forecast(build_priority_state(sales.modelling_table()))
    )
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == python_steps


def test_lookup_broadcast_uses_actual_size_not_estimate(
    spark, skewed_facts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    compressible_df = materialize(
        spark.range(500)
        .coalesce(1)
        .selectExpr("id AS store_id", "space(5000) AS notes")
    )
    assert "Broadcast" not in get_explain_output(
        Lookup(compressible_df, "store_id").attach(skewed_facts, ["id"])
    )
    overestimated_df = (
        spark.range(1_000_000).toDF("store_id").filter("store_id % 1000 = 0")
    )
    assert "BroadcastHashJoin" in get_explain_output(
        Lookup(overestimated_df, "store_id").attach(skewed_facts, ["id"])
    )


def test_aqe_splits_partitions_still_skewed_after_salting(
    spark, skewed_facts, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    listings_df = spark.range(400).toDF("store_id").groupBy("store_id").count()
    joined_df = Lookup(listings_df, "store_id").attach(
        skewed_facts, spread_by=["store_id"]
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_explain_output(joined_df)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed_facts, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    stores_df = spark.range(400).selectExpr("id AS store_id", "id + 1 AS code")
    joined_df = Lookup(stores_df, "store_id").attach(skewed_facts, ["id"])
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("code"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 90_000 / 8
    assert sum(row_count for _, row_count, _ in partition_counts) == 90_000
    assert (
        sum(match_count for _, _, match_count in partition_counts)
        == skewed_facts.filter("store_id < 400").count()
    )


def test_hot_key_salting_scales_with_shuffle_partitions(
    spark, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "128")
    facts_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS store_id"
    )
    joined_df = Lookup(
        spark.range(400).selectExpr("id AS store_id", "id AS code"), "store_id"
    ).attach(facts_df, ["id"])
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("code"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 3 * 60_000 / 128


def test_salted_join_replicates_few_lookup_rows(spark, skewed_facts, as_on_a_cluster):
    stores_df = spark.range(20_000).toDF("store_id")
    salt_count = Lookup(stores_df, "store_id")._salts(skewed_facts)
    assert 20_000 < stores_df.select(F.sum(salt_count)).first()[0] < 1.1 * 20_000


@pytest.mark.parametrize("key", ["int(id % 2)", "concat('00', id % 2)"])
def test_salted_join_matches_hot_keys_with_different_types(spark, as_on_a_cluster, key):
    lookup = Lookup(
        spark.range(5).selectExpr("id AS store_id", "id AS code"), "store_id"
    )
    facts_df = spark.range(1000).selectExpr("id", f"{key} AS store_id")
    assert lookup.attach(facts_df, ["id"]).filter("code = id % 2").count() == 1000
    assert (
        lookup.attach(facts_df, ["id"], counted_on=facts_df.filter("id < 0"))
        .filter("code = id % 2")
        .count()
        == 1000
    )
