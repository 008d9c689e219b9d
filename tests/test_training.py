"""Tests for fitting, early stopping, hyperparameter search and model promotion on series with easy-to-learn levels."""

import random
from dataclasses import replace
from itertools import product
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark import RDD, SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.errors import InputError, OptionError, ShelfcastError
from shelfcast.functions.calendar import list_week_starts
from shelfcast.jobs.training import run_final_fit
from shelfcast.models import boosting, growing, mllib, quantiles
from shelfcast.models.boosting import ResumableBooster, Budget, TreeSettings
from shelfcast.models.ensemble import Node, TreeEnsemble
from shelfcast.models.scoring import TreeScorer
from shelfcast.operators.features import modelling_table
from shelfcast.operators.holdout import split_holdout
from shelfcast.plans.defaults import BUDGET_ENV_VAR, resolve_budget
from shelfcast.settings import FEATURES, FeatureList
from shelfcast.sources.sinks import create_report_df
from tests.builders import (
    MAX_ID,
    PANEL_SCHEMA,
    MIN_ID,
    day,
    random_model,
    series,
    values,
)

TINY_BUDGET = Budget(trials=3, trees=2, patience=1)
SMALL_TREE_SETTINGS = TreeSettings(leaves=8)
SMALL_BLOCK_SETTINGS = TreeSettings(leaves=8, block_trees=2)
CONSTANT_ZERO_MODEL = TreeEnsemble((Node(1, 1, None, None, 0.0),))


@pytest.fixture(scope="module")
def holdout(spark):
    rng = random.Random(5)
    weeks = list_week_starts(day("05-02"), 30)
    rows = []
    for store_id in range(60):
        level = 1.1**store_id
        quantities = [
            rng.choice([-1, 0, *[round(level * rng.uniform(0.7, 1.3))] * 30])
            for _ in weeks
        ]
        rows += series(store_id, store_id % 3, weeks, quantities)
    return split_holdout(modelling_table(create_report_df(spark, rows, PANEL_SCHEMA)))


@pytest.fixture(scope="module")
def matrix(holdout):
    return mllib.training_matrix(holdout.train)


@pytest.fixture
def trees_fitted(monkeypatch):
    """Return a function that counts the trees requested from MLlib so far."""
    spy = Mock(wraps=boosting.boosting_estimator)
    monkeypatch.setattr(boosting, "boosting_estimator", spy)
    return lambda: sum(call.args[1] for call in spy.call_args_list)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records each histogram aggregation pass (``treeReduce`` call) over cached rows."""
    reduced_rdds = []
    original_tree_reduce = RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda rdd, *args: reduced_rdds.append(rdd) or original_tree_reduce(rdd, *args),
    )
    return reduced_rdds


@pytest.mark.parametrize(
    ("curve", "patience", "best"),
    [
        ([5, 4, 3], 1, 3),
        ([5, 3, 4, 4, 1], 2, 2),
        ([5, 3, 4, 4, 1], 3, 5),
        ([3, 3, 3, 2], 2, 1),
        ([7], 100, 1),
    ],
)
def test_find_best_iteration_respects_patience(curve, patience, best):
    assert boosting.find_best_iteration(curve, patience) == best


def test_exported_ensemble_matches_fitted_model_predictions(spark, holdout, matrix):
    mllib_model = boosting.boosting_estimator(TreeSettings(), trees=3).fit(
        matrix.with_target(F.col("label"))
    )
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(holdout.valid)
    scored_df = TreeScorer(mllib.to_ensemble(spark, mllib_model))(
        mllib_model.transform(assembled_df)
    )
    assert scored_df.filter("abs(prediction - log_score) > 1e-12").isEmpty()


@pytest.mark.parametrize(
    ("size", "settings"),
    [
        (15, TreeSettings()),
        (900, TreeSettings(leaves=40, row_share=1, feature_share=1)),
        (
            120_000,
            TreeSettings(leaves=16, row_share=0.7, feature_share=0.6, l1=0.9, l2=0.5),
        ),
    ],
)
def test_boosted_trees_match_mllib_without_caching_row_objects(
    spark, monkeypatch, size, settings
):
    feature_exprs = {
        "lag_1": "randn(1)",
        "lag_2": "rint(randn(2))",
        "month": "id % 12",
        "day_of_week": "0",
        "lag_4": "id",
    }
    df = spark.range(size, numPartitions=2).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    )
    df = df.selectExpr(
        "if(month = 3, 2, abs(lag_1 + lag_2 * month / 9 + rand(3))) AS label", "*"
    )
    matrix = mllib.TrainingMatrix(df.localCheckpoint(), tuple(feature_exprs))
    mllib_model = boosting.boosting_estimator(settings, trees=3).fit(
        matrix.with_target(F.col("label"))
    )
    monkeypatch.setattr(boosting.GBTRegressor, "fit", Mock(side_effect=MemoryError))
    monkeypatch.setattr("shelfcast.models.growing.MIN_TASK_ROWS", 1000)
    assert ResumableBooster(matrix, settings).grow_to(3) == mllib.to_ensemble(
        spark, mllib_model, matrix.features
    )


@pytest.mark.parametrize(
    ("size", "settings"),
    [
        (2, {"numTrees": 1}),
        (900, {"numTrees": 3, "maxDepth": 4, "subsamplingRate": 0.5}),
        (
            30_000,
            {
                "numTrees": 20,
                "maxDepth": 6,
                "maxMemoryInMB": 1,
                "minInstancesPerNode": 50,
            },
        ),
    ],
)
def test_random_forest_matches_mllib(spark, monkeypatch, configure, size, settings):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    monkeypatch.setattr(growing, "MIN_TASK_ROWS", 10_000)
    feature_exprs = {
        "lag_1": "randn(1)",
        "lag_2": "rint(randn(2))",
        "month": "id % 12",
        "day_of_week": "0",
        "lag_4": "id",
    }
    df = spark.range(size, numPartitions=3).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    )
    df = df.selectExpr(
        "if(month = 3, 2, abs(lag_1 + lag_2 * month / 9 + rand(3))) AS label", "*"
    )
    matrix = mllib.TrainingMatrix(df.localCheckpoint(), tuple(feature_exprs))
    estimator = RandomForestRegressor(
        featureSubsetStrategy="0.6", maxBins=64, seed=7, **settings
    )
    expected = mllib.to_ensemble(
        spark, estimator.fit(matrix.with_target(F.col("label"))), matrix.features
    )
    assert tuple(growing.grow_forest(estimator, matrix)) == expected.nodes


def test_quantile_forest_fits_without_caching_row_objects(holdout, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", Mock(side_effect=MemoryError))
    quantile_model = quantiles.fit_quantile_forest(holdout.train, trees=3, depth=3)
    lower, median, upper = quantile_model.leaf_quantiles.T
    assert len(quantile_model.forest.model.trees) == 3
    assert ((lower <= median) & (median <= upper) & (lower < upper)).all()


def test_training_rows_are_read_once_across_fits_and_blocks(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(500, numPartitions=2).selectExpr(
        "sqrt(id % 37) AS label", "double(id % 37) AS lag_1"
    )
    matrix = mllib.TrainingMatrix(df.mapInArrow(count_rows, df.schema), ("lag_1",))
    ResumableBooster(matrix, SMALL_BLOCK_SETTINGS).grow_to(3)
    ResumableBooster(matrix, SMALL_TREE_SETTINGS).grow_to(1)
    expected_checksum = df.selectExpr(
        "sum(CAST(xxhash64(float(label), float(lag_1)) AS decimal(28)))"
    ).first()[0]
    assert (matrix.checksum, matrix.count, rows_read.value) == (
        expected_checksum,
        500,
        500,
    )


def test_leaf_label_counts_are_preaggregated_within_each_task(holdout):
    scorer = TreeScorer(random_model(3, trees=5, depth=2))
    leaf_labels_df = holdout.train.select(
        F.explode(scorer.leaves_reached()).alias("leaf"), "label"
    )
    partial_counts_df = scorer.labels_per_leaf(holdout.train)
    assert values(partial_counts_df.groupBy("leaf", "label").sum("n")) == values(
        leaf_labels_df.groupBy("leaf", "label").count()
    )
    assert partial_counts_df.count() < leaf_labels_df.count() / 2


def test_split_node_value_is_mean_of_rows_not_of_children(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "if(id < 180, 1D, 11D) AS label", "double(id DIV 20) AS lag_1"
    )
    skewed_matrix = mllib.TrainingMatrix(df, ("lag_1",))
    [tree] = (
        ResumableBooster(skewed_matrix, TreeSettings(leaves=2, row_share=1))
        .grow_to(1)
        .trees.values()
    )
    assert {node_no: node.node_value for node_no, node in tree.items()} == {
        1: 2,
        2: 1,
        3: 11,
    }


def test_model_is_independent_of_core_count(holdout, monkeypatch, configure):
    monkeypatch.setattr(mllib, "MIN_PARTITION_ROWS", 300)

    def fit_with_cores(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        configure("spark.sql.shuffle.partitions", str(num_cores))
        return boosting.fit_model(holdout.train, SMALL_BLOCK_SETTINGS, 3)

    assert fit_with_cores(2) == fit_with_cores(8)


def test_additional_trees_and_blocks_reduce_validation_loss(holdout, matrix):
    model = ResumableBooster(matrix, TreeSettings(leaves=4, block_trees=5)).grow_to(15)
    losses = dict(values(TreeScorer(model).loss_curve(holdout.valid)))
    assert losses[15] < 0.99 * losses[10] < 0.99**2 * losses[5] < 0.99**3 * losses[1]


def test_interrupted_final_fit_resumes_from_checkpoint(
    holdout, tmp_path, monkeypatch, trees_fitted
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        interrupting_factory = Mock(
            wraps=boosting.boosting_estimator, side_effect=[DEFAULT, KeyboardInterrupt]
        )
        patch.setattr(boosting, "boosting_estimator", interrupting_factory)
        run_final_fit(holdout.train, str(tmp_path), SMALL_BLOCK_SETTINGS, trees=4)
    resumed_model = run_final_fit(
        holdout.train, str(tmp_path), SMALL_BLOCK_SETTINGS, trees=4
    )
    assert trees_fitted() == 4
    assert resumed_model == boosting.fit_model(
        holdout.train, SMALL_BLOCK_SETTINGS, trees=4
    )


def test_rejects_checkpoint_from_different_data_or_settings(matrix, tmp_path):
    ResumableBooster(matrix, SMALL_TREE_SETTINGS, str(tmp_path)).grow_to(1)
    for resume_matrix, settings in (
        (matrix, SMALL_BLOCK_SETTINGS),
        (replace(matrix, rows=matrix.rows.filter("label > 0")), SMALL_TREE_SETTINGS),
    ):
        with pytest.raises(ShelfcastError, match="other rows or with other settings"):
            ResumableBooster(resume_matrix, settings, str(tmp_path))


def test_queries_use_full_budget_unless_overridden(monkeypatch):
    monkeypatch.delenv(BUDGET_ENV_VAR, raising=False)
    assert resolve_budget(None) == Budget(trials=50, trees=2000, patience=100)
    monkeypatch.setenv(BUDGET_ENV_VAR, "trials=3, trees=20")
    assert (resolve_budget(None), resolve_budget(TINY_BUDGET)) == (
        Budget(trials=3, trees=20),
        TINY_BUDGET,
    )
    monkeypatch.setenv(BUDGET_ENV_VAR, "leaves=3")
    with pytest.raises(OptionError, match=BUDGET_ENV_VAR):
        resolve_budget(None)


def test_model_is_independent_of_input_partitioning(holdout):
    repartitioned_df = holdout.train.repartition(5, "qty")
    assert boosting.fit_model(
        holdout.train, SMALL_TREE_SETTINGS, 2
    ) == boosting.fit_model(repartitioned_df, SMALL_TREE_SETTINGS, 2)


def test_leading_sort_key_distinguishes_stores_and_preserves_key_order(spark):
    store_ids = [None, MIN_ID, MIN_ID + 1, -5, 0, 1, 2, 10**6, MAX_ID - 1, MAX_ID]
    keys = list(
        product([None, *list_week_starts(day("01-03"), 2)], store_ids, [None, -1, 7])
    )
    rows = [(*key, 1.0, float(position)) for position, key in enumerate(keys)]
    df = create_report_df(spark, rows[::-1], PANEL_SCHEMA).withColumnRenamed(
        "net_value", "lag_1"
    )
    sorted_df = mllib.build_training_rows(df, FeatureList(("lag_1",)))
    assert [row.lag_1 for row in sorted_df.collect()] == list(range(len(keys)))
    assert (
        "Sort [_coarse_order"
        in sorted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert df.selectExpr(f"count(DISTINCT {mllib.COARSE_ORDER})").first()[0] == 2 * (
        len(store_ids) - 2
    )


def test_smaller_ensemble_is_prefix_of_larger_ensemble(holdout):
    larger_model = boosting.fit_model(holdout.train, SMALL_TREE_SETTINGS, trees=4)
    assert larger_model.first_trees(2) == boosting.fit_model(
        holdout.train, SMALL_TREE_SETTINGS, trees=2
    )


def test_materialized_table_is_split_and_counted_without_copying(holdout):
    null_week_df = holdout.rows.filter("store_id = 1").withColumn(
        "week", F.lit(None).cast("date")
    )
    split = split_holdout(holdout.rows.union(null_week_df), days=7, is_stored=True)
    assert set(split.rows.inputFiles()) == set(holdout.rows.inputFiles())
    assert (
        (split.train_rows, split.valid_rows)
        == (split.train.count(), split.valid.count())
        == (60 * 24, 60 * 2)
    )
    assert split.cutoff == day("11-14")
    empty_split = split_holdout(holdout.rows.limit(0), is_stored=True)
    assert (empty_split.cutoff, empty_split.train_rows, empty_split.valid_rows) == (
        None,
        0,
        0,
    )


def test_training_rejects_empty_input(holdout):
    with pytest.raises(InputError, match="no rows to train on"):
        boosting.fit_model(holdout.train.limit(0))


def test_early_stopping_ends_training_within_one_block(holdout, matrix, trees_fitted):
    high_lr_booster = ResumableBooster(
        matrix, TreeSettings(learning_rate=1, block_trees=2)
    )
    fit_result = boosting.fit_early_stopping(
        high_lr_booster, holdout.valid, Budget(patience=2)
    )
    assert len(fit_result.curve) == fit_result.best_trees + 2
    assert trees_fitted() < min(len(fit_result.curve) + 2, 40)
    best_model_curve = values(TreeScorer(fit_result.model).loss_curve(holdout.valid))
    assert best_model_curve[-1] == (
        fit_result.best_trees,
        pytest.approx(min(fit_result.curve)),
    )


def test_joint_early_stopping_matches_standalone_training(holdout, matrix, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    budget = Budget(trees=7, patience=1)
    base_settings = TreeSettings(leaves=4, row_share=0.6, block_trees=2)
    boosters = dict(
        enumerate(
            ResumableBooster(matrix, s)
            for s in (
                base_settings,
                replace(base_settings, learning_rate=3, row_share=0.9),
            )
        )
    )
    assert [
        stopped
        for stopped in boosting.train_jointly_with_early_stopping(
            boosters, holdout.valid, budget
        )
        if stopped
    ] == [[1], [0]]
    for booster in boosters.values():
        standalone_booster = ResumableBooster(matrix, booster.settings)
        boosting.fit_early_stopping(standalone_booster, holdout.valid, budget)
        assert booster.grow_to(booster.trees) == standalone_booster.grow_to(
            standalone_booster.trees
        )
