"""Compare tree model scoring on Arrow batches with row-by-row tree traversal."""

import math
import random
import statistics
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shelfcast.errors import InputError, ModelNotFoundError
from shelfcast.models import ensemble
from shelfcast.models.ensemble import Node, TreeEnsemble
from shelfcast.models.leaf_finder import leaf_sums
from shelfcast.models.scoring import TREES_PER_FINDER, TreeScorer
from shelfcast.settings import FEATURES
from shelfcast.sources.sinks import create_report_df
from shelfcast.sources.tables import MODEL_NODES
from tests.builders import random_model, values

RNG = random.Random(11)
ROWS = [{name: float(RNG.randint(-2, 13)) for name in FEATURES} for _ in range(600)]
MANY_TREES_MODEL = random_model(4, trees=TREES_PER_FINDER + 5, depth=3)


def get_decision_path(tree, row):
    path = [tree[1]]
    while not (node := path[-1]).is_leaf:
        path.append(
            tree[
                2 * node.node_no
                + (0 if row[node.split_feature] <= node.split_threshold else 1)
            ]
        )
    return path


def leaf_values(model, row):
    return [
        get_decision_path(tree, row)[-1].node_value for tree in model.trees.values()
    ]


@pytest.fixture(scope="module")
def rows(spark):
    schema = ", ".join(
        [
            "store_id int",
            "product_id int",
            "label double",
            *(f"{name} double" for name in FEATURES),
        ]
    )
    return create_report_df(
        spark, [(n, 0, n % 5 / 2, *row.values()) for n, row in enumerate(ROWS)], schema
    ).coalesce(1)


@settings(max_examples=40, deadline=None, database=None)
@given(
    model=st.builds(
        random_model,
        st.integers(0, 999),
        st.integers(1, 4),
        st.integers(0, 8),
        st.floats(0.5, 1),
    ),
    table=st.lists(
        st.lists(
            st.integers(-2, 13).map(float) | st.floats(-1e300), min_size=13, max_size=13
        ),
        min_size=1,
    ),
)
def test_mask_based_scoring_matches_tree_traversal(model, table):
    scorer = TreeScorer(model)
    actual = leaf_sums(scorer.finders, list(np.array(table).T), scorer.leaf_values)
    assert list(actual) == [
        sum(leaf_values(model, dict(zip(FEATURES, row, strict=True)))) for row in table
    ]


@pytest.mark.parametrize(
    "model",
    [MANY_TREES_MODEL, random_model(6, trees=3, depth=8, split_chance=1)],
    ids=["long", "deep"],
)
def test_scores_and_leaves_match_tree_traversal(rows, model):
    scorer = TreeScorer(model)
    scored = values(
        scorer(rows).withColumn("leaves", scorer.leaves_reached()),
        "store_id",
        "log_score",
        "leaves",
    )
    assert [score for _, score, _ in scored] == [
        sum(leaf_values(model, row)) for row in ROWS
    ]
    assert [list(scorer.leaf_values[leaves]) for _, _, leaves in scored] == [
        leaf_values(model, row) for row in ROWS
    ]


def test_loss_curve_reports_mae_after_each_tree(rows):
    staged_scores = np.cumsum(
        [leaf_values(MANY_TREES_MODEL, row) for row in ROWS], axis=1
    )
    expected = [
        statistics.fmean(abs(n % 5 / 2 - score) for n, score in enumerate(scores))
        for scores in staged_scores.T
    ]
    assert dict(values(TreeScorer(MANY_TREES_MODEL).loss_curve(rows))) == pytest.approx(
        dict(enumerate(expected, start=1))
    )


def test_base_score_plus_contributions_equals_score(rows):
    contributions_df = (
        TreeScorer(MANY_TREES_MODEL)
        .explain(rows)
        .groupBy("store_id", "base_score", "log_score")
        .sum("contribution")
    )
    expected = [sum(leaf_values(MANY_TREES_MODEL, row)) for row in ROWS]
    assert [
        base_score + contribution
        for _, base_score, _, contribution in values(contributions_df)
    ] == expected


def test_node_without_feature_or_threshold_is_leaf_and_missing_values_go_right():
    nodes = [
        (1, "lag_1", 1.0, 0.0),
        (2, "lag_2", None, 2.0),
        (3, None, 5.0, 3.0),
        (4, None, None, 4.0),
    ]
    scorer = TreeScorer(
        TreeEnsemble(tuple(Node(1, *node) for node in nodes), features=("lag_1",))
    )
    assert list(
        leaf_sums(scorer.finders, [np.array([1.0, 1.5, math.nan])], scorer.leaf_values)
    ) == [2, 3, 3]


def test_pickled_scoring_code_runs_without_package_installed():
    scorer = TreeScorer(MANY_TREES_MODEL)
    payload = cloudpickle.dumps(
        (
            leaf_sums,
            scorer.finders,
            list(np.zeros((len(FEATURES), 1))),
            scorer.leaf_values,
        )
    )
    script = "import pickle, sys; sys.modules['shelfcast'] = None; f, *a = pickle.load(sys.stdin.buffer); print(*f(*a))"
    stdout = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    ).stdout
    assert float(stdout) == sum(
        leaf_values(MANY_TREES_MODEL, dict.fromkeys(FEATURES, 0))
    )


def test_rejects_missing_or_invalid_exported_models(spark, monkeypatch):
    nodes_df = create_report_df(
        spark, [("long", *node) for node in MANY_TREES_MODEL.nodes], MODEL_NODES.schema
    )
    with pytest.raises(ModelNotFoundError, match="'short'"):
        ensemble.load_exported_model(nodes_df, "short")
    with pytest.raises(InputError, match="weather"):
        TreeEnsemble((Node(1, 1, "weather", 0.0, 0.0),))
    monkeypatch.setattr(ensemble, "MAX_NODES", 100)
    with pytest.raises(InputError, match="more than 100 nodes"):
        ensemble.load_exported_model(nodes_df, "long")


def test_udf_receives_single_feature_array_with_null_positions_preserved(
    rows, monkeypatch
):
    arg_counts, arrow_udf = [], F.arrow_udf

    def arrow_udf_spy(return_type):
        return lambda func: lambda *columns: arg_counts.append(
            len(columns)
        ) or arrow_udf(return_type)(func)(*columns)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    scored = TreeScorer(MANY_TREES_MODEL)(
        rows.withColumn("lag_2", F.expr("nullif(lag_2, 3)"))
    ).collect()
    rows_with_nan = [
        row | {"lag_2": math.nan} if row["lag_2"] == 3 else row for row in ROWS
    ]
    assert [row.log_score for row in scored] == pytest.approx(
        [sum(leaf_values(MANY_TREES_MODEL, row)) for row in rows_with_nan]
    )
    assert arg_counts == [1]
