"""Compare distributed ranks, running totals and quantiles with a local sort. A third of the rows have the same score."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import ordering
from shelfcast.sources.sinks import create_report_df
from tests.builders import values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

RNG = random.Random(3)
ROWS = [
    (key, RNG.choice("aaab"), 90.0 if key % 3 == 0 else RNG.randint(-400, 400) / 4)
    for key in RNG.sample(range(3000), 3000)
] + [(3000, "alone", 1.5)]
ROWS_SORTED_DESC = sorted(ROWS, key=lambda row: (-row[2], row[0]))


@pytest.fixture
def rows(spark):
    return create_report_df(spark, ROWS, "key int, team string, score double")


def test_row_numbers_are_consecutive_across_range_partitions(rows):
    numbered_df = ordering.with_row_number(rows, [F.desc("score"), "key"], "number")
    assert values(numbered_df, "number", "key") == [
        (number, row[0]) for number, row in enumerate(ROWS_SORTED_DESC, 1)
    ]


@pytest.mark.parametrize("limit", [1, 50, 600, 3000, 3001, 9999])
def test_top_n_is_exact_for_any_limit(rows, limit):
    expected = [(rank, row[0]) for rank, row in enumerate(ROWS_SORTED_DESC[:limit], 1)]
    assert (
        values(
            ordering.rank_top_n(rows, "score", ["key"], limit, "rank"), "rank", "key"
        )
        == expected
    )
    assert values(ordering.filter_top_n(rows, "score", ["key"], limit)) == sorted(
        ROWS_SORTED_DESC[:limit]
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_includes_full_group_total(rows, limit):
    expected = []
    for team in ("a", "alone", "b"):
        group_rows = [row for row in ROWS_SORTED_DESC if row[1] == team]
        total = sum(score for _, _, score in group_rows)
        expected += [
            (team, rank, key, total)
            for rank, (key, _, _) in enumerate(group_rows[:limit], 1)
        ]
    ranked_df = ordering.rank_top_n_per_group(
        rows, "team", "score", ["key"], limit, "rank"
    )
    assert values(ranked_df, "team", "rank", "key", "group_total") == expected


def test_percentiles_use_nearest_rank_per_group(rows):
    percentiles = {"low": 1, "middle": 50, "high": 95, "top": 100}
    expected = []
    for team in ("a", "alone", "b"):
        scores = sorted(score for _, name, score in ROWS if name == team)
        expected.append(
            (
                team,
                *(
                    scores[math.ceil(len(scores) * p / 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    assert (
        values(ordering.exact_percentiles(rows, "team", "score", percentiles))
        == expected
    )


@pytest.mark.parametrize(
    "scores", [[1.0, 2.0, 4.0, 8.0], [1.0, 2.0, 2.0, 8.0], [8.0, None, 1.0, 2.0], [5.0]]
)
def test_median_averages_two_middle_values(spark, scores):
    expected = statistics.median(score for score in scores if score is not None)
    assert (
        ordering.exact_median(
            create_report_df(spark, zip(scores), "score double"), "score"
        )
        == expected
    )


def test_empty_input_returns_no_ranks_or_median(rows):
    assert ordering.rank_top_n(rows.limit(0), "score", ["key"], 5, "rank").isEmpty()
    assert ordering.exact_median(rows.limit(0), "score") is None
