"""Score rows with tree models, partition by partition and without a shuffle.

Trees are evaluated on Arrow batches. Written as SQL, even sixty trees exceed the JVM method size limit, and
compiling them takes longer than scoring millions of rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.leaf_finder import (
    LeafFinder,
    numpy_to_arrow,
    list_array_to_matrix,
    arrow_to_numpy,
    leaf_sums,
)
from shelfcast.operators.recursion import (
    Forecaster,
    Scorer,
    build_future_calendar_features,
    get_lag_columns,
)
from shelfcast.settings import HOLIDAYS, SERIES_KEYS, FeatureList

# A finder's bitmasks grow with trees times thresholds, so large ensembles are split across several finders.
TREES_PER_FINDER = 100
# Approximate limit on Arrow batches times trees per chunk when counting labels, to bound memory usage.
COUNTED_BATCH_TREES = 400
# Lag and rolling feature functions. Each takes a matrix with one row per preceding week, newest first.
HISTORY_STATISTICS = {
    "lag": lambda history: history[-1],
    "roll_mean": lambda history: history.mean(axis=0),
    "roll_std": lambda history: (history - history[0]).std(axis=0, ddof=1),
    "roll_min": lambda history: history.min(axis=0),
    "roll_max": lambda history: history.max(axis=0),
}


class TreeScorer:
    """Evaluates a tree ensemble in Spark. Calling it on a DataFrame with the feature columns adds ``log_score``.

    Leaves are indexed from 0 across the whole ensemble, in tree order.
    """

    def __init__(self, model: TreeEnsemble) -> None:
        self.model = model
        self._leaves = [leaf for tree in model.leaves for leaf in tree]
        self.leaf_values = np.array([leaf.value for leaf in self._leaves])
        lower = self._by_feature([leaf.lower for leaf in self._leaves], -np.inf)
        upper = self._by_feature([leaf.upper for leaf in self._leaves], np.inf)
        leaf_ranges = [
            range(*bounds)
            for bounds in pairwise(accumulate(map(len, model.leaves), initial=0))
        ]
        self.finders = [
            LeafFinder(lower, upper, leaf_ranges[start : start + TREES_PER_FINDER])
            for start in range(0, len(leaf_ranges), TREES_PER_FINDER)
        ]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("log_score", self.log_score())

    def log_score(self) -> Column:
        """Return the model's prediction of ln(1 + units)."""
        return self.sum_over_trees(self.leaf_values)

    def sum_over_trees(self, leaf_values: np.ndarray) -> Column:
        """Sum ``leaf_values`` over each row's leaves, returning a double for 1-D input or an array for 2-D input."""
        finders = self.finders
        width = len(self.model.features)

        @F.arrow_udf("double" if leaf_values.ndim == 1 else "array<double>")
        def tree_sum(features: pa.Array) -> pa.Array:
            return numpy_to_arrow(
                leaf_sums(finders, list_array_to_matrix(features, width), leaf_values)
            )

        return tree_sum(self._inputs())

    def leaves_reached(self) -> Column:
        """Return an array column with the row's leaf index in each tree."""
        finders = self.finders
        width = len(self.model.features)

        @F.arrow_udf("array<bigint>")
        def tree_leaves(features: pa.Array) -> pa.Array:
            leaves_by_finder = [
                [
                    leaves
                    for _, leaves in finder.locate(
                        list_array_to_matrix(features, width)
                    )
                ]
                for finder in finders
            ]
            return numpy_to_arrow(
                np.hstack([np.vstack(slices) for slices in leaves_by_finder])
            )

        return tree_leaves(self._inputs())

    def loss_curve(self, labelled_df: DataFrame) -> DataFrame:
        """Compute ``log_mae`` against ``label`` for each ``tree_no``, using the trees up to and including it.

        The whole curve takes a single pass, and each task emits only one partial sum per tree.
        """
        finders = self.finders
        leaf_values = self.leaf_values
        tree_numbers = list(self.model.trees)
        width = 1 + len(self.model.features)

        def sum_partition_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            errors, row_count = np.zeros(len(tree_numbers)), 0
            for batch in batches:
                labels, *features = list_array_to_matrix(batch[0], width)
                residuals = labels.copy()
                row_count += len(labels)
                for start, finder in zip(
                    range(0, len(errors), TREES_PER_FINDER), finders, strict=True
                ):
                    for row_slice, leaves in finder.locate(features):
                        staged_residuals = residuals[
                            row_slice, None
                        ] - leaf_values.take(leaves).cumsum(axis=1)
                        errors[start : start + TREES_PER_FINDER] += np.abs(
                            staged_residuals
                        ).sum(axis=0)
                        residuals[row_slice] = staged_residuals[:, -1]
            if row_count:
                tree_no_array = pa.array(tree_numbers, pa.int32())
                yield pa.record_batch(
                    {
                        "tree_no": tree_no_array,
                        "error": errors,
                        "n": np.full(len(errors), row_count),
                    }
                )

        input_df = labelled_df.select(self._inputs("label"))
        partial_sums_df = input_df.mapInArrow(
            sum_partition_errors, "tree_no int, error double, n bigint"
        )
        return partial_sums_df.groupBy("tree_no").agg(
            F.expr("sum(error) / sum(n) AS log_mae")
        )

    def rows_per_leaf(self, rows: DataFrame) -> list[int]:
        """Count the rows that reach each leaf. Each task emits only one partial count per leaf."""
        finders = self.finders
        num_leaves = len(self._leaves)
        width = len(self.model.features)

        def count_leaf_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_leaves, np.int64)
            for batch in batches:
                for _, leaves in (
                    result
                    for finder in finders
                    for result in finder.locate(list_array_to_matrix(batch[0], width))
                ):
                    np.add.at(counts, leaves.ravel(), 1)
            yield pa.record_batch({"leaf": np.arange(num_leaves), "n": counts})

        partial_counts_df = rows.select(self._inputs()).mapInArrow(
            count_leaf_rows, "leaf bigint, n bigint"
        )
        totals = dict(partial_counts_df.groupBy("leaf").sum("n").collect())
        return [totals.get(leaf, 0) for leaf in range(num_leaves)]

    def labels_per_leaf(self, labelled_df: DataFrame) -> DataFrame:
        """Return partial row counts ``n`` per ``leaf`` and ``label``. The caller must sum them to get totals."""
        finders = self.finders
        batches_per_chunk = max(1, COUNTED_BATCH_TREES // len(self.model.trees))
        width = 1 + len(self.model.features)

        def count_leaf_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, batches_per_chunk)):
                labels, *features = np.hstack(
                    [list_array_to_matrix(batch[0], width) for batch in chunk]
                )
                unique_labels, label_indices = np.unique(labels, return_inverse=True)
                leaf_assignments = (
                    result for finder in finders for result in finder.locate(features)
                )
                leaf_label_keys = np.hstack(
                    [
                        (
                            leaves * len(unique_labels) + label_indices[row_slice, None]
                        ).ravel()
                        for row_slice, leaves in leaf_assignments
                    ]
                )
                unique_keys, counts = np.unique(leaf_label_keys, return_counts=True)
                yield pa.record_batch(
                    {
                        "leaf": unique_keys // len(unique_labels),
                        "label": unique_labels[unique_keys % len(unique_labels)],
                        "n": counts,
                    }
                )

        return labelled_df.select(self._inputs("label")).mapInArrow(
            count_leaf_labels, "leaf bigint, label double, n bigint"
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Return one contribution per series and ``feature``. Together with ``base_score`` they sum to ``log_score``.

        Each split on the decision path attributes the change in expected output to its split feature.
        """
        contributions = self._by_feature([leaf.credits for leaf in self._leaves], 0.0)
        score_and_contributions = self.sum_over_trees(
            np.column_stack([self.leaf_values, contributions])
        )
        features = self.model.features
        stack_args = ", ".join(
            f"'{name}', parts[{i}]" for i, name in enumerate(features, start=1)
        )
        return rows.withColumn("parts", score_and_contributions).selectExpr(
            *SERIES_KEYS,
            f"stack({len(features)}, {stack_args}) AS (feature, contribution)",
            f"{self.model.base_score}D AS base_score",
            "parts[0] AS log_score",
        )

    def _inputs(self, *leading_cols: str) -> Column:
        """Combine ``leading_cols`` and the features into one array, which transfers to Python faster than many columns."""
        return F.array(
            *(
                F.expr(f"double({name})")
                for name in (*leading_cols, *self.model.features)
            )
        )

    def _by_feature(
        self, leaf_mappings: list[dict[str, float]], default: float
    ) -> np.ndarray:
        return np.array(
            [
                [mapping.get(name, default) for name in self.model.features]
                for mapping in leaf_mappings
            ]
        )


@dataclass(frozen=True)
class TreeForecaster(Forecaster):
    """Produces the same forecast as ``Forecaster``, but scores all weeks in one UDF call per Arrow batch.

    Scoring week by week would keep one Python worker per week alive in every task.
    """

    scorer: TreeScorer

    def advance(self, state: DataFrame, weeks: int) -> DataFrame:
        """Advance the state by ``weeks`` weeks, storing each week's forecast in the ``forecasts`` array."""
        quantity_exprs = [f"_path[{weeks + offset}]" for offset in range(weeks)]
        lag_exprs = ["coalesce(recent_1, 0)", *quantity_exprs]
        forecast_structs = ", ".join(
            f"struct(date_add(week, {7 * offset}) AS week, step + {offset} AS step, bigint({quantity}) AS quantity,"
            f" _path[{offset}] AS log_score, {lag_exprs[offset]} AS lag_1)"
            for offset, quantity in enumerate(quantity_exprs)
        )
        lag_cols = get_lag_columns(self.features.depth)
        updates = {
            "week": f"date_add(week, {7 * weeks})",
            "step": f"step + {weeks}",
            **dict(zip(lag_cols, [*reversed(quantity_exprs), *lag_cols], strict=False)),
            "forecasts": f"array({forecast_structs})",
        }
        scored_df = state.withColumn("_path", self._scores_then_quantities(weeks))
        return scored_df.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("_path")

    def _scores_then_quantities(self, weeks: int) -> Column:
        finders = self.scorer.finders
        leaf_values = self.scorer.leaf_values
        feature_names = self.scorer.model.features
        calendars = [
            build_future_calendar_features(
                f"date_add(week, {7 * n})", self.holidays, self.legacy
            )
            for n in range(weeks)
        ]
        calendar_names = list(calendars[0])
        num_lags = self.features.depth
        history_specs = self.features.history

        @F.arrow_udf("array<double>")
        def tree_forecast(*columns: pa.Array) -> pa.Array:
            price, *lags_and_calendar = arrow_to_numpy(columns)
            lags = np.array(lags_and_calendar[:num_lags])
            scores, quantities = [], []
            for calendar in np.array(lags_and_calendar[num_lags:], dtype=float).reshape(
                weeks, len(calendar_names), -1
            ):
                features = {
                    name: np.nan_to_num(
                        HISTORY_STATISTICS[statistic](lags[:window_size])
                    )
                    for name, (statistic, window_size) in history_specs.items()
                }
                features |= {
                    "price_lag_1": price,
                    **dict(zip(calendar_names, calendar, strict=True)),
                }
                scores.append(
                    leaf_sums(
                        finders, [features[name] for name in feature_names], leaf_values
                    )
                )
                quantities.append(np.rint(np.exp(np.maximum(scores[-1], 0)) - 1))
                lags = np.vstack([quantities[-1], lags[:-1]])
            return numpy_to_arrow(np.column_stack(scores + quantities))

        calendar_cols = (
            column for calendar in calendars for column in calendar.values()
        )
        return tree_forecast("price_lag_1", *get_lag_columns(num_lags), *calendar_cols)


def create_forecaster(
    model: TreeEnsemble | Scorer,
    holidays: tuple[date, ...] = HOLIDAYS,
    legacy: bool = False,
) -> Forecaster:
    """Create an optimized ``TreeForecaster`` for a tree ensemble, or a generic ``Forecaster`` for any other scorer."""
    if isinstance(model, TreeEnsemble):
        return TreeForecaster(
            TreeScorer(model), holidays, legacy, FeatureList(model.features)
        )
    return Forecaster(model, holidays, legacy)
