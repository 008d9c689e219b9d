"""Weekly sale probability per series. The quantity model cannot estimate it, as it only sees weeks with transactions.

A logistic regression is fitted on each series' sales frequency and recency. The features have low cardinality, so
examples with identical values are first aggregated into weighted rows. The fit then costs the same at any scale.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.features import fill_missing_weeks, series_window
from shelfcast.settings import HORIZON_WEEKS, PANEL_KEYS, SERIES_KEYS, require_monday
from shelfcast.sources.scratch import materialize

LOOKBACK_WEEKS = (4, 13)
SIGNALS = (
    *(f"odds_{lookback}" for lookback in LOOKBACK_WEEKS),
    "odds_ever",
    "idle",
    "age",
)
# Interaction terms: inactivity matters more for a series that used to sell often, and a longer history is more reliable.
REGRESSION_TERMS = (*SIGNALS, "step", "idle * odds_ever", "age * odds_ever")
STEPS_PER_LOG_UNIT = 4
RIDGE_PENALTY = 1e-4


def predict_sale_probabilities(
    materialized_panel: DataFrame, origin: date, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Predict the weekly sale ``probability`` from ``origin`` onward for each series seen before it.

    ``sold`` is the actual outcome: 1 if the week's quantity is positive. ``history_weeks`` counts the calendar weeks
    from the series' first row to the origin, and ``selling_weeks`` those with a sale. Data on or after the origin
    never leaks into the probabilities.
    """
    require_monday(origin, "origin")
    cutoff_week = origin - timedelta(weeks=1)
    features_df = _with_signals(
        fill_missing_weeks(
            materialized_panel.filter(F.col("week") < origin), through=cutoff_week
        )
    )
    horizon_df = features_df.filter(F.col("week") == cutoff_week).selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS step"
    )
    scored_df = horizon_df.withColumns(
        {
            "week": F.expr("date_add(week, 7 * step)"),
            "probability": _fit_probability_model(features_df, horizon),
        }
    )
    actuals_df = materialized_panel.filter(F.col("week") >= origin).selectExpr(
        *PANEL_KEYS, "qty AS actual_qty"
    )
    return scored_df.join(actuals_df, list(PANEL_KEYS), "left").selectExpr(
        *PANEL_KEYS,
        "step",
        "history_weeks",
        "selling_weeks",
        "probability",
        "if(actual_qty > 0, 1, 0) AS sold",
    )


def _with_signals(dense_panel: DataFrame) -> DataFrame:
    """Compute each series' frequency, recency and age features as of the end of each week, binned on a log scale."""
    sold = F.expr("if(qty > 0, 1, 0)")
    expanding_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    windows = {"ever": expanding_window} | {
        lookback: series_window().rowsBetween(1 - lookback, 0)
        for lookback in LOOKBACK_WEEKS
    }

    def quantize_log(value: Column) -> Column:
        return F.rint(F.log(value) * STEPS_PER_LOG_UNIT) / STEPS_PER_LOG_UNIT

    odds = {
        name: (F.sum(sold).over(w) + 0.5) / (F.sum(1 - sold).over(w) + 0.5)
        for name, w in windows.items()
    }
    history_weeks = F.count("*").over(expanding_window)
    last_sale_week = F.max(F.expr("if(qty > 0, week, NULL)")).over(expanding_window)
    return dense_panel.select(
        "week",
        *SERIES_KEYS,
        sold.alias("sells"),
        history_weeks.cast("int").alias("history_weeks"),
        F.sum(sold).over(expanding_window).cast("int").alias("selling_weeks"),
        *(quantize_log(value).alias(f"odds_{name}") for name, value in odds.items()),
        quantize_log(
            1 + F.coalesce(F.datediff("week", last_sale_week) / 7, history_weeks)
        ).alias("idle"),
        quantize_log(history_weeks).alias("age"),
    )


def _fit_probability_model(features_df: DataFrame, horizon: int) -> Column:
    """Fit on the outcomes up to ``horizon`` weeks after each row and return the sale probability as an expression."""
    future_labels = F.array(
        *(F.lead("sells", step).over(series_window()) for step in range(1, horizon + 1))
    )
    examples_df = features_df.withColumn("later", future_labels).selectExpr(
        *SIGNALS, "posexplode(later) AS (position, label)"
    )
    labelled_df = examples_df.filter("label IS NOT NULL").withColumn(
        "step", F.col("position") + 1
    )
    counts_df = materialize(labelled_df.groupBy(*SIGNALS, "step", "label").count())
    positive_count, total_count = counts_df.selectExpr(
        "zeroifnull(sum(label * count))", "zeroifnull(sum(count))"
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    train_df = counts_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(REGRESSION_TERMS)})"))
    )
    model = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY).fit(train_df)
    log_odds = " + ".join(
        f"{weight}D * {term}"
        for weight, term in zip(model.coefficients, REGRESSION_TERMS, strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {log_odds})))")
