"""Convert the logged scores of past forecast runs to quantities, and compare and merge runs."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import weeks_between
from shelfcast.functions.units import forecast_units
from shelfcast.settings import HORIZON_WEEKS, SERIES_KEYS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import create_report_df

TARGET_KEYS = ("target_week", *SERIES_KEYS)


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the successfully scored rows, with standard id column names."""
    return score_log.filter("log_score IS NOT NULL").withColumnsRenamed(
        {"pdv": "store_id", "produto": "product_id"}
    )


def get_run_forecasts(score_log: DataFrame) -> DataFrame:
    """Return one integer forecast per run, target week and series.

    Deduplicate by keeping the latest score, breaking ties by the highest score.
    """
    # max over structs uses a sort-based aggregate, which is fastest with the highest-cardinality keys first.
    latest_scores = (
        get_valid_scores(score_log)
        .groupBy(*SERIES_KEYS, "target_week", "run_week")
        .agg(F.expr("max(struct(scored_at, log_score)).log_score AS log_score"))
    )
    return latest_scores.select(
        "run_week",
        *TARGET_KEYS,
        F.expr("weekofyear(target_week) AS week_number"),
        (weeks_between("run_week", "target_week") + 1).alias("step"),
        forecast_units().alias("quantity"),
    )


def list_run_weeks(forecasts: DataFrame) -> list[date]:
    """Collect the distinct run weeks, oldest first. There is at most one run per calendar week."""
    return sorted(
        run_week for (run_week,) in forecasts.select("run_week").distinct().collect()
    )


def compute_run_counts(score_log: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Count each run's logged rows, failed rows and series with all ``horizon`` weeks scored.

    Each series' scored weeks are aggregated into a bitmask, so exact distinct counts need one shuffle by series.
    """
    with_offset = score_log.withColumn(
        "weeks_ahead", weeks_between("run_week", "target_week")
    )
    per_series = with_offset.groupBy("run_week", "pdv", "produto").agg(
        F.expr("count(*) AS logged"),
        F.expr("count_if(log_score IS NULL) AS failed"),
        F.expr(
            "bit_count(bit_or(if(log_score IS NULL, 0L, shiftleft(1L, weeks_ahead)))) AS weeks"
        ),
    )
    return per_series.groupBy("run_week").agg(
        F.expr("sum(logged) AS logged_rows"),
        F.expr("sum(failed) AS failed_rows"),
        F.expr("count(*) AS series_count"),
        F.expr("sum(weeks) AS forecast_rows"),
        F.expr(f"count_if(weeks = {horizon}) AS full_series"),
        F.expr(f"{horizon} * count(*) - sum(weeks) AS missing_rows"),
    )


def compute_run_revisions(forecasts: DataFrame) -> DataFrame:
    """Count the series kept, added, dropped and changed between consecutive runs, per shared target week.

    A single window over the few runs of each target week and series finds the previous forecast. The remaining
    steps operate on a small summary with only a few rows per run.
    """
    run_window = f"OVER (PARTITION BY {', '.join(TARGET_KEYS)} ORDER BY run_week)"
    lagged = forecasts.selectExpr(
        "*",
        f"lag(run_week) {run_window} AS last_run",
        f"lag(quantity) {run_window} AS older",
    )
    summary = materialize(
        lagged.groupBy("run_week", "target_week", "last_run").agg(
            F.expr("count(*) AS series"),
            F.expr("count_if(quantity != older) AS changed"),
            F.expr("sum(abs(quantity - older)) AS moved"),
            F.expr("sum(older) AS older_qty"),
        )
    )
    run_pairs = create_report_df(
        forecasts.sparkSession,
        pairwise(list_run_weeks(summary)),
        "previous_run date, run_week date",
    )
    previous_counts = summary.groupBy(
        F.expr("run_week AS previous_run"), "target_week"
    ).agg(F.expr("sum(series) AS before"))

    def sum_retained(measure: str) -> str:
        return f"sum(if(last_run = previous_run, {measure}, 0))"

    return (
        summary.join(run_pairs, "run_week")
        .join(previous_counts, ["previous_run", "target_week"])
        .groupBy("run_week", "target_week", "previous_run")
        .agg(
            F.expr(f"{sum_retained('series')} AS kept_series"),
            F.expr(f"sum(series) - {sum_retained('series')} AS added_series"),
            F.expr(f"max(before) - {sum_retained('series')} AS dropped_series"),
            F.expr(f"{sum_retained('changed')} AS changed_series"),
            F.expr(f"{sum_retained('moved')} AS abs_change"),
            F.expr(
                f"try_divide({sum_retained('moved')}, {sum_retained('older_qty')}) AS change_share"
            ),
        )
    )


def to_current_forecast_schema(run: DataFrame) -> DataFrame:
    """Convert one run's forecasts to the current-forecast table schema, with null previous-run columns."""
    return run.selectExpr(
        *TARGET_KEYS,
        "run_week",
        "quantity",
        "date(NULL) AS previous_run",
        "bigint(NULL) AS previous_quantity",
    )


def keep_newest_runs(stored: DataFrame, run: DataFrame) -> DataFrame:
    """Upsert one run into the stored forecasts, keeping the two latest forecasts for each key.

    The merge is idempotent and does not depend on the order in which runs arrive.
    """
    updates = run.selectExpr(
        *TARGET_KEYS, "run_week AS new_run", "quantity AS new_quantity"
    )
    joined = stored.join(updates, list(TARGET_KEYS), "full").selectExpr(
        "*",
        "run_week IS NULL OR new_run > run_week AS is_newest",
        "new_run < run_week AND (previous_run IS NULL OR new_run > previous_run) AS is_second",
    )
    return joined.selectExpr(
        *TARGET_KEYS,
        "if(is_newest, new_run, run_week) AS run_week",
        "if(is_newest, new_quantity, quantity) AS quantity",
        "CASE WHEN is_newest THEN run_week WHEN is_second THEN new_run ELSE previous_run END AS previous_run",
        "CASE WHEN is_newest THEN quantity WHEN is_second THEN new_quantity ELSE previous_quantity END"
        " AS previous_quantity",
    )
