"""Time-based train/validation split of the modelling table, holding out the last five weeks."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.units import log_units
from shelfcast.operators.panel import latest_week
from shelfcast.settings import FEATURES, HOLDOUT_DAYS, PANEL_KEYS, SERIES_KEYS
from shelfcast.sources.scratch import materialize

EPOCH = date(1970, 1, 1)


def with_label(table: DataFrame) -> DataFrame:
    """Add ``label``, the log-scale target."""
    return table.withColumn("label", log_units("qty"))


def with_validation_flag(table: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``is_valid`` without materializing the table, for jobs that read it only once."""
    # Every modelling row has a price, so this filter drops nothing. It makes the subquery require the same columns as
    # the main query, so Spark reuses the shuffle instead of rescanning the raw lines.
    max_week = latest_week(table.filter("price_lag_1 IS NOT NULL")).scalar()
    return table.withColumn("is_valid", F.col("week") >= F.date_sub(max_week, days))


@dataclass(frozen=True)
class Holdout:
    """Materialized modelling rows with ``label`` and ``is_valid``, the first validation week and the split sizes."""

    rows: DataFrame
    cutoff: date | None
    train_rows: int
    valid_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set: rows before the cutoff."""
        return self.rows.filter("NOT is_valid")

    @property
    def valid(self) -> DataFrame:
        """The validation set: rows on or after the cutoff."""
        return self.rows.filter("is_valid")


def split_holdout(
    table: DataFrame, days: int = HOLDOUT_DAYS, is_stored: bool = False
) -> Holdout:
    """Materialize the table unless ``is_stored``, and split it ``days`` before its latest week if it is not empty."""
    materialized = table if is_stored else materialize(table)
    week_counts = dict(
        materialized.filter("week IS NOT NULL")
        .groupBy(F.unix_date("week"))
        .count()
        .collect()
    )
    cutoff_epoch_day = max(week_counts, default=0) - days
    cutoff = EPOCH + timedelta(days=cutoff_epoch_day) if week_counts else None
    valid_count = sum(
        count for week, count in week_counts.items() if week >= cutoff_epoch_day
    )
    labelled = with_label(materialized).withColumn(
        "is_valid", F.col("week") >= F.lit(cutoff).cast("date")
    )
    return Holdout(
        labelled, cutoff, sum(week_counts.values()) - valid_count, valid_count
    )


def get_validation_rows(table: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return only the validation set of ``split_holdout``, with a ``cutoff_week`` column.

    Rows more than ``days`` before the end of their series cannot be in it, so they are dropped before materializing.
    """
    series_end = F.max("week").over(Window.partitionBy(*SERIES_KEYS))
    recent = (
        table.withColumn("_age", F.datediff(series_end, "week"))
        .filter(f"_age <= {days}")
        .drop("_age")
    )
    holdout = split_holdout(recent, days)
    return holdout.valid.withColumn("cutoff_week", F.lit(holdout.cutoff).cast("date"))


def build_feature_matrix(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the keys, ``extra_cols``, and the features in model order as doubles named ``f01`` to ``f13``."""
    features = (
        f"double({name}) AS f{position:02d}"
        for position, name in enumerate(FEATURES, start=1)
    )
    return df.selectExpr(*PANEL_KEYS, *extra_cols, *features)
