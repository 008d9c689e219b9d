"""Streaming jobs that monitor sales spikes and forecast accuracy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.functions.metrics import wmape
from shelfcast.functions.units import forecast_units
from shelfcast.operators.lines import merge_totals, get_complete_lines
from shelfcast.operators.runs import TARGET_KEYS, get_valid_scores
from shelfcast.settings import FIRST_FORECAST_WEEK, SERIES_KEYS
from shelfcast.sources.versioned import Delivery
from shelfcast.streaming.base import TableStream

SERIES_WEEK_KEYS = (*SERIES_KEYS, "target_week")
STORE_DAY_KEYS = ("store_id", "sale_day")
BASELINE_WEEKS = 4
MIN_BASELINE_DAYS = 4
SPIKE_FACTOR = 10


def find_spikes(daily_df: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return days when a store sold over ``factor`` times its mean per selling day in the preceding four weeks."""
    window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("sale_day"))
        .rangeBetween(-7 * BASELINE_WEEKS, -1)
    )
    baseline_df = daily_df.withColumns(
        {
            "base_days": F.count("*").over(window).cast("int"),
            "base_qty": F.sum("qty").over(window),
        }
    )
    return baseline_df.filter(
        f"base_days >= {MIN_BASELINE_DAYS} AND base_qty > 0 AND qty * base_days > {factor} * base_qty"
    )


class SpikeAlertStream(TableStream):
    """Maintains a table of active spike alerts. Late-arriving data may insert, update or delete an alert."""

    def __init__(
        self, spark: SparkSession, folder: str, factor: float = SPIKE_FACTOR
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = self._table("alerts", partition_by="trunc(sale_day, 'week')")
        self._daily = self._table("daily_units", partition_by="trunc(sale_day, 'week')")
        self._factor = factor

    def absorb(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Merge the batch into the daily totals and recompute alerts for weeks whose sales or baseline it affects."""
        grouped = get_complete_lines(batch_df).groupBy(
            "store_id", F.expr("to_date(sold_at) AS sale_day")
        )
        updates_df = grouped.agg(F.expr("sum(quantity) AS qty"))
        self._daily.merge(
            updates_df,
            lambda target, source: merge_totals(target, source, STORE_DAY_KEYS),
            delivery,
        )
        offsets = [timedelta(weeks=weeks) for weeks in range(BASELINE_WEEKS + 1)]
        affected_weeks = {
            date.fromisoformat(week) + lead
            for week in self._daily.version().changed
            for lead in offsets
        }
        spikes_df = find_spikes(
            self._daily.read(
                {week - lag for week in affected_weeks for lag in offsets}
            ),
            self._factor,
        )
        self.alerts.replace(
            spikes_df.filter(week_start("sale_day").isin(sorted(affected_weeks))),
            affected_weeks,
        )

    def result(self) -> DataFrame:
        """Return the active alerts with their baselines."""
        return self.alerts.read()


def union_scores_and_sales(
    score_log_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Union both streams. Each row has either a ``score`` struct that sorts by precedence or an ``actual`` quantity."""
    scores_df = get_valid_scores(score_log_df).selectExpr(
        *TARGET_KEYS, "struct(run_week, scored_at, log_score) AS score"
    )
    lines_df = get_complete_lines(transactions_df).withColumn(
        "target_week", week_start("sold_at")
    )
    return scores_df.unionByName(
        lines_df.selectExpr(*TARGET_KEYS, "quantity AS actual"),
        allowMissingColumns=True,
    )


class AccuracyStream(TableStream):
    """Maintains forecast error per week and store from ``union_scores_and_sales``; either input may arrive first."""

    def __init__(
        self, spark: SparkSession, folder: str, before: date = FIRST_FORECAST_WEEK
    ) -> None:
        super().__init__(spark, folder)
        self.accuracy = self._table("accuracy", partition_by="target_week")
        self._series = self._table("scores_and_actuals", partition_by="target_week")
        self._before = before

    def absorb(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Upsert the latest score and total sales per series and week, then recompute metrics for changed weeks."""
        grouped = batch_df.filter(f"target_week < DATE '{self._before}'").groupBy(
            *SERIES_WEEK_KEYS
        )
        updates_df = grouped.agg(
            F.expr("max(score) AS score"), F.expr("sum(actual) AS actual")
        )
        self._series.merge(
            updates_df,
            lambda target, source: merge_totals(
                target, source, SERIES_WEEK_KEYS, score="max"
            ),
            delivery,
        )
        changed_weeks = self._series.version().changed
        forecasts_df = self._series.read(changed_weeks).filter("score IS NOT NULL")
        comparison_df = forecasts_df.withColumns(
            {
                "quantity": forecast_units("score.log_score"),
                "actual": F.zeroifnull("actual"),
            }
        )
        metrics_df = comparison_df.groupBy("target_week", "store_id").agg(
            F.expr("count(*) AS series_count"),
            F.expr("sum(quantity) AS forecast_qty"),
            F.expr("sum(actual) AS actual_qty"),
            wmape("actual", "quantity").alias("wmape"),
        )
        self.accuracy.replace(metrics_df, changed_weeks)

    def result(self) -> DataFrame:
        """Return totals and WMAPE per week and store, over the series that have a forecast."""
        return self.accuracy.read()
