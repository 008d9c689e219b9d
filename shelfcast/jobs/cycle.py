"""Weekly production job: ingest newly loaded sales, reselect the series, forecast and publish."""

import logging
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ShelfcastError
from shelfcast.jobs.sales import REQUIRED_COLUMNS, Sales, SalesPaths
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.scoring import create_forecaster
from shelfcast.operators.features import modelling_table
from shelfcast.operators.lines import (
    filter_by_load_date,
    aggregate_weekly_sales,
    cast_net_value_to_double,
)
from shelfcast.operators.panel import build_panel_from_totals
from shelfcast.operators.recursion import to_delivery_format, build_priority_state
from shelfcast.settings import PANEL_KEYS, SERIES_KEYS, Calendar, ForecastOptions
from shelfcast.sources.files import Journal
from shelfcast.sources.sinks import overwrite_partitions
from shelfcast.sources.tables import TRANSACTIONS
from shelfcast.sources.versioned import Delivery, VersionedTable

log = logging.getLogger(__name__)

RANKING_WEEKS = 13


class CycleReport(NamedTuple):
    """All ``published`` runs, read back from storage, and the series and row counts for the current run."""

    published: DataFrame
    series_count: int
    row_count: int


@dataclass(frozen=True)
class WeeklyCycle:
    """Incremental job that forecasts each Monday from the sales lines both sold and loaded before that date.

    ``state_folder`` stores weekly totals, partitioned by the run that first ingested their lines. Each run aggregates
    only the lines loaded since the previous run, and reads only its own and earlier partitions. Late-arriving lines
    are therefore included in later runs, and any run can be repeated, even after a failure, without affecting or
    being affected by other runs.
    """

    spark: SparkSession
    paths: SalesPaths
    state_folder: str
    output_path: str
    options: ForecastOptions = ForecastOptions(ranking_weeks=RANKING_WEEKS)
    calendar: Calendar = Calendar()

    def run(self, model: TreeEnsemble, run_week: date) -> CycleReport:
        """Forecast from ``run_week`` and publish once complete, overwriting any earlier attempt for that week."""
        options = replace(self.options, first_week=run_week)
        sales = Sales.read(
            self.spark, self.paths, self.calendar, (TRANSACTIONS, *REQUIRED_COLUMNS[1:])
        )
        sales.protect_from(self.output_path, self.state_folder)
        panel_df = build_panel_from_totals(
            self._known_sales(sales, run_week),
            sales.masters,
            self.calendar.outlier_week,
        )

        forecaster = create_forecaster(model, self.calendar.holidays, options.legacy)
        modelling_df = modelling_table(
            cast_net_value_to_double(panel_df),
            self.calendar.holidays,
            forecaster.features,
        )
        state_df = build_priority_state(
            modelling_df, options, forecaster.features.depth
        )
        forecast_df = to_delivery_format(
            forecaster.forecast(state_df, options.horizon), "week", "step"
        ).selectExpr(
            f"DATE '{run_week}' AS run_week",
            "week AS target_week",
            *SERIES_KEYS,
            "week_number",
            "step",
            "quantity",
        )
        published_df = overwrite_partitions(forecast_df, self.output_path, "run_week")
        report = CycleReport(
            published_df,
            state_df.count(),
            published_df.filter(F.col("run_week") == run_week).count(),
        )
        log.info(
            "published the run of %s: %d series, %d rows",
            run_week,
            report.series_count,
            report.row_count,
        )
        return report

    def _known_sales(self, sales: Sales, run_week: date) -> DataFrame:
        """Ingest the sales loaded since the last run and return the weekly totals as of the start of ``run_week``."""
        self._require_same_inputs()
        history = VersionedTable(
            self.spark, f"{self.state_folder}/history", partition_by="first_run"
        )
        runs = [date.fromisoformat(name) for name in history.version().deliveries]
        if run_week not in runs:
            previous_run = max(runs, default=None)
            if previous_run is not None and run_week < previous_run:
                raise ShelfcastError(
                    f"a first run for {run_week} cannot follow that of {previous_run}"
                )
            new_sales_df = aggregate_weekly_sales(
                filter_by_load_date(sales.transactions, previous_run, run_week)
            )
            history.replace(
                new_sales_df.withColumn("first_run", F.lit(run_week)),
                [run_week],
                Delivery(str(run_week)),
            )
        snapshot_df = history.read(
            [run_week, *(run for run in runs if run < run_week)]
        ).filter(F.col("week") < run_week)
        # Few weeks span multiple run partitions, so aggregate after the shuffle that the features need anyway.
        grouped = snapshot_df.repartition(*SERIES_KEYS).groupBy(*PANEL_KEYS)
        return grouped.agg(
            F.sum("qty").alias("qty"), F.sum("net_value").alias("net_value")
        )

    def _require_same_inputs(self) -> None:
        journal = Journal(self.spark, f"{self.state_folder}/inputs")
        recorded_paths = journal.latest()
        if recorded_paths is None:
            journal.append(self.paths._asdict())
        elif recorded_paths != self.paths._asdict():
            raise ShelfcastError(
                f"{self.state_folder} holds the history of other inputs: {recorded_paths}"
            )
