"""Jobs that generate and write forecasts from raw sales and a model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.sales import Sales, SalesPaths
from shelfcast.models.ensemble import TreeEnsemble, load_exported_model
from shelfcast.models.scoring import create_forecaster
from shelfcast.models.store import load_model
from shelfcast.operators.recursion import (
    Scorer,
    to_delivery_format,
    build_priority_state,
    build_series_state,
)
from shelfcast.operators.runs import get_run_forecasts
from shelfcast.operators.selection import parse_requests
from shelfcast.settings import PORTUGUESE_COLUMN_NAMES, Calendar, ForecastOptions
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import (
    require_no_path_overlap,
    overwrite_partitions,
    write_table,
)
from shelfcast.sources.tables import MODEL_NODES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastReport:
    """The ``delivered`` rows, read back from storage, and the underlying ``forecast`` with dates, scores and lags."""

    delivered: DataFrame
    forecast: DataFrame
    series_count: int
    row_count: int

    def summary(self) -> dict[str, int]:
        """Return the counts of selected series and written rows."""
        return {"series": self.series_count, "rows": self.row_count}


def run_forecast(
    spark: SparkSession,
    paths: SalesPaths,
    model_path: str,
    output_path: str,
    options: ForecastOptions = ForecastOptions(),
    calendar: Calendar | None = None,
    keep_details: bool = False,
) -> ForecastReport:
    """Forecast the best-selling series with a saved model.

    Uses the model's saved feature list and, unless ``calendar`` is given, its training calendar. Raises
    ``ModelNotFoundError`` without writing anything if the model does not exist.
    """
    saved = load_model(spark, model_path)
    require_no_path_overlap(spark, output_path, [model_path])
    sales = Sales.read(spark, paths, calendar or saved.calendar)
    return generate_and_write_forecast(
        sales, saved.model, output_path, options, keep_details
    )


def run_exported_model_forecast(
    spark: SparkSession,
    paths: SalesPaths,
    nodes_path: str,
    model_name: str,
    output_path: str,
    options: ForecastOptions = ForecastOptions(),
    calendar: Calendar = Calendar(),
) -> ForecastReport:
    """Like ``run_forecast``, but use an externally trained model exported as a node table."""
    model = load_exported_model(MODEL_NODES.read(spark, nodes_path), model_name)
    require_no_path_overlap(spark, output_path, [nodes_path])
    return generate_and_write_forecast(
        Sales.read(spark, paths, calendar), model, output_path, options
    )


def generate_and_write_forecast(
    sales: Sales,
    model: TreeEnsemble | Scorer,
    output_path: str,
    options: ForecastOptions = ForecastOptions(),
    keep_details: bool = False,
) -> ForecastReport:
    """Select the best-selling series, forecast them recursively and overwrite the output.

    ``keep_details`` materializes the report's ``forecast`` so that callers can read it without recomputing it.
    """
    sales.protect_from(output_path)
    forecaster = create_forecaster(model, sales.calendar.holidays, options.legacy)
    state_df = build_priority_state(
        sales.modelling_table(forecaster.features), options, forecaster.features.depth
    )
    forecast_df = forecaster.forecast(state_df, options.horizon)
    forecast_df = materialize(forecast_df) if keep_details else forecast_df
    output_df = write_forecast(forecast_df, output_path, options)
    report = ForecastReport(output_df, forecast_df, state_df.count(), output_df.count())
    log.info("wrote the forecast to %s: %s", output_path, report.summary())
    return report


def forecast_requested_series(
    sales: Sales,
    requests_df: DataFrame,
    model: TreeEnsemble | Scorer,
    output_path: str,
    quarantine_path: str,
    options: ForecastOptions = ForecastOptions(),
) -> DataFrame:
    """Forecast the series requested by a planner and quarantine requests that do not identify a series."""
    sales.protect_from(output_path, quarantine_path)
    series_df, rejected_df = parse_requests(requests_df)
    write_table(rejected_df, quarantine_path)
    forecaster = create_forecaster(model, sales.calendar.holidays, options.legacy)
    modelling_df = sales.modelling_table(forecaster.features)
    state_df = build_series_state(
        modelling_df,
        series_df,
        options.first_week,
        forecaster.features.depth,
        options.legacy,
    )
    return write_forecast(
        forecaster.forecast(state_df, options.horizon),
        output_path,
        options,
        also=["history_rows"],
    )


def write_forecast(
    forecast_df: DataFrame,
    output_path: str,
    options: ForecastOptions = ForecastOptions(),
    also: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the output with the delivery columns plus those in ``also``, and return it read back from storage."""
    column_mapping = PORTUGUESE_COLUMN_NAMES if options.portuguese_names else {}
    return write_table(
        to_delivery_format(forecast_df, *also).withColumnsRenamed(column_mapping),
        output_path,
    )


def publish_runs(score_log_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the partition of each logged run, leaving other partitions unchanged."""
    return overwrite_partitions(
        get_run_forecasts(score_log_df), output_path, "run_week"
    )
