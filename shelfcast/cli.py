"""Train demand models and forecast weekly sales per store and product."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.jobs.cycle import RANKING_WEEKS, WeeklyCycle
from shelfcast.jobs.forecasting import run_exported_model_forecast, run_forecast
from shelfcast.jobs.preparation import run_preparation, run_validation
from shelfcast.jobs.resumable import ResumableRun
from shelfcast.jobs.sales import Sales, SalesPaths, load_masters
from shelfcast.jobs.training import export_nodes, run_training
from shelfcast.jobs.upkeep import merge_sales_batch
from shelfcast.models.boosting import Budget, TreeSettings
from shelfcast.models.ensemble import load_exported_model
from shelfcast.models.search import AdaptiveStudy, Study
from shelfcast.models.store import ModelRegistry, load_model
from shelfcast.operators.lines import LINE_COLUMNS
from shelfcast.plans.catalog import all_queries
from shelfcast.session import create_spark_session
from shelfcast.settings import FEATURES, Calendar, FeatureList, ForecastOptions
from shelfcast.sources.sinks import require_no_path_overlap, write_table
from shelfcast.sources.tables import ALL_TABLES, MODEL_NODES, TRANSACTIONS
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.closing import ClosingStream
from shelfcast.streaming.forecasts import NextWeekForecastStream
from shelfcast.streaming.ingest import IngestStream
from shelfcast.streaming.monitoring import SpikeAlertStream
from shelfcast.streaming.panel import PanelStream
from shelfcast.streaming.retraining import (
    ModelRefresh,
    RetrainingStream,
    panel_forecast_stream,
)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check the schemas and contents of the raw inputs, and write a report."""
    run_validation(spark, _resolve_paths(args), args.output).show(truncate=False)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Write the modelling table."""
    table = run_preparation(
        spark, _resolve_paths(args), args.output, _calendar(args), _features(args)
    )
    print(json.dumps({"rows": table.count()}))


def train(spark: SparkSession, args: Namespace) -> None:
    """Search tree settings on the last five weeks, refit on all rows and save the model."""
    budget = Budget(args.trials, args.trees, args.patience)
    search = Study if args.random_search else AdaptiveStudy
    report = run_training(
        spark,
        _resolve_paths(args),
        args.model,
        budget,
        _calendar(args),
        search,
        _features(args),
    )
    print(json.dumps(report.summary()))


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the best-selling series with a saved or an exported model."""
    paths = _resolve_paths(args)
    options = _build_forecast_options(args)
    if args.exported_name:
        report = run_exported_model_forecast(
            spark,
            paths,
            args.model,
            args.exported_name,
            args.output,
            options,
            _calendar(args),
        )
    else:
        calendar = _calendar(args, load_model(spark, args.model).calendar)
        report = run_forecast(spark, paths, args.model, args.output, options, calendar)
    print(json.dumps(report.summary()))


def run(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train and forecast in one job that resumes when it is started again."""
    tuned = (
        load_model(spark, args.settings_from).details["settings"]
        if args.settings_from
        else {}
    )
    training = {
        "settings": TreeSettings(**tuned),
        "trees": args.trees,
        "features": _features(args),
    }
    job = ResumableRun(
        spark,
        _resolve_paths(args),
        args.work,
        _build_forecast_options(args),
        _calendar(args),
        **training,
    )
    print(json.dumps({"rows": job.run(args.output).count()}))


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Make one Monday's production run: store the newly loaded sales, forecast and publish."""
    if args.exported_name:
        model = load_exported_model(
            MODEL_NODES.read(spark, args.model), args.exported_name
        )
        calendar = _calendar(args)
    else:
        saved = load_model(spark, args.model)
        model = saved.model
        calendar = _calendar(args, saved.calendar)
    options = ForecastOptions(
        horizon=args.horizon, series_limit=args.series, ranking_weeks=args.ranking_weeks
    )
    report = WeeklyCycle(
        spark, _resolve_paths(args), args.state, args.output, options, calendar
    ).run(model, args.week)
    print(json.dumps({"series": report.series_count, "rows": report.row_count}))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a saved model as a table of nodes, with the number of modelling rows that reach each."""
    saved = load_model(spark, args.model)
    sales = Sales.read(spark, _resolve_paths(args), saved.calendar)
    sales.protect_from(args.output)
    export_nodes(
        saved.model,
        args.name,
        sales.modelling_table(FeatureList(saved.model.features)),
        args.output,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of sales lines to a stored table of weekly sales, unless it is already included."""
    lines = TRANSACTIONS.only(*LINE_COLUMNS).read(spark, args.lines)
    merge_sales_batch(VersionedTable(spark, args.table), lines, args.batch)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep stored tables current from arriving files of sales lines. Started again, it resumes."""
    lines = TRANSACTIONS.stream(spark, args.inbox, args.files_per_batch)
    job = STREAM_FACTORIES[args.name](spark, args)
    if args.every is None:
        job.catch_up(lines)
    else:
        job.start(lines, args.every)
        spark.streams.awaitAnyTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    if args.output:
        require_no_path_overlap(
            spark, args.output, (table.path_in(args.data) for table in ALL_TABLES)
        )
    rows = all_queries()[args.name](spark, args.data)
    (write_table(rows, args.output) if args.output else rows).show()


def _create_registry(spark: SparkSession, args: Namespace) -> ModelRegistry:
    return ModelRegistry(spark, args.registry or f"{args.folder}/registry")


def _panel_stream(spark: SparkSession, args: Namespace) -> PanelStream:
    return PanelStream(
        spark, args.folder, load_masters(spark, args.data), _calendar(args).outlier_week
    )


def _retraining_stream(spark: SparkSession, args: Namespace) -> RetrainingStream:
    masters = load_masters(spark, args.data)
    return RetrainingStream(
        spark,
        args.folder,
        masters,
        _create_registry(spark, args),
        _calendar(args),
        trees=args.trees,
    )


def _forecast_stream(spark: SparkSession, args: Namespace) -> NextWeekForecastStream:
    """The calendar defaults to that of the active model."""
    registry = _create_registry(spark, args)
    active = registry.active_name()
    calendar = _calendar(
        args, Calendar() if active is None else registry.load(active).calendar
    )
    return panel_forecast_stream(
        spark, args.folder, load_masters(spark, args.data), registry, calendar
    )


def _refreshing_streams(spark: SparkSession, args: Namespace) -> ModelRefresh:
    return ModelRefresh(
        spark, args.folder, load_masters(spark, args.data), _calendar(args), args.trees
    )


STREAM_FACTORIES = {
    "ingest": lambda spark, args: IngestStream(
        spark, args.folder, load_masters(spark, args.data)
    ),
    "panel": _panel_stream,
    "close": lambda spark, args: ClosingStream(spark, args.folder),
    "alert": lambda spark, args: SpikeAlertStream(spark, args.folder),
    "retrain": _retraining_stream,
    "forecast": _forecast_stream,
    "refresh": _refreshing_streams,
}


def _resolve_paths(args: Namespace) -> SalesPaths:
    given = {name: getattr(args, name) for name in SalesPaths._fields}
    return SalesPaths.under(args.data)._replace(
        **{name: path for name, path in given.items() if path}
    )


def _calendar(args: Namespace, default: Calendar = Calendar()) -> Calendar:
    outlier_week = None if args.no_repair else args.outlier_week or default.outlier_week
    return Calendar(
        outlier_week,
        default.holidays if args.holidays is None else tuple(args.holidays),
    )


def _features(args: Namespace) -> FeatureList:
    return FeatureList(tuple(args.features))


def _build_forecast_options(args: Namespace) -> ForecastOptions:
    return ForecastOptions(
        args.first_week,
        args.horizon,
        args.series,
        args.first_month,
        args.legacy,
        args.portuguese_names,
        args.year,
    )


def _add_data(command: ArgumentParser) -> None:
    command.add_argument(
        "--data",
        default=".",
        help="folder that holds the input tables under their usual names",
    )


def _add_inputs(command: ArgumentParser) -> None:
    _add_data(command)
    for name in SalesPaths._fields:
        command.add_argument(
            f"--{name}", help=f"path of the {name}, if they lie elsewhere"
        )


def _add_calendar(command: ArgumentParser) -> None:
    command.add_argument(
        "--outlier-week", type=date.fromisoformat, help="Monday of the week to repair"
    )
    command.add_argument("--no-repair", action="store_true", help="repair no week")
    command.add_argument(
        "--holidays",
        type=date.fromisoformat,
        nargs="*",
        help="all holidays, past and future",
    )


def _add_features(command: ArgumentParser) -> None:
    command.add_argument(
        "--features",
        nargs="+",
        default=FEATURES,
        help="the model's inputs, such as lag_3 roll_max_8",
    )


def _add_model(command: ArgumentParser) -> None:
    command.add_argument(
        "--model",
        required=True,
        help="folder of a saved model, or a table of exported nodes",
    )
    command.add_argument(
        "--exported-name", help="which model to take from a table of exported nodes"
    )


def _add_extent(command: ArgumentParser) -> None:
    default = ForecastOptions()
    command.add_argument(
        "--horizon",
        type=int,
        default=default.horizon,
        help="number of weeks to forecast",
    )
    command.add_argument(
        "--series",
        type=int,
        default=default.series_limit,
        help="number of series to forecast",
    )


def _add_options(command: ArgumentParser) -> None:
    default = ForecastOptions()
    _add_extent(command)
    command.add_argument(
        "--first-week",
        type=date.fromisoformat,
        default=default.first_week,
        help="a Monday",
    )
    command.add_argument(
        "--first-month",
        type=int,
        default=default.first_month,
        help="rank series from this month on",
    )
    command.add_argument("--year", type=int, help="rank series on this year only")
    command.add_argument(
        "--legacy",
        action="store_true",
        help="build future features by the legacy rules",
    )
    command.add_argument(
        "--portuguese-names",
        action="store_true",
        help="write semana, pdv, produto, quantidade",
    )


def _add_output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        required=True,
        help="Parquet folder to write, replacing earlier output",
    )


def _add_trees(command: ArgumentParser) -> None:
    command.add_argument(
        "--trees", type=int, default=Budget.trees, help="number of trees per fit"
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable[[SparkSession, Namespace], None], *groups: Callable[..., None]
    ) -> ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for add_group in groups:
            add_group(command)
        return command

    add(validate, _add_inputs, _add_output)
    add(prepare, _add_inputs, _add_output, _add_calendar, _add_features)

    command = add(train, _add_inputs, _add_calendar, _add_trees, _add_features)
    command.add_argument("--model", required=True, help="folder to save the model in")
    command.add_argument(
        "--trials", type=int, default=Budget.trials, help="number of settings to try"
    )
    command.add_argument(
        "--patience",
        type=int,
        default=Budget.patience,
        help="trees without gain that end a trial",
    )
    command.add_argument(
        "--random-search",
        action="store_true",
        help="neither learn from trials nor abandon any",
    )

    add(forecast, _add_inputs, _add_output, _add_calendar, _add_options, _add_model)

    command = add(
        cycle, _add_inputs, _add_output, _add_calendar, _add_extent, _add_model
    )
    command.add_argument(
        "--week", required=True, type=date.fromisoformat, help="the Monday of this run"
    )
    command.add_argument(
        "--state",
        required=True,
        help="folder that keeps the sales history between runs",
    )
    command.add_argument(
        "--ranking-weeks",
        type=int,
        default=RANKING_WEEKS,
        help="rank series on so many weeks",
    )

    command = add(export, _add_inputs, _add_output)
    command.add_argument("--model", required=True, help="folder of a saved model")
    command.add_argument(
        "--name", default="trained", help="the model's name in the table"
    )

    command = add(
        run,
        _add_inputs,
        _add_output,
        _add_calendar,
        _add_options,
        _add_trees,
        _add_features,
    )
    command.add_argument(
        "--work",
        required=True,
        help="folder that keeps the finished stages of this forecast",
    )
    command.add_argument(
        "--settings-from",
        metavar="MODEL",
        help="take the tree settings of a model tuned earlier",
    )

    command = add(merge)
    command.add_argument(
        "--lines",
        required=True,
        help="Parquet file or folder with the batch's sales lines",
    )
    command.add_argument(
        "--batch",
        required=True,
        type=date.fromisoformat,
        help="the date that names the batch",
    )
    command.add_argument("--table", required=True, help="folder of the stored table")

    command = add(stream, _add_data, _add_calendar, _add_trees)
    command.add_argument("name", choices=STREAM_FACTORIES)
    command.add_argument(
        "--inbox", required=True, help="folder in which the files of sales lines arrive"
    )
    command.add_argument(
        "--folder", required=True, help="folder for the stream's checkpoint and tables"
    )
    command.add_argument(
        "--registry", help="folder of the models that 'retrain' hands to 'forecast'"
    )
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '1 hour', instead of catching up",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )

    command = add(query, _add_data)
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--output", help="Parquet folder to write, replacing earlier output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.action(create_spark_session(f"shelfcast {args.action.__name__}"), args)
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
