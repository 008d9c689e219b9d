"""Checkpointed preparation, training and forecasting job that can resume after an interruption at any point."""

import logging
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.jobs.forecasting import write_forecast
from shelfcast.jobs.sales import Sales, SalesPaths
from shelfcast.jobs.training import run_final_fit
from shelfcast.models.boosting import Budget, TreeSettings
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.scoring import create_forecaster
from shelfcast.models.store import find_model, save_model
from shelfcast.operators.recursion import forecast_rows, build_priority_state
from shelfcast.settings import Calendar, FeatureList, ForecastOptions
from shelfcast.sources.files import Journal, list_qualified_paths, get_total_bytes
from shelfcast.sources.sinks import require_no_path_overlap

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCheckpoint:
    """A run's fingerprint and the output folders of its completed stages. Unlisted stage folders are partial writes."""

    purpose: str
    inputs: str | None = None
    table: str | None = None
    passes: list[str] = field(default_factory=list)
    weeks_done: int = 0


@dataclass(frozen=True)
class ResumableRun:
    """A forecast run that checkpoints completed stages in ``work_folder``. Use a new folder for each forecast.

    A model is trained unless one is given. The forecast is checkpointed every ``weeks_per_pass`` weeks: smaller values
    lose less work on failure, larger values run faster. A folder is rejected if it was initialized with different
    options, a different model, or different input paths or sizes. If none of the inputs exist, the run resumes from
    its checkpoints alone.
    """

    spark: SparkSession
    paths: SalesPaths
    work_folder: str
    options: ForecastOptions = ForecastOptions()
    calendar: Calendar = Calendar()
    model: TreeEnsemble | None = None
    settings: TreeSettings = TreeSettings()
    trees: int = Budget.trees
    weeks_per_pass: int = 1
    features: FeatureList = FeatureList()

    def run(self, output_path: str, also: tuple[str, ...] = ()) -> DataFrame:
        """Run the remaining stages, then publish the full forecast and return it read back from storage.

        ``also`` lists extra columns to publish, such as ``week`` when week numbers repeat within the horizon.
        """
        require_no_path_overlap(self.spark, output_path, self.paths)
        pass_folders = self.run_until(self.options.horizon).passes
        return write_forecast(
            forecast_rows(self._read(*pass_folders)), output_path, self.options, also
        )

    def run_until(self, week: int) -> RunCheckpoint:
        """Run until ``week`` weeks are checkpointed, without publishing. With 0, stop once the model is saved."""
        self._claim_folder()
        forecaster = create_forecaster(
            self._saved_model(), self.calendar.holidays, self.options.legacy
        )
        target_weeks = min(week, self.options.horizon)
        while (checkpoint := self.progress()).weeks_done < target_weeks:
            num_weeks = min(self.weeks_per_pass, target_weeks - checkpoint.weeks_done)
            pass_folder = self._write(
                forecaster.advance(
                    self._state(checkpoint, forecaster.features), num_weeks
                ),
                "weeks",
            )
            self._record(
                passes=[*checkpoint.passes, pass_folder],
                weeks_done=checkpoint.weeks_done + num_weeks,
            )
        return checkpoint

    def progress(self) -> RunCheckpoint:
        """Return the latest checkpoint, or raise ``ShelfcastError`` if its options or inputs differ from this run's."""
        fingerprint = repr(
            (self.options, self.calendar, self.settings, self.trees, self.features)
        )
        checkpoint = RunCheckpoint(
            **(
                self._journal().latest()
                or {"purpose": fingerprint, "inputs": self._inputs}
            )
        )
        if checkpoint.purpose != fingerprint:
            raise ShelfcastError(
                f"{self.work_folder} belongs to a run with other options: {checkpoint.purpose}"
            )
        if self._inputs not in (None, checkpoint.inputs):
            raise ShelfcastError(
                f"{self.work_folder} belongs to a run on other inputs: {checkpoint.inputs}"
            )
        return checkpoint

    def _claim_folder(self) -> None:
        """Verify that an existing work folder matches this run, or initialize a new one if the inputs are readable."""
        if len(self._journal()) > 0:
            self.progress()
        else:
            Sales.read(self.spark, self.paths)
            self._record()

    @cached_property
    def _inputs(self) -> str | None:
        """A fingerprint of the input paths and sizes, or None if no inputs exist."""
        input_stats = [
            (list_qualified_paths(self.spark, path), get_total_bytes(self.spark, path))
            for path in self.paths
        ]
        return repr(input_stats) if any(paths for paths, _ in input_stats) else None

    def _saved_model(self) -> TreeEnsemble:
        path = f"{self.work_folder}/model"
        if saved := find_model(self.spark, path):
            if self.model not in (None, saved.model):
                raise ShelfcastError(
                    f"{self.work_folder} belongs to a run with another model"
                )
            return saved.model
        if self.model is None:
            return run_final_fit(
                self._stored_table(),
                path,
                self.settings,
                self.trees,
                self.calendar,
                self.features,
            )
        save_model(self.spark, path, self.model, calendar=self.calendar.to_json())
        return self.model

    def _stored_table(self) -> DataFrame:
        if self.progress().table is None:
            self._record(table=self._write(self._fresh_table(self.features), "table"))
        return self._read(self.progress().table)

    def _fresh_table(self, features: FeatureList) -> DataFrame:
        return Sales.read(self.spark, self.paths, self.calendar).modelling_table(
            features
        )

    def _state(self, checkpoint: RunCheckpoint, features: FeatureList) -> DataFrame:
        if checkpoint.passes:
            return self._read(checkpoint.passes[-1]).drop("forecasts")
        modelling_df = (
            self._fresh_table(features)
            if checkpoint.table is None
            else self._read(checkpoint.table)
        )
        return build_priority_state(modelling_df, self.options, features.depth)

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.work_folder}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, prefix: str) -> str:
        folder = f"{prefix}-{uuid4().hex}"
        df.write.parquet(f"{self.work_folder}/{folder}")
        return folder

    def _record(self, **updates: object) -> None:
        self._journal().append(asdict(replace(self.progress(), **updates)))
        log.info("finished in %s: %s", self.work_folder, updates)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.work_folder}/progress")
