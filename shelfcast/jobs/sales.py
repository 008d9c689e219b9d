"""The three raw input tables and the data preparation shared by training and forecasting."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.features import modelling_table
from shelfcast.operators.lines import LINE_COLUMNS
from shelfcast.operators.masters import MasterTables
from shelfcast.operators.panel import weekly_panel
from shelfcast.session import map_concurrently
from shelfcast.settings import Calendar, FeatureList
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import require_no_path_overlap
from shelfcast.sources.tables import PRODUCTS, STORES, TRANSACTIONS, Table

SalesTables = tuple[Table, Table, Table]

ALL_COLUMNS: SalesTables = (TRANSACTIONS, STORES, PRODUCTS)
# Training and forecasting do not need store attributes, product attributes or the load timestamp.
REQUIRED_COLUMNS: SalesTables = (
    TRANSACTIONS.only(*LINE_COLUMNS),
    STORES.only("pdv"),
    PRODUCTS.only("produto"),
)


class SalesPaths(NamedTuple):
    """Paths to the transactions and the two master tables, each a Parquet file or directory."""

    transactions: str
    stores: str
    products: str

    @classmethod
    def under(cls, data_dir: str) -> "SalesPaths":
        """Return the default input paths under ``data_dir``."""
        return cls(*(table.path_in(data_dir) for table in ALL_COLUMNS))


@dataclass(frozen=True)
class Sales:
    """Raw transactions, their master data and the tables derived from them."""

    transactions: DataFrame
    masters: MasterTables
    calendar: Calendar = Calendar()
    paths: tuple[str, ...] = ()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        paths: SalesPaths,
        calendar: Calendar = Calendar(),
        tables: SalesTables = REQUIRED_COLUMNS,
    ) -> "Sales":
        """Read the inputs, raising ``InputError`` if a column in ``tables`` is missing or has the wrong type."""
        path_by_table = dict(zip(tables, paths, strict=True))
        transactions, *masters = map_concurrently(
            spark, lambda table: table.read(spark, path_by_table[table]), tables
        )
        return cls(transactions, MasterTables(*masters), calendar, paths)

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, tables: SalesTables = REQUIRED_COLUMNS
    ) -> "Sales":
        """Call ``read`` with the default input paths under ``data_dir``."""
        return cls.read(spark, SalesPaths.under(data_dir), tables=tables)

    def protect_from(self, *output_paths: str) -> None:
        """Raise if any output path overlaps an input path."""
        for path in output_paths:
            require_no_path_overlap(self.transactions.sparkSession, path, self.paths)

    def enriched(self) -> DataFrame:
        """Return every raw transaction joined with its store and product attributes."""
        return self.masters.join_both(self.transactions)

    def unrepaired_panel(self) -> DataFrame:
        """Build the weekly panel without repairing the outlier week."""
        return weekly_panel(self.transactions, self.masters, outlier_week=None)

    def panel(self) -> DataFrame:
        """Build the weekly panel with the outlier week repaired."""
        return weekly_panel(self.transactions, self.masters, self.calendar.outlier_week)

    def modelling_table(
        self, features: FeatureList = FeatureList(), stored: bool = False
    ) -> DataFrame:
        """Add features to the repaired panel and drop the warm-up rows. Set ``stored`` to materialize for reuse."""
        return modelling_table(
            self.panel(),
            self.calendar.holidays,
            features,
            materialize if stored else None,
        )

    def modelling_tables(self, *feature_lists: FeatureList) -> list[DataFrame]:
        """Build a ``modelling_table`` per feature list, sharing one materialized panel to aggregate only once."""
        panel = materialize(self.panel())
        return [
            modelling_table(panel, self.calendar.holidays, features)
            for features in feature_lists
        ]


def load_masters(spark: SparkSession, data_dir: str) -> MasterTables:
    """Load only the store and product master tables from their default paths under ``data_dir``."""
    return MasterTables(
        *map_concurrently(
            spark, lambda table: table.load(spark, data_dir), (STORES, PRODUCTS)
        )
    )
