"""Input table schemas and readers that validate files against them."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from shelfcast.errors import InputError
from shelfcast.sources import files


@dataclass(frozen=True)
class ColumnType:
    """A column's declared type, plus source types that are cast to it (``converted``) or read as is (``kept``)."""

    declared: str
    converted: tuple[type[DataType], ...] = ()
    kept: tuple[type[DataType], ...] = ()

    def accepts(self, source_type: DataType) -> bool:
        """Return whether ``source_type`` is compatible with the declared type."""
        return source_type.simpleString() == self.declared or isinstance(
            source_type, self.converted + self.kept
        )

    def select(self, name: str, source_type: DataType) -> str:
        """Return the SQL expression that selects the column, casting it unless its type is in ``kept``."""
        return (
            name
            if isinstance(source_type, self.kept)
            else f"CAST({name} AS {self.declared}) AS {name}"
        )


ID = ColumnType("bigint", converted=(IntegralType,), kept=(StringType,))
INTEGER = ColumnType("int", converted=(IntegralType,))
BIG_INTEGER = ColumnType("bigint", converted=(IntegralType,))
NUMBER = ColumnType("double", converted=(NumericType,))
MONEY = ColumnType("decimal(14,2)", kept=(NumericType,))
LOCAL_TIME = ColumnType("timestamp_ntz", converted=(DateType, TimestampType))
DATE = ColumnType("date")
TEXT = ColumnType("string")

# Optional date columns for partitioning or sorting sales files: the Monday of the sale week, and the load date.
# Spark cannot prune files on timestamp_ntz columns but can on these, so time filters use them when present.
SALE_WEEK, LOAD_DAY = "sale_week", "load_day"


class Table:
    """A Parquet input with a declared schema. Extra columns are dropped, except ``sale_week`` and ``load_day``."""

    def __init__(self, name: str, **columns: ColumnType) -> None:
        self.name = name
        self.columns = columns

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{name} {col_type.declared}" for name, col_type in self.columns.items()
        )

    def only(self, *column_names: str) -> "Table":
        """Return a copy of the table definition with only the given columns."""
        return Table(self.name, **{name: self.columns[name] for name in column_names})

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under the input data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the input data directory."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory, or raise ``InputError`` listing every missing column and type mismatch."""
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            raise InputError(
                f"cannot read {self.name} from {path}: {error.getCondition()}"
            ) from error
        dtypes = {field.name: field.dataType for field in df.schema}
        schema_errors = self._problems(dtypes)
        if schema_errors:
            raise InputError(f"{self.name} at {path}: {'; '.join(schema_errors)}")
        pruning_cols = [
            name
            for name in (SALE_WEEK, LOAD_DAY)
            if isinstance(dtypes.get(name), DateType)
        ]
        return df.selectExpr(
            *(
                col_type.select(name, dtypes[name])
                for name, col_type in self.columns.items()
            ),
            *pruning_cols,
        )

    def stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read files arriving at ``path`` as a stream. Their types must match the declared schema exactly."""
        if not files.exists(spark, path):
            raise InputError(
                f"cannot stream {self.name} from {path}: it does not exist"
            )
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if files.is_file(spark, path):
            # Spark only streams from directories and globs, so use a glob that matches just this file.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return reader.parquet(path)

    def _problems(self, dtypes: dict[str, DataType]) -> list[str]:
        schema_errors = []
        for name, col_type in self.columns.items():
            if name not in dtypes:
                schema_errors.append(f"column {name} is missing")
            elif not col_type.accepts(dtypes[name]):
                schema_errors.append(
                    f"column {name} is {dtypes[name].simpleString()}, expected {col_type.declared}"
                )
        return schema_errors


TRANSACTIONS = Table(
    "pos_transactions",
    transaction_date=LOCAL_TIME,
    internal_store_id=ID,
    internal_product_id=ID,
    quantity=NUMBER,
    net_value=MONEY,
    loaded_at=LOCAL_TIME,
)
STORES = Table("stores", pdv=ID, store_name=TEXT, category=TEXT, sales_region=TEXT)
PRODUCTS = Table("products", produto=ID, category=TEXT, brand=TEXT, description=TEXT)
SCORE_LOG = Table(
    "score_log",
    run_week=DATE,
    target_week=DATE,
    pdv=ID,
    produto=ID,
    log_score=NUMBER,
    scored_at=LOCAL_TIME,
)
CORRECTIONS = Table(
    "weekly_corrections",
    correction_id=BIG_INTEGER,
    week_start=DATE,
    pdv=ID,
    produto=ID,
    quantity=NUMBER,
    entered_at=LOCAL_TIME,
)
REQUESTED_PAIRS = Table("requested_pairs", pdv_text=TEXT, produto_text=TEXT)
LOCAL_HOLIDAYS = Table("local_holidays", holiday_date=DATE, sales_region=TEXT)
MODEL_NODES = Table(
    "model_nodes",
    model_name=TEXT,
    tree_no=INTEGER,
    node_no=BIG_INTEGER,
    split_feature=TEXT,
    split_threshold=NUMBER,
    node_value=NUMBER,
)

ALL_TABLES = (
    TRANSACTIONS,
    STORES,
    PRODUCTS,
    SCORE_LOG,
    CORRECTIONS,
    REQUESTED_PAIRS,
    LOCAL_HOLIDAYS,
    MODEL_NODES,
)
