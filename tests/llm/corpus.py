"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = [
    "th",
    "er",
    "on",
    "an",
    "ing",
    "tion",
    "é",
    "ß",
    "ñ",
    "que",
    "sch",
    "a",
    "e",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count copy found identity fingerprint shard start length rank tie size row host path rule verdict kept score "
    "redacted blocked spans point serial trusted labels prefix roles"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible random text with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).rstrip()


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty, unusual and very long text; null, extreme and duplicate IDs; duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, generate_text(5, 80)),
        (5, generate_text(5, 80)),
        (5, generate_text(55, 60)),
        (None, generate_text(6, 70)),
        (None, None),
        (None, None),
        (-(2**63), generate_text(7, 50).upper()),
        (
            2**63 - 2,
            "日本語のテキスト 😀😀 a\u0301 \u00a0x\u2003y \x00\x1f İSTANBUL ſ K " * 3,
        ),
        (7, "▁ <s> <|endoftext|>  it's\r\n\r\n 1234567 " * 3),
        (8, "a" * 5000 + " " * 777 + "ab" * 900),
        (9, generate_text(9, 110_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], add_conflicting_cols: bool = True
) -> DataFrame:
    """Build a documents DataFrame, by default with three partitions and extra columns whose names conflict."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    return (
        with_conflicting_columns(spark, columns)
        if add_conflicting_cols
        else spark.createDataFrame(pa.table(columns))
    )


def pages(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    """Build a web pages DataFrame with three partitions and extra columns whose names conflict."""
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(types.items())
    }
    return with_conflicting_columns(
        spark, {**columns, "text": pa.nulls(len(rows), pa.string())}
    )


def with_conflicting_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    """Build a three-partition DataFrame from ``columns``, adding the conflicting columns and one with a dotted name."""
    df = spark.createDataFrame(pa.table(columns))
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    ).repartition(3)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[Sequence] | DataFrame) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
