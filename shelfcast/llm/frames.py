"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import fits_broadcast

# Executors also hold batches of full documents in memory, so the broadcast threshold is lower than in numeric jobs.
BROADCAST_BYTES = 32 * 2**20
COPIES_PER_STEP = 4096


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size fits the threshold, to avoid shuffling the other side of a join."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df, BROADCAST_BYTES)
        else materialized_df
    )


def with_rewritten_text(docs: DataFrame, rewritten: Column) -> DataFrame:
    """Replace ``text`` where ``rewritten`` is not null, and update ``n_chars`` to match if that column exists."""
    text = rewritten.cast("string")
    updates = {"text": F.coalesce(text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)


def expand_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based ``copy`` index. Exploding in two stages limits array size."""
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {COPIES_PER_STEP}L)) AS _step"
    )
    chunk_end = f"least(_step + {COPIES_PER_STEP}, count) - 1"
    return chunks_df.selectExpr(
        "*", f"explode(sequence(_step, {chunk_end})) AS copy"
    ).drop("count", "_step")
