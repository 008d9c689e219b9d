"""Store and product ID helpers. IDs are 64-bit integers and are never cast to double, as many would lose precision."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id(raw_id: str) -> Column:
    """Parse a string ID, returning null unless it is ASCII digits with an optional minus sign and fits in 64 bits.

    Surrounding spaces and leading zeros are accepted. Decimal points and exponents are rejected because they
    indicate that a spreadsheet has already lost precision.
    """
    return F.expr(
        rf"if({raw_id} RLIKE r'\A *-?[0-9]+ *\z', try_cast(trim({raw_id}) AS BIGINT), NULL)"
    )


def require_id(raw_id: str) -> Column:
    """Like ``parse_id``, but fail the job on an invalid ID, regardless of ANSI mode."""
    error_expr = F.expr(
        f"raise_error(concat('not a 64-bit id: ', coalesce({raw_id}, 'null')))"
    )
    return F.coalesce(parse_id(raw_id), error_expr)


def hash_bucket(columns: Sequence[str], num_buckets: int, seed: int = 0) -> Column:
    """Hash the columns and seed to a bucket in ``[0, num_buckets)``. The result is deterministic across task retries."""
    return F.expr(f"pmod(xxhash64({seed}L, {', '.join(columns)}), {num_buckets}L)")
