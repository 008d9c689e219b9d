"""Series selection for forecasting and training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import in_weeks_before
from shelfcast.functions.identifiers import hash_bucket, parse_id
from shelfcast.functions.metrics import divide_if_positive
from shelfcast.operators.features import HAS_FULL_HISTORY, with_lag_rolling_features
from shelfcast.operators.ordering import filter_top_n, rank_top_n, rank_top_n_per_group
from shelfcast.settings import (
    PRIORITY_FIRST_MONTH,
    PRIORITY_SERIES_LIMIT,
    SEED,
    SERIES_KEYS,
    ForecastOptions,
)
from shelfcast.sources.scratch import materialize

SAMPLE_BUCKETS = 1_000_000_000


def in_recent_months(
    first_month: int = PRIORITY_FIRST_MONTH, year: int | None = None
) -> Column:
    """Return a predicate for weeks starting in ``first_month`` or later, in any year unless ``year`` is given."""
    year_filter = "true" if year is None else f"year(week) = {year}"
    return F.expr(f"month(week) >= {first_month} AND {year_filter}")


def in_ranking_period(options: ForecastOptions) -> Column:
    """Return a predicate for the weeks whose sales are used to rank series for a forecast."""
    if options.ranking_weeks is None:
        return in_recent_months(options.first_month, options.year)
    return in_weeks_before("week", options.first_week, options.ranking_weeks)


def compute_series_totals(
    table: DataFrame, first_month: int = PRIORITY_FIRST_MONTH, year: int | None = None
) -> DataFrame:
    """Compute ``total_qty`` for the forecast candidates: all series with modelling rows in the selected months."""
    recent = table.filter(in_recent_months(first_month, year))
    return recent.groupBy(*SERIES_KEYS).agg(F.sum("qty").alias("total_qty"))


def rank_top_series(totals: DataFrame, limit: int = PRIORITY_SERIES_LIMIT) -> DataFrame:
    """Return the best-selling candidates with their ``series_rank``, breaking ties by ascending ids."""
    return rank_top_n(
        materialize(totals), "total_qty", SERIES_KEYS, limit, "series_rank"
    )


def select_priority_series(
    totals: DataFrame, limit: int = PRIORITY_SERIES_LIMIT
) -> DataFrame:
    """Return only the key columns of the series that ``rank_top_series`` selects."""
    return filter_top_n(materialize(totals), "total_qty", SERIES_KEYS, limit).select(
        *SERIES_KEYS
    )


def rank_top_products_per_store(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return each store's best-selling candidates, with their rank and share of its total across all candidates."""
    ranked = rank_top_n_per_group(
        totals, "store_id", "total_qty", ["product_id"], limit, "store_rank"
    )
    share = divide_if_positive("total_qty", "group_total").alias("store_share")
    return ranked.select(*SERIES_KEYS, "total_qty", "store_rank", share)


def select_top_fraction(
    totals: DataFrame, share: float = 0.2, accuracy: int = 2000
) -> DataFrame:
    """Select roughly the top ``share`` of candidates, using an approximate percentile ``threshold`` to avoid a sort.

    The threshold is inclusive and is an actual candidate's total, with a relative rank error within ``1 / accuracy``.
    """
    materialized = materialize(totals)
    threshold = materialized.select(
        F.percentile_approx("total_qty", 1 - share, accuracy)
    ).first()[0]
    return materialized.withColumn("threshold", F.lit(threshold).cast("double")).filter(
        "total_qty >= threshold"
    )


def sample_series(df: DataFrame, share: float = 0.1, seed: int = SEED) -> DataFrame:
    """Sample a random ``share`` of the series, keeping all rows of each sampled series.

    Sampling hashes the ids and the seed, so it is deterministic across runs and tables, and Spark pushes the
    filter down to the raw lines before any shuffle.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    return df.filter(
        hash_bucket(SERIES_KEYS, SAMPLE_BUCKETS, seed) < round(share * SAMPLE_BUCKETS)
    )


def compute_priority_coverage(
    panel: DataFrame, limits: Sequence[int], first_month: int = PRIORITY_FIRST_MONTH
) -> DataFrame:
    """Count the stores, products and recent units covered by each series limit.

    Series are ranked on their modelling rows, as for a forecast, but coverage also includes their warm-up rows.
    """
    recent = with_lag_rolling_features(panel).filter(in_recent_months(first_month))
    totals = materialize(
        recent.groupBy(*SERIES_KEYS).agg(
            F.expr(f"sum(qty) FILTER (WHERE {HAS_FULL_HISTORY}) AS total_qty"),
            F.expr("sum(qty) AS sold_qty"),
        )
    )
    ranked = rank_top_n(
        totals.filter("total_qty IS NOT NULL"),
        "total_qty",
        SERIES_KEYS,
        max(limits),
        "rank",
    )
    exploded_limits = F.explode(F.lit(sorted(set(limits))).cast("array<bigint>")).alias(
        "series_limit"
    )
    coverage = (
        ranked.select("*", exploded_limits)
        .filter("rank <= series_limit")
        .groupBy("series_limit")
        .agg(
            F.expr("count(*) AS series_count"),
            F.expr("count(DISTINCT store_id) AS store_count"),
            F.expr("count(DISTINCT product_id) AS product_count"),
            F.expr("sum(sold_qty) AS covered_qty"),
        )
    )
    grand_total = totals.selectExpr("sum(sold_qty) AS all_qty").select(
        exploded_limits, "all_qty"
    )
    report = grand_total.join(coverage, "series_limit", "left").fillna(0)
    return report.selectExpr(
        *coverage.columns, "try_divide(covered_qty, all_qty) AS covered_share"
    )


def parse_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a planner's requests into distinct valid series keys and rejected rows.

    Rejected rows keep their original text and flag which of the two ids failed to parse.
    """
    parsed = requests.withColumns(
        {"store_id": parse_id("pdv_text"), "product_id": parse_id("produto_text")}
    )
    flagged = parsed.selectExpr(
        *requests.columns,
        "store_id IS NULL AS bad_store_id",
        "product_id IS NULL AS bad_product_id",
    )
    return parsed.select(*SERIES_KEYS).dropna().distinct(), flagged.filter(
        "bad_store_id OR bad_product_id"
    )
