"""Sales and forecasts by sales region and product category. A null label is treated as a separate segment."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.masters import MasterTables
from shelfcast.settings import SERIES_KEYS

SEGMENT = ("sales_region", "category")


def segment_level(by_region: str, by_category: str) -> Column:
    """Return the rollup level name, given SQL conditions for whether a row is grouped by region and by category."""
    return F.expr(f"""CASE WHEN {by_region} AND {by_category} THEN 'region_category'
                 WHEN {by_region} THEN 'region'
                 WHEN {by_category} THEN 'category'
                 ELSE 'total' END""")


def build_weekly_rollup(weekly: DataFrame, masters: MasterTables) -> DataFrame:
    """Aggregate weekly sales by segment, with all subtotals and exact series and store counts.

    Each store belongs to one region, so after pre-aggregating it to one row per category plus a total row, the
    store count is a plain row count. This avoids a distinct count over four copies of every series.
    """
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("qty", "net_value", "series_count")
    ]
    series = masters.with_category(weekly).withColumn("series_count", F.lit(1))
    per_store = series.groupingSets(
        [("week", "store_id", "category"), ("week", "store_id")],
        "week",
        "store_id",
        "category",
    ).agg(F.expr("grouping(category) = 0 AS by_category"), *sum_exprs)
    keys = ("week", "by_category", "category")
    with_region = masters.with_region(per_store, spread_by=keys)
    rollup = with_region.groupingSets(
        [(*keys, "sales_region"), keys], *keys, "sales_region"
    ).agg(
        F.expr("grouping(sales_region) = 0 AS by_region"),
        F.expr("count(*) AS store_count"),
        *sum_exprs,
    )
    return rollup.withColumn(
        "level", segment_level("by_region", "by_category")
    ).selectExpr(
        "week",
        "level",
        *SEGMENT,
        "qty",
        "double(net_value) AS net_value",
        "series_count",
        "store_count",
    )


def get_latest_prices(panel: DataFrame, before: date) -> DataFrame:
    """Return each series' ``price`` from its latest week with positive quantity and net value before the cutoff."""
    positive_sales = panel.filter(
        f"week < DATE '{before}' AND qty > 0 AND net_value > 0"
    )
    return positive_sales.groupBy(*SERIES_KEYS).agg(
        F.expr("max_by(net_value / qty, week) AS price")
    )


def aggregate_forecast_by_segment(forecast: DataFrame) -> DataFrame:
    """Aggregate forecast units and revenue by week and segment. Requires the segment and ``price`` columns."""
    return forecast.groupBy(F.expr("weekofyear(week) AS week_number"), *SEGMENT).agg(
        F.expr("count(*) AS series_count"),
        F.expr("count_if(price IS NULL) AS unpriced_series"),
        F.expr("sum(quantity) AS forecast_qty"),
        F.expr("coalesce(sum(quantity * price), 0) AS forecast_value"),
    )
