"""Data quality audits of the raw inputs and the feature preparation steps."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.operators.features import HAS_FULL_HISTORY, with_lag_rolling_features
from shelfcast.operators.lines import (
    IS_COMPLETE,
    LINE_COLUMNS,
    get_complete_lines,
    project_lines,
    filter_by_sale_date,
)
from shelfcast.operators.masters import MasterTables
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.panel import replace_outlier_week, weekly_panel
from shelfcast.settings import OUTLIER_WEEK, SERIES_KEYS
from shelfcast.sources.scratch import materialize

# Failure condition for each check on a raw line. Null values do not fail the comparison checks.
LINE_CHECKS = {
    "null_date": "transaction_date IS NULL",
    "null_store": "internal_store_id IS NULL",
    "null_product": "internal_product_id IS NULL",
    "null_quantity": "quantity IS NULL",
    "null_net_value": "net_value IS NULL",
    "nonpositive_quantity": "quantity <= 0",
    "negative_net_value": "net_value < 0",
    "unknown_store": "unknown_store",
    "unknown_product": "unknown_product",
}


def validation_report(transactions: DataFrame, masters: MasterTables) -> DataFrame:
    """Return ``total_rows`` and ``failed_rows`` for each table and check. Each table is read once."""
    distinct_lines = transactions.groupBy(*LINE_COLUMNS).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(transaction_date > loaded_at) AS premature"),
    )
    line_failures = {
        name: f"if({condition}, n, 0)" for name, condition in LINE_CHECKS.items()
    }
    line_failures |= {"dated_after_load": "premature", "repeated_line": "n - 1"}
    reports = [
        _count_failures(
            "pos_transactions",
            masters.with_unknown_flags(distinct_lines),
            line_failures,
        )
    ]
    for table_name, master, key in (
        ("stores", masters.stores, "pdv"),
        ("products", masters.products, "produto"),
    ):
        key_failures = {
            "null_key": f"if({key} IS NULL, n, 0)",
            "repeated_key": f"if({key} IS NULL, 0, n - 1)",
        }
        reports.append(
            _count_failures(
                table_name,
                master.groupBy(key).agg(F.expr("count(*) AS n")),
                key_failures,
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _count_failures(
    table_name: str, group_counts: DataFrame, failure_exprs: Mapping[str, str]
) -> DataFrame:
    """Count the failed rows for each check.

    Each row of ``group_counts`` represents ``n`` input rows. ``failure_exprs`` maps each check name to a SQL
    expression for how many of those rows fail.
    """
    map_entries = ", ".join(
        f"'{name}', coalesce(sum({expr}), 0)" for name, expr in failure_exprs.items()
    )
    totals = group_counts.selectExpr(
        "coalesce(sum(n), 0) AS total_rows", f"map({map_entries}) AS checks"
    )
    exploded = totals.selectExpr(
        "total_rows", "explode(checks) AS (check_name, failed_rows)"
    )
    return exploded.selectExpr(
        f"'{table_name}' AS table_name", "check_name", "total_rows", "failed_rows"
    )


def audit_join_keys(transactions: DataFrame, masters: MasterTables) -> DataFrame:
    """Report store and product ids with sales that are missing from or duplicated in the master tables.

    ``extra_qty`` is the quantity added by join fan-out on duplicate keys.
    """
    unpivoted = get_complete_lines(transactions).selectExpr(
        "stack(2, 'store', store_id, 'product', product_id) AS (side, key_id)",
        "quantity",
    )
    sales = unpivoted.groupBy("side", "key_id").agg(
        F.expr("count(*) AS line_count"), F.expr("sum(quantity) AS qty")
    )
    stores = masters.store_listings().selectExpr(
        "'store' AS side", "store_id AS key_id", "listings"
    )
    products = masters.product_listings().selectExpr(
        "'product' AS side", "product_id AS key_id", "listings"
    )
    invalid_keys = sales.join(
        stores.union(products), ["side", "key_id"], "left"
    ).filter("listings IS DISTINCT FROM 1")
    return invalid_keys.selectExpr(
        "side",
        "key_id",
        "coalesce(listings, 0) AS listings",
        "line_count",
        "qty",
        "coalesce(qty * (listings - 1), 0) AS extra_qty",
    )


def audit_outlier_repair(
    transactions: DataFrame, masters: MasterTables, outlier_week: date = OUTLIER_WEEK
) -> DataFrame:
    """Compare each series' outlier week before and after repair, and classify the change as an ``action``."""
    previous_week = outlier_week - timedelta(weeks=1)
    two_week_sales = filter_by_sale_date(
        transactions, previous_week, outlier_week + timedelta(weeks=1)
    )
    measures = {
        f"{measure}_{suffix}": f"max(if(week = DATE '{week}', {measure}, NULL))"
        for suffix, week in (("before", outlier_week), ("after", previous_week))
        for measure in ("qty", "net_value")
    }
    by_series = weekly_panel(two_week_sales, masters, outlier_week=None).groupBy(
        *SERIES_KEYS
    )
    return by_series.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    ).selectExpr(
        *SERIES_KEYS,
        "CASE WHEN qty_before IS NULL THEN 'added' WHEN qty_after IS NULL THEN 'removed' ELSE 'replaced' END AS action",
        *measures,
    )


def build_preparation_funnel(
    transactions: DataFrame, masters: MasterTables, outlier_week: date = OUTLIER_WEEK
) -> DataFrame:
    """Count rows, series and units at each ``stage`` from raw lines to the modelling table.

    The lines are read once and aggregated by week and series. Incomplete lines are grouped under a null week.
    """
    lines = project_lines(transactions, f"{IS_COMPLETE} AS is_complete")
    weekly = lines.groupBy(
        week_start("if(is_complete, sold_at, NULL)").alias("week"), *SERIES_KEYS
    ).agg(F.expr("count(*) AS line_count"), F.expr("sum(quantity) AS raw_qty"))
    weekly = materialize(masters.with_copies(weekly)).selectExpr(
        "*", "raw_qty * copies AS qty"
    )
    repaired = replace_outlier_week(weekly.filter("week IS NOT NULL"), outlier_week)
    pre_repair_stages = {
        "raw": ("true", "line_count", "raw_qty"),
        "joined": ("true", "line_count * copies", "qty"),
        "complete": ("week IS NOT NULL", "line_count * copies", "qty"),
        "weekly": ("week IS NOT NULL", "1", "qty"),
    }
    post_repair_stages = {
        "repaired": ("true", "1", "qty"),
        "modelling": (HAS_FULL_HISTORY, "1", "qty"),
    }
    return _aggregate_by_stage(weekly, pre_repair_stages).union(
        _aggregate_by_stage(with_lag_rolling_features(repaired), post_repair_stages)
    )


def _aggregate_by_stage(
    weekly: DataFrame, stages: Mapping[str, tuple[str, str, str]]
) -> DataFrame:
    """Compute totals per stage. ``stages`` maps each name to SQL expressions for its filter, row count and quantity."""
    series_aggs, stage_totals = [], []
    for stage, (condition, row_count_expr, qty_expr) in stages.items():
        series_aggs.append(
            F.expr(f"sum({row_count_expr}) FILTER (WHERE {condition}) AS {stage}_rows")
        )
        series_aggs.append(
            F.expr(f"sum({qty_expr}) FILTER (WHERE {condition}) AS {stage}_units")
        )
        stage_totals.append(f"""struct('{stage}' AS stage,
                       coalesce(sum({stage}_rows), 0) AS row_count,
                       count({stage}_rows, store_id, product_id) AS series_count,
                       coalesce(sum({stage}_units), 0) AS total_qty)""")
    return (
        weekly.groupBy(*SERIES_KEYS)
        .agg(*series_aggs)
        .selectExpr(f"inline(array({', '.join(stage_totals)}))")
    )


def detect_outlier_weeks(
    transactions: DataFrame, radius_weeks: int = 4, factor: float = 3.0
) -> DataFrame:
    """Flag weeks whose quantity exceeds ``factor`` times the baseline, and report each week's peak day.

    The baseline is the median total of the other weeks within ``radius_weeks``. It is computed by exploding each
    week's total to its neighbouring weeks.
    """
    lines = get_complete_lines(transactions).withColumns(
        {"week": week_start("sold_at"), "weekday": F.weekday("sold_at")}
    )
    # Negate the weekday so that the struct comparison breaks quantity ties in favour of the earliest day.
    daily_structs = ", ".join(
        f"struct(sum(quantity) FILTER (WHERE weekday = {day}) AS qty, {-day} AS back)"
        for day in range(7)
    )
    weekly = lines.groupBy("week").agg(
        F.expr("sum(quantity) AS total_qty"),
        F.expr("count(DISTINCT store_id, product_id) AS series_count"),
        F.expr(f"greatest({daily_structs}) AS peak"),
    )
    exploded = weekly.selectExpr(
        "*", f"explode(sequence({-radius_weeks}, {radius_weeks})) AS distance"
    )
    with_baseline = exploded.groupBy(
        F.expr("date_add(week, 7 * distance) AS week")
    ).agg(
        F.expr(
            "first(struct(total_qty, series_count, peak)) FILTER (WHERE distance = 0) AS own"
        ),
        F.expr("median(if(distance = 0, NULL, total_qty)) AS usual_qty"),
    )
    return with_baseline.filter("own IS NOT NULL").selectExpr(
        "week",
        "own.total_qty",
        "own.series_count",
        "usual_qty",
        f"coalesce(usual_qty > 0 AND own.total_qty > {factor}D * usual_qty, false) AS is_outlier",
        "date_sub(week, own.peak.back) AS peak_day",
        "own.peak.qty AS peak_qty",
    )


def compute_load_completeness(transactions: DataFrame) -> DataFrame:
    """Compute the completeness of weekly sales by ``days_after_monday``, to help choose a cutoff for late data.

    Each row counts the lines first included by a cutoff at 00:00 on that day; ``share_so_far`` is the cumulative
    share of all lines loaded by then.
    """
    lines = get_complete_lines(transactions, "loaded_at").withColumn(
        "week", week_start("sold_at")
    )
    daily_loads = lines.groupBy(
        F.expr("datediff(loaded_at, week) + 1 AS days_after_monday")
    ).agg(F.expr("count(*) AS line_count"), F.expr("sum(quantity) AS qty"))
    cumulative = with_running_totals(daily_loads, "days_after_monday", ["line_count"])
    return cumulative.selectExpr(
        *daily_loads.columns, "line_count_so_far / line_count_total AS share_so_far"
    )


def compute_point_in_time_lags(transactions: DataFrame) -> DataFrame:
    """Return the current ``lag_1`` and its value as of 00:00 on Monday, for each week and series.

    A line becomes available on the first Monday after both its sale week and its load time. Each series' load
    events are interleaved with its weekly rows, and a running maximum finds the latest week available at each
    point. This implements an as-of join without a self-join on weeks.
    """
    lines = get_complete_lines(transactions, "loaded_at")
    known_from = F.date_add(week_start("greatest(sold_at, loaded_at)"), 7)
    loads = lines.groupBy(
        *SERIES_KEYS,
        week_start("sold_at").alias("week"),
        known_from.alias("known_from"),
    ).agg(F.expr("sum(quantity) AS qty"))
    partition_clause = f"PARTITION BY {', '.join(SERIES_KEYS)}"
    load_window = f"OVER ({partition_clause}, week ORDER BY known_from)"
    cumulative = loads.repartition(*SERIES_KEYS).selectExpr(
        "*",
        f"sum(qty) {load_window} AS known_qty",
        f"lead(known_from) {load_window} IS NULL AS is_final",
    )
    # Each load emits an event effective from ``known_from``. A week's final load also emits that week's output row.
    events = cumulative.selectExpr(
        "*", "explode(if(is_final, array(false, true), array(false))) AS is_week"
    )
    with_latest_known = events.selectExpr(
        "*",
        f"""max(if(is_week, NULL, struct(week, known_from, known_qty)))
            OVER ({partition_clause} ORDER BY if(is_week, week, known_from), is_week ROWS UNBOUNDED PRECEDING) AS news""",
    )
    return with_latest_known.filter("is_week").selectExpr(
        "week",
        *SERIES_KEYS,
        f"lag(known_qty) OVER ({partition_clause} ORDER BY week) AS lag_1",
        "news.week AS known_week",
        "news.known_qty AS known_lag_1",
    )
