"""Builders for small test inputs. All stores, products, sales and models are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import list_week_starts
from shelfcast.models.ensemble import Node, TreeEnsemble
from shelfcast.operators.masters import MasterTables
from shelfcast.settings import FEATURES
from shelfcast.sources.sinks import create_report_df
from shelfcast.sources.tables import ALL_TABLES, PRODUCTS, STORES, TRANSACTIONS, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "string": pa.string(),
}
PANEL_SCHEMA = (
    "week date, store_id bigint, product_id bigint, qty double, net_value double"
)
MAX_ID = 2**63 - 1
MIN_ID = -(2**63)
# The smallest positive integer that a double cannot represent exactly.
FLOAT_UNSAFE_ID = 2**53 + 1


def day(text: str) -> date:
    """Parse a date from ``YYYY-MM-DD``, or from ``MM-DD`` assuming the year 2022."""
    return date.fromisoformat(f"2022-{text}" if len(text) == 5 else text)


def make_transaction(
    sale_time: str,
    store: int,
    product: int,
    quantity: float | None,
    net_value: float,
    load_time: str | None = None,
) -> tuple:
    """Build a raw sales line. The load time defaults to the sale time."""
    sold_at = datetime.fromisoformat(sale_time)
    return (
        sold_at,
        store,
        product,
        quantity,
        Decimal(str(net_value)),
        datetime.fromisoformat(load_time or sale_time),
    )


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using an input table's declared schema."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[col_type.declared]
            for name, col_type in table.columns.items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the named input tables as Parquet and return their directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        if table.name in tables:
            pq.write_table(
                make_arrow_table(table, tables[table.name]), table.path_in(str(folder))
            )
    return str(folder)


def transactions(spark: SparkSession, *lines: tuple) -> DataFrame:
    """Build a DataFrame of raw sales lines."""
    return create_report_df(spark, lines, TRANSACTIONS.schema)


def masters(
    spark: SparkSession,
    store_ids: Iterable[int | None] = (),
    product_ids: Iterable[int | None] = (),
) -> MasterTables:
    """Build master tables containing the given store and product IDs."""
    return MasterTables(
        create_report_df(
            spark,
            [(store, "Shop", "bar", "north") for store in store_ids],
            STORES.schema,
        ),
        create_report_df(
            spark,
            [(product, "tea", "Brand", "A tea") for product in product_ids],
            PRODUCTS.schema,
        ),
    )


def series(
    store: int,
    product: int,
    weeks: Iterable[date],
    quantities: Iterable[float],
    price: float = 2.0,
) -> list:
    """Build panel rows for one series at a constant price."""
    return [
        (week, store, product, float(qty), qty * price)
        for week, qty in zip(weeks, quantities, strict=True)
    ]


def make_four_series_panel(spark: SparkSession) -> DataFrame:
    """Build a panel with a dense series, a sparse one, one too short to model and one discontinued in October."""
    dense = [
        (week, 1, 10, float(n), n * (10.0 + n))
        for n, week in enumerate(list_week_starts(day("10-31"), 9), start=1)
    ]
    sparse = series(
        2,
        20,
        map(day, ["01-03", "03-07", "06-06", "08-01", "10-10", "12-19"]),
        [4, 0, 8, 4, 6, 2],
        5.0,
    )
    short = series(3, 10, list_week_starts(day("12-05"), 4), [100] * 4, 1.0)
    discontinued = series(
        4, 10, map(day, ["09-12", "09-19", "09-26", "10-03", "10-17"]), [8] * 5
    )
    return create_report_df(spark, dense + sparse + short + discontinued, PANEL_SCHEMA)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def random_model(
    seed: int, trees: int, depth: int, split_chance: float = 0.8
) -> TreeEnsemble:
    """Build a random ensemble of unbalanced trees over all features, with scores within a few log units."""
    rng = random.Random(seed)
    nodes: list[Node] = []

    def build_subtree(tree_no: int, node_no: int) -> None:
        value = rng.randint(-64, 320) / 64 / 2 ** (trees - 1).bit_length()
        if node_no >= 2 ** depth or (node_no > 1 and rng.random() > split_chance):
            nodes.append(Node(tree_no, node_no, None, None, value))
            return
        feature = rng.choice(FEATURES)
        # Integer thresholds test exact ties with feature values; offset them where rounding error could flip the split.
        threshold = 0 if feature == "has_holiday" else rng.randint(-1, 12)
        threshold += 0.013 if feature in ("roll_std_4", "price_lag_1") else 0.0
        nodes.append(Node(tree_no, node_no, feature, threshold, value))
        build_subtree(tree_no, 2 * node_no)
        build_subtree(tree_no, 2 * node_no + 1)

    for tree_no in range(1, trees + 1):
        build_subtree(tree_no, 1)
    return TreeEnsemble(tuple(nodes))


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build small versions of all input tables, covering the dirty data that inputs are allowed to contain."""
    rng = random.Random(seed)
    store_ids = [MIN_ID, -5, 0, 2**53, FLOAT_UNSAFE_ID, MAX_ID]
    product_ids = [-1, 0, 7, FLOAT_UNSAFE_ID, MAX_ID]
    pairs = [(store, product) for store in store_ids for product in product_ids]
    return {
        "pos_transactions": _make_edge_case_transactions(rng, pairs),
        "stores": [
            (MIN_ID, "Depot", "wholesale", "north"),
            (0, "Twice", "bar", "north"),
            (0, "Twice", "bar", "north"),
            # The fullwidth tilde sorts before the emoji by code point, but after it in UTF-16.
            (FLOAT_UNSAFE_ID, "Moved", None, "\N{FULLWIDTH TILDE}"),
            (FLOAT_UNSAFE_ID, "Moved", "", "\N{GRINNING FACE}"),
            (FLOAT_UNSAFE_ID, None, "bar", None),
            (MAX_ID, " Padded ", "BAR", " North"),
            (-5, "Nowhere", "café", None),
            (None, "No id", "bar", "north"),
        ],
        "products": [
            (-1, "tea", "Leaf", "two\nlines\tand a tab"),
            (7, "tea", None, ""),
            (7, "TEA", "Leaf", None),
            (FLOAT_UNSAFE_ID, None, "Plain", "x" * 5000),
            (MAX_ID, "", "Plain", "empty category"),
            (99, "water", "Unsold", "never sells"),
            (None, "water", "No id", None),
            (None, "water", "No id", None),
        ],
        "score_log": _make_edge_case_scores(rng, pairs),
        "weekly_corrections": _make_edge_case_corrections(rng, pairs),
        "requested_pairs": [
            *((str(store), str(product)) for store, product in pairs[::3]),
            (f"  {'0' * 30}{FLOAT_UNSAFE_ID} ", "007"),
            (str(FLOAT_UNSAFE_ID), "7"),
            ("-0", "123456"),
            *(
                (text, "7")
                for text in (
                    None,
                    "",
                    " ",
                    "-",
                    "+5",
                    "5.0",
                    "5e0",
                    "5\n",
                    "\t5",
                    "５",
                    "5 5",
                    "n/a",
                )
            ),
            ("0", str(MAX_ID + 1)),
            (str(MIN_ID - 1), "0"),
        ],
        "local_holidays": [
            *[(day("03-07"), "north")] * 2,
            (day("03-13"), "north"),
            (day("03-14"), "NORTH"),
            (day("06-01"), "\N{FULLWIDTH TILDE}"),
            (day("06-01"), "\N{GRINNING FACE}"),
            (day("06-02"), None),
            (None, "north"),
        ],
        "model_nodes": [
            *(("current", *node) for node in random_model(1, trees=6, depth=5).nodes),
            *(
                ("candidate", *node)
                for node in random_model(2, trees=3, depth=8, split_chance=0.95).nodes
            ),
            ("candidate", 9, 1, None, None, 0.125),
        ],
    }


def _make_edge_case_transactions(
    rng: random.Random, pairs: list[tuple[int, int]]
) -> list[tuple]:
    week_bounds = [timedelta(0), timedelta(days=7, microseconds=-1)]
    lines = []
    for store, product in pairs:
        sale_prob = rng.choice([0.03, 0.3, 0.6, 1.0, 1.0])
        for week in (
            datetime(2021, 11, 22) + timedelta(weeks=n)
            for n in range(60)
            if rng.random() < sale_prob
        ):
            for _ in range(rng.choice([1, 1, 2, 3])):
                sold_at = week + rng.choice(
                    [
                        *week_bounds,
                        *(timedelta(hours=rng.randrange(168)) for _ in range(4)),
                    ]
                )
                loaded_at = rng.choice(
                    [sold_at] * 6
                    + [week + timedelta(weeks=delay) for delay in (-1, 1, 2, 9)]
                )
                quantity = rng.choice(
                    [-3.0, 0.0, 0.25, 1.0, 2.0, 3.0, 3.0, 5.0, 8.0, 11.5, 400.0]
                )
                net_value = Decimal(rng.choice([-150, 0, *range(100, 6000, 370)])) / 100
                sale = (sold_at, store, product, quantity, net_value)
                fields = [field if rng.random() > 0.02 else None for field in sale]
                lines += [(*fields, loaded_at)] * rng.choice([1, 1, 1, 2])
    return lines + [make_transaction("2022-12-14", 0, 7, 0.25, 0.01)] * (
        len(lines) // 2
    )


def _make_edge_case_scores(
    rng: random.Random, pairs: list[tuple[int, int]]
) -> list[tuple]:
    scores = []
    for run_week in map(day, ("09-05", "10-17", "10-24", "10-31", "11-14", "12-12")):
        for pair in rng.sample([*pairs, (404, 404)], 20):
            for _ in range(7):
                failed = run_week == day("10-24") or rng.random() < 0.1
                score = None if failed else round(rng.uniform(-1, 3), 4)
                scored_at = datetime(2022, 12, 1 + rng.randrange(2))
                scores.append(
                    (
                        run_week,
                        run_week + timedelta(weeks=rng.randrange(5)),
                        *pair,
                        score,
                        scored_at,
                    )
                )
    return scores + scores[::5]


def _make_edge_case_corrections(
    rng: random.Random, pairs: list[tuple[int, int]]
) -> list[tuple]:
    weeks = [None, *map(day, ("2019-01-07", "08-29", "09-05", "09-06", "12-12"))]
    corrections = [
        (
            correction_id,
            rng.choice(weeks),
            *rng.choice([*pairs[:12], (None, 7), (0, None)]),
            rng.choice([None, -2.0, 0.0, 4.0, 9.5]),
            datetime(2022, 12, 20 + rng.randrange(3)),
        )
        for correction_id in rng.sample(range(-100, 100), 150)
    ]
    return corrections + corrections[::4]
