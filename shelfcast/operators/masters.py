"""Store and product master data, in which an id may be missing, unique or duplicated."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import Lookup
from shelfcast.operators.lines import LINE_COLUMNS
from shelfcast.settings import PANEL_KEYS


@dataclass(frozen=True)
class MasterTables:
    """The store and product master tables, with methods for joining them to sales. Null ids never match."""

    stores: DataFrame
    products: DataFrame

    def store_listings(self) -> DataFrame:
        """Count master records per ``store_id`` as ``listings``."""
        return _aggregate_by_key(self.stores, "pdv", "store_id", "count(*) AS listings")

    def product_listings(self) -> DataFrame:
        """Count master records per ``product_id`` as ``listings``."""
        return _aggregate_by_key(
            self.products, "produto", "product_id", "count(*) AS listings"
        )

    def join_stores(self, transactions: DataFrame) -> DataFrame:
        """Left join store attributes onto raw lines. Duplicate master records produce one row per match."""
        return _join_master(transactions, self.stores, "pdv", "internal_store_id")

    def join_products(self, transactions: DataFrame) -> DataFrame:
        """Like ``join_stores``, for products. Attributes with conflicting names get the suffix ``_right``."""
        return _join_master(
            transactions, self.products, "produto", "internal_product_id"
        )

    def join_both(self, transactions: DataFrame) -> DataFrame:
        """Left join store attributes and then product attributes onto raw lines."""
        with_stores = self.join_stores(transactions)
        return _join_master(
            with_stores,
            self.products,
            "produto",
            "internal_product_id",
            counted_on=transactions,
        )

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Add ``copies``, the fan-out factor from joining the row's series to both master tables.

        Multiplying weekly sums by it gives the same totals as joining every line, without shuffling the lines.
        """
        stores, products = self._repeated_ids
        fan_out = F.expr("coalesce(store_copies, 1) * coalesce(product_copies, 1)")
        joined = products.attach(stores.attach(df), counted_on=df)
        return joined.withColumn("copies", fan_out).drop(
            "store_copies", "product_copies"
        )

    def with_unknown_flags(self, transactions: DataFrame) -> DataFrame:
        """Add ``unknown_store`` and ``unknown_product`` to raw lines, flagging non-null ids not in the master data."""
        stores, products = self._listed_ids
        joined = products.attach(
            stores.attach(transactions, LINE_COLUMNS),
            LINE_COLUMNS,
            counted_on=transactions,
        )
        return joined.selectExpr(
            *transactions.columns,
            "internal_store_id IS NOT NULL AND store_listed IS NULL AS unknown_store",
            "internal_product_id IS NOT NULL AND product_listed IS NULL AS unknown_product",
        )

    def with_region(
        self, df: DataFrame, spread_by: Sequence[str] = PANEL_KEYS
    ) -> DataFrame:
        """Add ``sales_region``, taking the minimum per store to avoid join fan-out."""
        return self._regions.attach(df, spread_by)

    def with_category(
        self, df: DataFrame, spread_by: Sequence[str] = PANEL_KEYS
    ) -> DataFrame:
        """Add ``category``, taking the minimum per product to avoid join fan-out."""
        return self._categories.attach(df, spread_by)

    def with_segment(
        self, df: DataFrame, spread_by: Sequence[str] = PANEL_KEYS
    ) -> DataFrame:
        """Add both ``sales_region`` and ``category``."""
        return self._categories.attach(
            self.with_region(df, spread_by), spread_by, counted_on=df
        )

    @cached_property
    def _repeated_ids(self) -> tuple[Lookup, Lookup]:
        stores = (
            self.store_listings()
            .filter("listings > 1")
            .toDF("store_id", "store_copies")
        )
        products = (
            self.product_listings()
            .filter("listings > 1")
            .toDF("product_id", "product_copies")
        )
        return Lookup(stores, "store_id"), Lookup(products, "product_id")

    @cached_property
    def _listed_ids(self) -> tuple[Lookup, Lookup]:
        stores = _aggregate_by_key(
            self.stores, "pdv", "internal_store_id", "true AS store_listed"
        )
        products = _aggregate_by_key(
            self.products, "produto", "internal_product_id", "true AS product_listed"
        )
        return Lookup(stores, "internal_store_id"), Lookup(
            products, "internal_product_id"
        )

    @cached_property
    def _regions(self) -> Lookup:
        return Lookup(
            _aggregate_by_key(
                self.stores, "pdv", "store_id", "min(sales_region) AS sales_region"
            ),
            "store_id",
        )

    @cached_property
    def _categories(self) -> Lookup:
        categories = _aggregate_by_key(
            self.products, "produto", "product_id", "min(category) AS category"
        )
        return Lookup(categories, "product_id")


def _aggregate_by_key(
    master: DataFrame, master_key: str, join_key: str, agg_expr: str
) -> DataFrame:
    non_null = master.filter(f"{master_key} IS NOT NULL")
    return non_null.groupBy(F.expr(f"{master_key} AS {join_key}")).agg(F.expr(agg_expr))


def _join_master(
    transactions: DataFrame,
    master: DataFrame,
    master_key: str,
    join_key: str,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    left_cols = transactions.columns
    column_mapping = {
        name: f"{name}_right" if name in left_cols else name
        for name in master.columns
        if name != master_key
    }
    lookup = Lookup(
        master.withColumnsRenamed({**column_mapping, master_key: join_key}), join_key
    )
    return lookup.attach(transactions, LINE_COLUMNS, counted_on).select(
        *left_cols, *column_mapping.values()
    )
