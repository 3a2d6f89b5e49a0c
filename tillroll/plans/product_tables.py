"""All product tables of one window, derived from one set of cleaned lines.

``ProductTables`` builds each table lazily and computes the product id mapping
once, so every table of a run agrees on ids.  ``write_product_tables`` stores the
lines first and derives everything else from the stored copy, which cuts the
lineage back to the raw baskets and lets a lost executor recompute from it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.operators import catalog as cat
from tillroll.operators import clients as cl
from tillroll.operators import rankings as rk
from tillroll.operators import sales as sa
from tillroll.sources.tables import dealt_by_day, stored


class ProductTables:
    """Derived tables of a window.  ``lines`` are cleaned purchase lines; ``tickets`` the window's tickets."""

    def __init__(self, lines: DataFrame, tickets: DataFrame | None = None, first_id: int = cat.FIRST_PRODUCT_ID):
        self.lines = lines
        self.tickets = tickets
        self.first_id = first_id

    @classmethod
    def from_parts(cls, parts: DataFrame, first_id: int = cat.FIRST_PRODUCT_ID) -> "ProductTables":
        """Tables that need no single tickets, from sums ``(product, units, amount, lines)``."""
        tables = cls(parts, None, first_id)
        tables.__dict__["parts"] = parts
        return tables

    @cached_property
    def parts(self) -> DataFrame:
        """Amounts and line counts per (product, units), stored: prices, ids, units and income come from it.

        Lines are summed before the shuffle, so it takes one row per product and units value from each task.
        """
        return stored(cat.price_parts(self.lines), "product_parts")

    @cached_property
    def merged(self) -> DataFrame:
        return sa.ticket_products(self.lines)

    @cached_property
    def product_ids(self) -> DataFrame:
        """Stored, so that joins are planned by its true size."""
        return stored(cat.product_ids(self.parts, self.first_id), "product_ids")

    @cached_property
    def income(self) -> DataFrame:
        """Units and income per product, without a look at tickets."""
        return sa.product_income(self.parts)

    @cached_property
    def average_price(self) -> DataFrame:
        return cat.mean_price(self.parts)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.product_ids.join(self.average_price, "product").select("item_id", "product", "avg_price")

    @cached_property
    def coded(self) -> DataFrame:
        return sa.encode_products(self.merged, self.product_ids)

    @cached_property
    def interactions(self) -> DataFrame:
        return sa.client_products(self.merged).join(self.product_ids, "product").select("client", "item_id", "n_tickets")

    @cached_property
    def units_income(self) -> DataFrame:
        return self.product_ids.join(self.income, "product").select("item_id", "units", "income")

    @cached_property
    def times_purchased(self) -> DataFrame:
        return self.product_ids.join(self.sales, "product").select("item_id", "times_purchased")

    @cached_property
    def sales(self) -> DataFrame:
        return sa.product_sales(self.merged)

    @cached_property
    def catalog_with_sales(self) -> DataFrame:
        return sa.catalog_with_sales(self.catalog, self.income)

    @cached_property
    def item_stats(self) -> DataFrame:
        """The product table, stored: one row per product, read by every ranking and share."""
        return stored(sa.item_stats(self.catalog, self.sales), "item_stats")

    @cached_property
    def clients(self) -> DataFrame:
        if self.tickets is None:
            raise ValueError("the client list needs the window's tickets")
        return cl.distinct_clients(self.tickets)

    def rankings(self, k: int = 5) -> DataFrame:
        return rk.sales_rankings(self.item_stats, k)


def write_product_tables(tables: ProductTables, folder: str) -> ProductTables:
    """Write clients, lines, catalog, ticket products, coded purchases, interactions and item_stats.

    Every table is overwritten, so a rerun of the same window replaces the
    previous outputs.  Returns tables re-derived from the stored lines and the
    stored catalog, so later steps read files rather than recompute the baskets.
    An empty window gives empty tables.
    """
    spark = tables.lines.sparkSession
    out = folder.rstrip("/")

    def written(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        # Rows of a day are brought together first, else every task writes a small file for every day.
        rows = df if by is None else dealt_by_day(df, "seq", by)
        rows.write.mode("overwrite").parquet(f"{out}/{name}", partitionBy=by)
        return spark.read.schema(df.schema).parquet(f"{out}/{name}").select(df.columns)

    if tables.tickets is not None:
        written(tables.clients, "clients")
    kept = ProductTables(written(tables.lines, "lines", "day"), None, tables.first_id)
    catalog = written(kept.catalog, "catalog")
    kept.__dict__.update(catalog=catalog, product_ids=catalog.select("product", "item_id"))
    kept.__dict__["merged"] = written(kept.merged, "ticket_products")
    written(kept.coded, "coded_purchases")
    kept.__dict__["interactions"] = written(kept.interactions, "interactions")
    kept.__dict__["item_stats"] = written(kept.item_stats, "item_stats")
    return kept
