"""Per-ticket and per-product sales: merged ticket products, interactions and item statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import rounded_ratio


def ticket_products(lines: DataFrame) -> DataFrame:
    """Repeats of a product within a ticket merged by summing units and amount (zero nets stay).

    Re-exported copies of a ticket share its id and therefore its groups.
    """
    return lines.groupBy("client", "ticket_id", "product").agg(
        F.sum(F.col("units").cast("bigint")).alias("units"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )


def encode_products(merged: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Product names replaced by catalog ids; the ticket id is dropped and repeats are kept.

    The catalog is small next to the purchases, so AQE broadcasts it when its
    measured size allows and falls back to a sort-merge join otherwise.
    """
    return merged.join(catalog_df.select("product", "item_id"), "product").select(
        "client", "item_id", "units", "amount"
    )


def client_products(merged: DataFrame) -> DataFrame:
    """Per client and product name, the number of tickets holding it; ids join these fewer rows afterwards."""
    return merged.groupBy("client", "product").agg(F.count(F.lit(1)).alias("n_tickets"))


def product_income(parts: DataFrame) -> DataFrame:
    """Units and income per product from amounts and line counts per (product, units)."""
    return parts.groupBy("product").agg(
        F.sum(F.col("units").cast("bigint") * F.col("lines")).alias("units"),
        F.sum("amount").cast("decimal(38,2)").alias("income"),
    )


def interactions(coded: DataFrame) -> DataFrame:
    """Per client and product, the number of tickets holding it (units play no part)."""
    return coded.groupBy("client", "item_id").agg(F.count(F.lit(1)).alias("n_tickets"))


def units_income(coded: DataFrame) -> DataFrame:
    """Total units and income per product."""
    return coded.groupBy("item_id").agg(
        F.sum("units").alias("units"), F.sum("amount").cast("decimal(38,2)").alias("income")
    )


def times_purchased(interactions_df: DataFrame) -> DataFrame:
    """Popularity: the number of tickets holding each product."""
    return interactions_df.groupBy("item_id").agg(F.sum("n_tickets").alias("times_purchased"))


def product_sales(merged: DataFrame) -> DataFrame:
    """Units, income and ticket count per product in one aggregation of the merged ticket products.

    Each merged row is one ticket holding the product, so its row count is the
    product's popularity; this equals summing the interactions.
    """
    return merged.groupBy("product").agg(
        F.sum("units").alias("units"),
        F.sum("amount").cast("decimal(38,2)").alias("income"),
        F.count(F.lit(1)).alias("times_purchased"),
    )


def catalog_with_sales(catalog_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalog rows with their units and income."""
    return catalog_df.join(sales, "product").select("item_id", "product", "avg_price", "units", "income")


def item_stats(catalog_df: DataFrame, sales: DataFrame) -> DataFrame:
    """The six-column product table: id, name, mean price, units, income, times purchased."""
    return catalog_df.join(sales, "product").select(
        "item_id", "product", "avg_price", "units", "income", "times_purchased"
    )


def total_income(stats: DataFrame) -> DataFrame:
    """One row: the exact sum of income over all products (null without products)."""
    return stats.agg(F.sum("income").cast("decimal(38,2)").alias("total_income"))


def with_income_share(stats: DataFrame) -> DataFrame:
    """Adds ``share`` = 100 * income / total income, exact and rounded half away from zero.

    The total is a scalar subquery, evaluated once and inlined as a literal, so
    no join or single-partition window is needed.
    """
    total = total_income(stats).scalar()
    return stats.withColumn("share", rounded_ratio(F.col("income") * 100, total, 2, precision=10))


def income_share(stats: DataFrame) -> DataFrame:
    return with_income_share(stats).select("item_id", "product", "income", "share")


def window_summary(lines: DataFrame, merged: DataFrame) -> DataFrame:
    """Headline counts of a window: lines, tickets, clients, products, interactions, income."""
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("amount").cast("decimal(38,2)").alias("total_income"),
    )
    tickets = merged.select("client", "ticket_id").distinct().agg(F.count(F.lit(1)).alias("n_tickets"))
    clients = merged.select("client").distinct().agg(F.count(F.lit(1)).alias("n_clients"))
    products = merged.select("product").distinct().agg(F.count(F.lit(1)).alias("n_products"))
    pairs = merged.where(F.col("product").isNotNull()).select("client", "product").distinct().agg(F.count(F.lit(1)).alias("n_interactions"))
    return line_counts.select(
        F.col("n_lines").cast("bigint").alias("n_lines"),
        tickets.scalar().cast("bigint").alias("n_tickets"),
        clients.scalar().cast("bigint").alias("n_clients"),
        products.scalar().cast("bigint").alias("n_products"),
        pairs.scalar().cast("bigint").alias("n_interactions"),
        "total_income",
    )


def income_change(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each product's sales in two periods' lines, and how much of its change in income is due to volume and to price.

    The volume effect is what the change in units would have brought at the earlier income per unit; the price
    effect is the rest.  For a product without units in one period, all of the change counts as volume.
    """

    def marked(lines: DataFrame, is_current: bool) -> DataFrame:
        return lines.select("product", F.col("units").cast("bigint").alias("units"), "amount", F.lit(is_current).alias("is_current"))

    def total(column: str, period: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(period, F.col(column))), F.lit(0)).cast(kind)

    now, before = F.col("is_current"), ~F.col("is_current")
    sums = marked(current, True).union(marked(earlier, False)).groupBy("product").agg(
        F.when(~F.bool_or(before), "new").when(~F.bool_or(now), "gone").otherwise("kept").alias("status"),
        total("units", before, "bigint").alias("earlier_units"), total("units", now, "bigint").alias("units"),
        total("amount", before, "decimal(38,2)").alias("earlier_income"), total("amount", now, "decimal(38,2)").alias("income"),
    )
    change = (F.col("income") - F.col("earlier_income")).cast("decimal(38,2)")
    at_earlier_price = rounded_ratio(
        ((F.col("units") - F.col("earlier_units")) * F.col("earlier_income")).cast("decimal(38,2)"), F.col("earlier_units").cast("decimal(38,0)"), 2
    )
    volume = F.when((F.col("units") > 0) & (F.col("earlier_units") > 0), at_earlier_price).otherwise(change)
    return sums.withColumn("volume_effect", volume).withColumn("price_effect", (change - F.col("volume_effect")).cast("decimal(38,2)"))
