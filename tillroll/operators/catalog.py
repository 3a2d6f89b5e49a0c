"""The window's product catalog: unit prices, mean prices and consecutive product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_mean_prices
from tillroll.operators.ids import dense_ids

FIRST_PRODUCT_ID = 100000


def unit_price(lines: DataFrame) -> DataFrame:
    """Each line's amount divided by its units, as an unrounded double."""
    return lines.select(
        "seq", "pos", "product",
        F.try_divide(F.col("amount").cast("double"), F.col("units").cast("double")).alias("unit_price"),
    )


def price_parts(lines: DataFrame) -> DataFrame:
    """Amount sums and line counts per (product, units): the exact mean needs nothing more.

    The aggregation combines map-side, so a hot product costs one row per task.
    """
    return lines.groupBy("product", "units").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )


def average_price(lines: DataFrame) -> DataFrame:
    """Unweighted mean of ``amount / units`` per product over its lines, half away from zero to cents."""
    return mean_price(price_parts(lines))


def mean_price(parts: DataFrame) -> DataFrame:
    """Exact mean unit price per product from ``price_parts`` rows."""
    return exact_mean_prices(parts.where(F.col("product").isNotNull()))


def product_ids(parts: DataFrame, start: int = FIRST_PRODUCT_ID) -> DataFrame:
    """``(product, item_id)``: consecutive ids from ``start`` in binary name order."""
    return dense_ids(parts, "product", start, "item_id")


def catalog(lines: DataFrame, start: int = FIRST_PRODUCT_ID) -> DataFrame:
    """The catalog ``(item_id, product, avg_price)`` of a set of lines."""
    return catalog_from_parts(price_parts(lines), start)


def catalog_from_parts(parts: DataFrame, start: int = FIRST_PRODUCT_ID) -> DataFrame:
    ids = product_ids(parts, start)
    return ids.join(mean_price(parts), "product").select("item_id", "product", "avg_price")


def catalog_preview(catalog_df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` dictionary entries by id (a top-n, planned as TakeOrderedAndProject)."""
    return catalog_df.select("item_id", "product").orderBy("item_id").limit(n)
