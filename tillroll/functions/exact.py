"""Exact mean of unit prices.

A product's mean unit price is the plain average of ``amount / units`` over its
lines.  Decimal division would round every term, and a mean that lands exactly
on a half cent could then round the wrong way.  Spark first sums the amounts
per (product, units) - a small table, combined map-side - and products are
then hashed into buckets; one pandas call per bucket finishes all its products
with exact integer arithmetic over a common multiple of their unit counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEAN_PRICE_SCHEMA = "product string, avg_price decimal(18,2)"


def round_half_away(value: Fraction, places: int) -> Decimal:
    """Round a rational to ``places`` decimals, halves away from zero."""
    scaled = abs(value) * 10**places
    whole = (scaled.numerator * 2 + scaled.denominator) // (scaled.denominator * 2)
    if value < 0:
        whole = -whole
    return Decimal(whole).scaleb(-places)


def mean_of_ratios(parts: Iterable[tuple[int, Decimal, int]]) -> Fraction | None:
    """Exact mean of ``amount / units`` from ``(units, summed amount, line count)`` per units value."""
    cents: dict[int, int] = {}
    count = 0
    for units, amount, lines in parts:
        if units is None or amount is None or units == 0:
            continue
        m = abs(int(units))
        sign = 1 if units > 0 else -1
        cents[m] = cents.get(m, 0) + sign * int(Decimal(amount).scaleb(2))
        count += int(lines)
    if count == 0:
        return None
    common = math.lcm(*cents)
    numerator = sum(c * (common // m) for m, c in cents.items())
    return Fraction(numerator, common * count * 100)


def _bucket_means(bucket: pd.DataFrame) -> pd.DataFrame:
    products, prices = [], []
    for product, rows in bucket.groupby("product", sort=False):
        mean = mean_of_ratios(zip(rows["units"].tolist(), rows["amount"].tolist(), rows["lines"].tolist()))
        products.append(product)
        prices.append(None if mean is None else round_half_away(mean, 2))
    return pd.DataFrame({"product": products, "avg_price": pd.Series(prices, dtype=object)})


def exact_mean_prices(parts: DataFrame, buckets: int | None = None) -> DataFrame:
    """``(product, avg_price)`` from ``(product, units, amount, lines)``, rounded half away from zero to cents.

    ``buckets`` defaults to the shuffle partition count; each bucket holds about
    ``products / buckets`` products' few rows, one per distinct units value.
    """
    n = buckets or int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = parts.select("product", "units", "amount", "lines", F.pmod(F.xxhash64("product"), F.lit(n)).alias("_bucket"))
    return keyed.groupBy("_bucket").applyInPandas(
        lambda pdf: _bucket_means(pdf.drop(columns=["_bucket"])), MEAN_PRICE_SCHEMA
    )
