"""Top products of a window by popularity, units or income, with ties.

Ranking is dense: every product tied at one of the ``k`` largest distinct
values is kept, so more than ``k`` rows may come back.  The ``k`` cut-off values
are found with a bounded top-k (``TakeOrderedAndProject`` keeps ``k`` rows per
task), ranked in a window over those ``k`` rows, and broadcast back to the
product table - no sort of the whole table and no shuffle of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import rounded_ratio
from tillroll.operators.sales import total_income, with_income_share
from tillroll.params import check_k

METRICS = {"popularity": "times_purchased", "units": "units", "income": "income"}


def top_values(stats: DataFrame, column: str, k: int) -> DataFrame:
    """``(column, rank)`` for the ``k`` largest distinct non-null values, rank 1 the largest."""
    values = stats.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.desc(column)).limit(k)
    return values.select(column, F.row_number().over(W.orderBy(F.desc(column))).cast("int").alias("rank"))


def top_by(stats: DataFrame, metric: str, k: int = 5) -> DataFrame:
    """Products ranked by ``metric`` ('popularity', 'units' or 'income') with rank at most ``k``.

    Columns: rank, item_id, product, the metric's column, income, share.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(METRICS)}")
    k = check_k(k)
    column = METRICS[metric]
    shared = with_income_share(stats)
    ranked = shared.join(F.broadcast(top_values(stats, column, k)), column)
    columns = ["rank", "item_id", "product"] + ([column] if column != "income" else []) + ["income", "share"]
    return ranked.select(*columns).orderBy("rank", "product")


def top_popularity(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_by(stats, "popularity", k)


def top_units(stats: DataFrame, k: int = 5) -> DataFrame:
    return top_by(stats, "units", k)


def top_income(stats: DataFrame, k: int = 5) -> DataFrame:
    """Top products by income; every row also carries the window's total income."""
    return top_by(stats, "income", k).withColumn("total_income", total_income(stats).scalar())


def latest_departments(entries: DataFrame) -> DataFrame:
    """``(product, department)`` by the latest entry of each product."""
    return entries.groupBy("product").agg(F.max_by("department", "entry_id").alias("department"))


def top_in_groups(sales: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Products whose income is among the ``k`` highest of their group, with the group's income and their share of it.

    ``sales`` has item_id, product, income and the ``group`` column, where null is a group of its own.  Ranks are
    dense: ties share one.  Adds ``rank``, ``group_income``, ``group_rank`` (groups by income) and ``share``.
    """
    k = check_k(k)
    totals = sales.groupBy(F.col(group).alias("_group")).agg(F.sum("income").cast("decimal(38,2)").alias("group_income"))
    # One row per group; there are few.
    totals = totals.withColumn("group_rank", F.dense_rank().over(W.orderBy(F.desc("group_income"))).cast("int"))
    ranked = sales.withColumn("rank", F.dense_rank().over(W.partitionBy(group).orderBy(F.desc("income"))).cast("int"))
    best = ranked.where(F.col("rank") <= k).join(totals, F.col(group).eqNullSafe(F.col("_group")))
    return best.withColumn("share", rounded_ratio(F.col("income") * 100, F.col("group_income"), 2)).drop("_group")


def sales_rankings(stats: DataFrame, k: int = 5) -> DataFrame:
    """The three rankings in one table: metric, rank, item_id, product, value, income, share."""
    parts = []
    for metric, column in METRICS.items():
        ranked = top_by(stats, metric, k)
        parts.append(
            ranked.select(
                F.lit(metric).alias("metric"),
                "rank",
                "item_id",
                "product",
                F.col(column).cast("decimal(38,2)").alias("value"),
                "income",
                "share",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
