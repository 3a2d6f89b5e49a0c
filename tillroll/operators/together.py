"""Products bought in the same ticket: pair counts and the best partners of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.params import check_k

#: A ticket with more products is paired in several parts, each about so many products against the whole ticket.
PRODUCTS_PER_PART = 500


def pair_counts(ticket_items: DataFrame, products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """``(low, high, n_tickets)``: in how many tickets two items occur together, ``low`` being the smaller id.

    ``ticket_items`` holds each (client, ticket_id, item_id) once.  Pairs are counted within a task before they are
    shuffled.  A very large ticket's items are dealt into parts that different tasks pair with all its items.
    """
    ticket = ["client", "ticket_id"]
    parts = F.ceil(F.count("*") / products_per_part).cast("int").alias("parts")
    large = ticket_items.groupBy(*ticket).agg(parts).where(F.col("parts") > 1)
    sized = ticket_items.join(large, ticket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    low = sized.select(*ticket, F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int").alias("part"), F.col("item_id").alias("low"))
    high = sized.select(*ticket, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("high"))
    pairs = low.join(high, [*ticket, "part"]).where(F.col("low") < F.col("high"))
    return pairs.groupBy("low", "high").agg(F.count("*").alias("n_tickets"))


def bought_together(merged: DataFrame, product_ids: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that share most tickets with it, ties by smaller id.

    ``merged`` are ticket products.  ``confidence`` is the share of the product's tickets that hold the other one;
    ``lift`` compares it with the other's share of all tickets.
    """
    k = check_k(k)
    coded = merged.join(product_ids, "product").select("client", "ticket_id", "item_id")
    bought = product_ids.join(merged.groupBy("product").agg(F.count("*").alias("tickets")), "product")
    all_tickets = merged.select("client", "ticket_id").distinct().agg(F.count("*").alias("n")).scalar()
    counted = pair_counts(coded)
    both = F.explode(F.array(F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item_id")), F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item_id"))))
    order = W.partitionBy("item_id").orderBy(F.desc("n_tickets"), "other_item_id")
    best = counted.select(both.alias("pair"), "n_tickets").select("pair.*", "n_tickets").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    other = bought.select(F.col("item_id").alias("other_item_id"), F.col("product").alias("other_product"), F.col("tickets").alias("other_tickets"))
    confidence = F.col("n_tickets") / F.col("tickets")
    return best.join(bought, "item_id").join(other, "other_item_id").select(
        "item_id", "rank", "product", "other_item_id", "other_product", "n_tickets",
        confidence.alias("confidence"), (confidence / (F.col("other_tickets") / all_tickets)).alias("lift"),
    )
