"""Client lists: window clients, their 32-bit hashes, dense indexes and hash collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import client_hash
from tillroll.operators.ids import dense_ids


def with_client_hash(clients: DataFrame) -> DataFrame:
    return clients.select("client", client_hash("client").alias("client_hash"))


def distinct_clients(tickets: DataFrame) -> DataFrame:
    """Distinct non-null clients of the given tickets, with their 32-bit hash.

    Taken before any item filter, so a client whose baskets are empty counts.
    The distinct combines map-side, so a shared card costs one row per task.
    """
    return with_client_hash(tickets.select("client").where(F.col("client").isNotNull()).distinct())


def client_index(clients: DataFrame) -> DataFrame:
    """A dense 0-based index in ascending client order; distinct clients never share one."""
    return dense_ids(clients, "client", 0, "client_index")


def client_hash_collisions(clients: DataFrame) -> DataFrame:
    """Clients whose 32-bit hash is shared with another distinct client, with the group size."""
    hashed = with_client_hash(clients.select("client").where(F.col("client").isNotNull()).distinct())
    shared = hashed.groupBy("client_hash").agg(F.count(F.lit(1)).alias("n_clients")).where(F.col("n_clients") > 1)
    return hashed.join(shared, "client_hash").select("client", "client_hash", "n_clients")


def untrained_clients(clients: DataFrame, interactions_df: DataFrame) -> DataFrame:
    """Window clients with no interaction, for whom no recommendation can be trained."""
    return clients.join(interactions_df.select("client"), "client", "left_anti").select("client", "client_hash")


def approx_clients_per_mall(tickets: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct clients per store (null store is its own group), HyperLogLog++.

    With ``relative_error`` 0.01 the 5% tolerance is five standard errors; the
    sketch is merged map-side, so a hot store costs one sketch per task.
    """
    return (
        tickets.where(F.col("client").isNotNull())
        .groupBy("mall")
        .agg(F.approx_count_distinct("client", relative_error).cast("double").alias("n_clients"))
    )


def basket_summary(clients: DataFrame, lines: DataFrame) -> DataFrame:
    """Each client's tickets, lines, units and income; zeros for a client without purchase lines.

    Lines are summed per ticket first, so a card on very many tickets is spread over tasks.
    """
    per_ticket = lines.groupBy("client", "ticket_id").agg(
        F.count("*").alias("n_lines"), F.sum(F.col("units").cast("bigint")).alias("units"), F.sum("amount").alias("income")
    )
    summed = per_ticket.groupBy("client").agg(
        F.count("*").alias("n_tickets"), F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"),
        F.sum("income").cast("decimal(38,2)").alias("income"),
    )
    return clients.select("client").join(summed, "client", "left").fillna(0, ["n_tickets", "n_lines", "units"]).select(
        "client", "n_tickets", "n_lines", "units", F.coalesce("income", F.lit(0)).cast("decimal(38,2)").alias("income")
    )
