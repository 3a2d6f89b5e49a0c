"""Cleaning tickets: days, the date window, anonymous tickets, junk items and basket lines.

Inputs are either the exported ``baskets`` (raw columns ``_id`` and ``date``) or
clean ``tickets`` (``ticket_id`` and ``day``).  Every step is a narrow
transformation - no shuffle - except ``fill_null_clients``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import JUNK_ITEM_NAME, normalize_product_name, ticket_day
from tillroll.params import Window

LINE_COLUMNS = ["seq", "pos", "client", "ticket_id", "product", "units", "amount", "day", "mall"]


def item_fields(x: Column) -> Column:
    """An item reduced to name, units and amount; a null element stays null."""
    return F.when(x.isNotNull(), F.struct(x["name"].alias("name"), x["units"].alias("units"), x["amount"].alias("amount")))


def usable_item(x: Column) -> Column:
    """An item that can be counted: present, named (not the junk marker), with units and amount."""
    return (
        x.isNotNull()
        & x["name"].isNotNull()
        & (x["name"] != F.lit(JUNK_ITEM_NAME))
        & x["units"].isNotNull()
        & x["amount"].isNotNull()
    )


def drop_noise_fields(baskets: DataFrame) -> DataFrame:
    """Baskets without the noise fields ``n_a_data``, ``DtoMV`` and the items' ``a_data``."""
    return baskets.select(
        "seq", "_id", "mall", "date", "client",
        F.transform("items", item_fields).alias("items"),
        "exported_at",
    )


def raw_date_in_window(window: Window, date: str = "date") -> Column:
    """A predicate on the written timestamp text that Parquet can use to skip row groups.

    A ticket whose first ten characters are a day inside the window always sorts
    between the window's first day and the day after it, so this test is implied
    by the exact day test and only prunes.
    """
    from_start = F.col(date) >= F.lit(window.start.isoformat())
    return from_start if window.after_end is None else from_start & (F.col(date) < F.lit(window.after_end.isoformat()))


def day_in_window(window: Window, day: str = "day") -> Column:
    return F.col(day).between(F.lit(window.start), F.lit(window.end))


def basket_tickets(baskets: DataFrame, window: Window | None = None) -> DataFrame:
    """Baskets as typed tickets (seq, ticket_id, mall, day, client, items), optionally windowed.

    The window is tested on the written day; the raw text predicate is added
    first so that the scan can skip data outside the window.
    """
    source = baskets.where(raw_date_in_window(window)) if window is not None else baskets
    tickets = source.select(
        "seq",
        F.col("_id").alias("ticket_id"),
        "mall",
        ticket_day("date").alias("day"),
        "client",
        F.transform("items", item_fields).alias("items"),
    )
    return tickets.where(day_in_window(window)) if window is not None else tickets


def in_window(tickets: DataFrame, window: Window) -> DataFrame:
    """Tickets with a ``day`` column restricted to the window (partition pruning on stored tickets)."""
    return tickets.where(day_in_window(window))


def date_window(baskets: DataFrame, window: Window) -> DataFrame:
    """Every basket dated inside the window, whatever its client or items."""
    return basket_tickets(baskets, window).select("seq", "ticket_id", "day")


def drop_anonymous_tickets(tickets: DataFrame) -> DataFrame:
    """Whole tickets without a client are removed with all their items."""
    return tickets.where(F.col("client").isNotNull())


def clean_items(items: Column) -> Column:
    """Keep, in order, the items that are present, named (not junk) and have units and amount."""
    return F.transform(F.filter(items, usable_item), item_fields)


def drop_junk_items(tickets: DataFrame) -> DataFrame:
    """Tickets whose baskets keep only usable items; zero units stay, a null basket stays null."""
    return tickets.withColumn("items", clean_items(F.col("items")))


def explode_items(tickets: DataFrame) -> DataFrame:
    """One row per present basket element, with its 1-based position and its ticket's fields."""
    exploded = tickets.select(
        "seq", "ticket_id", "mall", "day", "client", F.posexplode("items").alias("p", "item")
    ).where(F.col("item").isNotNull())
    return exploded.select(
        "seq",
        (F.col("p") + 1).cast("int").alias("pos"),
        "ticket_id",
        "mall",
        "day",
        "client",
        F.col("item.name").alias("name"),
        F.col("item.units").alias("units"),
        F.col("item.amount").alias("amount"),
    )


def drop_zero_units(lines: DataFrame) -> DataFrame:
    """Lines with units exactly zero (or unknown) are removed; returns stay and net out later."""
    return lines.where(F.col("units").isNotNull() & (F.col("units") != 0))


def ticket_lines(tickets: DataFrame) -> DataFrame:
    """Clean purchase lines of tickets: usable items with non-zero units and a normalized product."""
    lines = explode_items(tickets).where(
        F.col("name").isNotNull()
        & (F.col("name") != F.lit(JUNK_ITEM_NAME))
        & F.col("amount").isNotNull()
    )
    return drop_zero_units(lines).select(
        "seq", "pos", "client", "ticket_id",
        normalize_product_name("name").alias("product"),
        "units", "amount", "day", "mall",
    )


def item_leaves(items: str = "items") -> Column:
    """Baskets as an array of (name, units, amount) built from the three leaf arrays.

    Referencing the leaves lets Parquet skip every other item field (nested
    column pruning); a null element becomes a struct of nulls, which the line
    rules drop like any item without a name.
    """
    return F.arrays_zip(
        F.col(f"{items}.name").alias("name"), F.col(f"{items}.units").alias("units"), F.col(f"{items}.amount").alias("amount")
    )


def window_lines(baskets: DataFrame, window: Window) -> DataFrame:
    """The cleaned purchase lines of the window: known clients, no junk, no zero units."""
    known = baskets.where(raw_date_in_window(window) & F.col("client").isNotNull())
    tickets = known.select(
        "seq", F.col("_id").alias("ticket_id"), "mall", ticket_day("date").alias("day"), "client",
        item_leaves().alias("items"),
    ).where(day_in_window(window))
    return ticket_lines(tickets)


def client_tickets(baskets: DataFrame, client: int, window: Window) -> DataFrame:
    """One client's tickets in the window; the client is matched by equality only."""
    tickets = basket_tickets(baskets.where(F.col("client") == F.lit(client).cast("bigint")), window)
    return tickets.select("seq", "ticket_id", "day", "mall", "items")


def fill_null_clients(baskets: DataFrame, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Give each anonymous ticket the last known client before it in ``seq`` order.

    ``seq`` is cut into fixed ranges; each range is filled by a window sorted
    within that range only, so no task holds more than ``rows_per_bucket`` rows.
    The last known client of every earlier range is then carried forward
    through a table with one row per range.  Leading anonymous tickets stay
    anonymous.  Returns seq, client, filled and the rest of the basket columns.
    """
    bucket = F.floor(F.col("seq") / F.lit(rows_per_bucket)).alias("_bucket")
    rows = baskets.select("*", bucket)
    before = W.partitionBy("_bucket").orderBy("seq").rowsBetween(W.unboundedPreceding, -1)
    filled_inside = rows.withColumn("_inside", F.last("client", ignorenulls=True).over(before))
    ends = rows.groupBy("_bucket").agg(
        F.max_by("client", F.when(F.col("client").isNotNull(), F.col("seq"))).alias("_last")
    )
    earlier = W.orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    carried = ends.select("_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = filled_inside.join(carried, "_bucket")
    known = F.coalesce(F.col("client"), F.col("_inside"), F.col("_carry"))
    return joined.select(
        *[c for c in baskets.columns if c != "client"],
        known.alias("client"),
        (F.col("client").isNull() & known.isNotNull()).alias("filled"),
    )
