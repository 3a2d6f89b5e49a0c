"""What clients' purchase times tell: products due to be bought again, and cards that several people use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import ticket_day
from tillroll.operators.cleaning import day_in_window
from tillroll.params import Window, check_k

#: Fewer buying days than this show no habit.
BUYING_DAYS = 3
#: A ticket's time after its day: a time of day to milliseconds, then an offset from UTC.
TIME_PATTERN = r"^.{10}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}[+-]([01][0-9]|2[0-3])[0-5][0-9]$"

_MINUTE = 60_000


def due_products(lines: DataFrame, end: dt.date, ahead: int = 7) -> DataFrame:
    """``(client, product, n_days, last_day, due_day)``: what clients usually buy again in the ``ahead`` days after ``end``.

    A product is due its usual gap after it was last bought: the mean number of days between buying days, halves
    rounded up.  Days on which returns outweigh purchases are no buying days.
    """
    ahead = check_k(ahead, "ahead")
    days = lines.groupBy("client", "product", "day").agg(F.sum(F.col("units").cast("bigint")).alias("units")).where(F.col("units") > 0)
    habits = days.groupBy("client", "product").agg(
        F.count("*").alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    gaps, span = F.col("n_days") - 1, F.datediff("last_day", "first_day")
    gap = F.floor((2 * span + gaps) / (2 * gaps)).cast("int")
    due = habits.where(F.col("n_days") >= BUYING_DAYS).withColumn("due_day", F.date_add("last_day", gap))
    return due.where(F.datediff("due_day", F.lit(end)).between(1, ahead)).select("client", "product", "n_days", "last_day", "due_day")


def ticket_moments(baskets: DataFrame, window: Window) -> DataFrame:
    """``(client, mall, moment)`` of each ticket in the window, ``moment`` in milliseconds since 1970 in UTC.

    Of several versions of a ticket the one with the largest ``seq`` counts.  Tickets without a client, a store or
    a real time are left out.
    """
    version = F.max_by(F.struct("client", "mall", "date"), "seq").alias("version")
    tickets = baskets.groupBy("_id").agg(version).select("version.*").withColumn("day", ticket_day("date"))
    known = tickets.where("client is not null and mall is not null").where(day_in_window(window) & F.col("date").rlike(TIME_PATTERN))

    def digits(start: int, length: int):
        return F.substring("date", start, length).try_cast("bigint")

    offset = (digits(25, 2) * 60 + digits(27, 2)) * F.when(F.substring("date", 24, 1) == "-", -1).otherwise(1)
    minutes = F.unix_date("day").cast("bigint") * 1440 + digits(12, 2) * 60 + digits(15, 2) - offset
    return known.select("client", "mall", (minutes * _MINUTE + digits(18, 2) * 1000 + digits(21, 3)).alias("moment"))


def shared_cards(moments: DataFrame, minutes: int = 30) -> DataFrame:
    """Clients with tickets in different stores at most ``minutes`` apart, and how many of their tickets clash so.

    Time is cut into slots of an hour or more, and each ticket is also shown to the slots within its reach.  So the
    tickets of a card used all the time are compared in many tasks, each of which holds one slot.
    """
    if isinstance(minutes, bool) or not isinstance(minutes, int) or minutes < 0:
        raise ValueError(f"minutes must be an integer of at least 0, got {minutes!r}")
    reach, slot = minutes * _MINUTE, 4 * max(minutes, 15) * _MINUTE
    slot_of = lambda moment: F.floor(moment / slot)
    shown = moments.withColumn("slot", F.explode(F.sequence(slot_of(F.col("moment") - reach), slot_of(F.col("moment") + reach))))
    near = W.partitionBy("client", "slot").orderBy("moment").rangeBetween(-reach, reach)
    clashes = F.min("mall").over(near) != F.max("mall").over(near)
    judged = shown.withColumn("clashes", clashes).where(F.col("slot") == slot_of(F.col("moment")))
    per_store = judged.groupBy("client", "mall").agg(F.count("*").alias("n"), F.count_if("clashes").alias("n_clashing"))
    cards = per_store.groupBy("client").agg(
        F.sum("n").alias("n_tickets"), F.sum("n_clashing").alias("n_clashing"), F.count("*").alias("n_malls")
    )
    return cards.where("n_clashing > 0")
