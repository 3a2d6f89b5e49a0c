"""Tickets exported more than once: one current version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import TICKETS

MERGED_COLUMNS = ["ticket_id", "seq", "mall", "day", "client", "items", "is_new"]


def current_versions(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ticket id: its latest new version by ``seq`` or, without one, its latest existing version.

    A version is taken whole.  Versions without a ticket id are left out.  A ticket exported very often costs one
    version per task in the shuffle.
    """
    columns = [x for x in TICKETS.fieldNames() if x != "ticket_id"]
    both = existing.select(*TICKETS.fieldNames(), F.lit(False).alias("is_new")).union(new.select(*TICKETS.fieldNames(), F.lit(True).alias("is_new")))
    newest = F.max_by(F.struct(*columns, "is_new"), F.struct("is_new", "seq")).alias("version")
    latest = both.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(newest)
    return latest.select("ticket_id", "version.*").select(*MERGED_COLUMNS)
