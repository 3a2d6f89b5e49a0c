"""The recommender's saved text layouts and JSON array files.

* Interactions: one line ``client item_id n_tickets`` with single spaces.
* Product dictionary: ``item_id``, five spaces, the product name (which may
  itself hold spaces).
* Tickets as JSON: files that each hold one JSON array of ticket objects.

Readers take a DataFrame with one ``value`` string per line (what
``spark.read.text`` gives) and keep only well-formed lines; parsing is regular
expressions and ``try_cast``, all JVM-side.  Writers overwrite their folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import client_hash
from tillroll.schemas import ITEMS_DDL

# Three signed integers separated by single spaces.
_INTERACTION_LINE = r"^-?[0-9]+ -?[0-9]+ -?[0-9]+\z"
# The id part, the first run of five spaces, and the rest of the line.
_DICTIONARY_LINE = r"(?s)^(.*?) {5}(.*)$"
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# White space as Java's String.trim sees it: every code point up to U+0020.
_EDGE_WHITE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"

DICTIONARY_SEPARATOR = " " * 5

TICKET_JSON_SCHEMA = f"seq bigint, _id bigint, mall int, date string, client bigint, items {ITEMS_DDL}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line."""
    return spark.read.text(path)


def distinct_rows(lines: DataFrame) -> DataFrame:
    """Distinct lines compared exactly, without the empty line and the placeholder ``()``."""
    return lines.select("value").where(~F.col("value").isin("", "()")).distinct()


def read_interactions(lines: DataFrame) -> DataFrame:
    """Typed ``(client, client_hash, item_id, n_tickets)`` from well-formed interaction lines.

    Leading and trailing spaces are ignored; anything else that is not three
    single-space-separated integers in range is skipped.
    """
    text = F.trim(F.col("value"))
    parts = F.split(text, " ")
    typed = lines.where(text.rlike(_INTERACTION_LINE)).select(
        parts.getItem(0).try_cast("bigint").alias("client"),
        parts.getItem(1).try_cast("int").alias("item_id"),
        parts.getItem(2).try_cast("int").alias("n_tickets"),
    )
    valid = typed.where(F.col("client").isNotNull() & F.col("item_id").isNotNull() & F.col("n_tickets").isNotNull())
    return valid.select("client", client_hash("client").alias("client_hash"), "item_id", "n_tickets")


def read_item_dictionary(lines: DataFrame) -> DataFrame:
    """``(item_id, product)`` from dictionary lines; malformed lines are skipped."""
    id_part = F.regexp_extract("value", _DICTIONARY_LINE, 1)
    name_part = F.regexp_extract("value", _DICTIONARY_LINE, 2)
    parsed = lines.where(F.col("value").rlike(_DICTIONARY_LINE)).select(
        F.when(id_part.rlike(_SIGNED_INTEGER), id_part.try_cast("int")).alias("item_id"),
        F.regexp_replace(name_part, _EDGE_WHITE_SPACE, "").alias("product"),
    )
    return parsed.where(F.col("item_id").isNotNull() & (F.col("product") != ""))


def interaction_lines(interactions: DataFrame) -> DataFrame:
    """Interactions in the text layout ``client item_id n_tickets``."""
    return interactions.select(F.concat_ws(" ", "client", "item_id", "n_tickets").alias("value"))


def dictionary_lines(catalog: DataFrame) -> DataFrame:
    """Catalog entries in the text layout ``item_id`` + five spaces + product."""
    return catalog.select(F.concat_ws(DICTIONARY_SEPARATOR, "item_id", "product").alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").text(path)


def read_ticket_json(spark: SparkSession, path: str) -> DataFrame:
    """Tickets from files that each hold one JSON array, read with the ticket schema.

    Noise keys are not in the schema and so are never read; ``_id`` becomes
    ``ticket_id``.  Each file is one JSON document and so one task; keep files
    near the block size.
    """
    tickets = spark.read.schema(TICKET_JSON_SCHEMA).option("multiLine", "true").json(path)
    return tickets.select("seq", F.col("_id").alias("ticket_id"), "mall", "date", "client", "items")
