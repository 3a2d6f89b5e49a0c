"""Ticket-level jobs over the stored ``baskets`` table: days, windows, items and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import normalize_product_name as product_of, ticket_day as day_of
from tillroll.jobs.basket_sql import PRODUCT_OF_NAME, lines_cte, tickets_sql, window_tickets_sql
from tillroll.operators import catalog as cat
from tillroll.operators import cleaning as cln
from tillroll.params import DEFAULT_DAYS, DEFAULT_END_DATE, Window
from tillroll.sources.tables import read_table

# The loyalty card shared by many shoppers; the default client of single-client jobs.
DEFAULT_CLIENT = 77000000042


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "baskets")


def window_lines(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Clean purchase lines of a trailing window (known clients, no junk, no zero units)."""
    return cln.window_lines(baskets(spark, tables_dir), Window.of(end_date, days))


WINDOW_LINES_SQL = "WITH " + lines_cte() + "\nSELECT * FROM lines"


def date_window(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Tickets whose written day lies in the window, whatever their client or items."""
    return cln.date_window(baskets(spark, tables_dir), Window.of(end_date, days))


DATE_WINDOW_SQL = window_tickets_sql("SELECT seq, ticket_id, day FROM window_tickets")


def drop_anonymous_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that carry a client; anonymous ones are dropped whole."""
    b = baskets(spark, tables_dir)
    return cln.drop_anonymous_tickets(b).select("seq", F.col("_id").alias("ticket_id"), "client")


DROP_ANONYMOUS_TICKETS_SQL = "SELECT seq, _id AS ticket_id, client FROM baskets WHERE client IS NOT NULL"


def drop_junk_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every basket with only its usable items kept, in order."""
    b = baskets(spark, tables_dir)
    return b.select("seq", cln.clean_items(F.col("items")).alias("items"))


DROP_JUNK_ITEMS_SQL = """SELECT seq,
  list_transform(
    list_filter(items, lambda x: x IS NOT NULL AND x.name IS NOT NULL AND x.name <> 'None'
                                 AND x.units IS NOT NULL AND x.amount IS NOT NULL),
    lambda x: {'name': x.name, 'units': x.units, 'amount': x.amount}) AS items
FROM baskets"""


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per present basket element with its 1-based position and its ticket's fields."""
    return cln.explode_items(cln.basket_tickets(baskets(spark, tables_dir)))


EXPLODE_ITEMS_SQL = tickets_sql(
    """, exploded AS (
  SELECT seq, ticket_id, mall, day, client, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos
  FROM tickets
)
SELECT seq, CAST(pos AS INTEGER) AS pos, ticket_id, mall, day, client,
       item.name AS name, item.units AS units, item.amount AS amount
FROM exploded WHERE item IS NOT NULL"""
)


def drop_zero_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines with known, non-zero units (returns stay)."""
    lines = cln.explode_items(cln.basket_tickets(baskets(spark, tables_dir)))
    return cln.drop_zero_units(lines).select("seq", "pos", "units")


DROP_ZERO_UNITS_SQL = tickets_sql(
    """, exploded AS (
  SELECT seq, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos FROM tickets
)
SELECT seq, CAST(pos AS INTEGER) AS pos, item.units AS units
FROM exploded WHERE item IS NOT NULL AND item.units IS NOT NULL AND item.units <> 0"""
)


def ticket_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's calendar day as written, with no time-zone conversion."""
    return baskets(spark, tables_dir).select("seq", day_of("date").alias("day"))


TICKET_DAY_SQL = tickets_sql("SELECT seq, day FROM tickets")


def normalize_product_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct written item name with the product name it stands for."""
    names = baskets(spark, tables_dir).select(F.explode("items.name").alias("name"))
    distinct = names.where(F.col("name").isNotNull()).distinct()
    return distinct.select("name", product_of("name").alias("product"))


NORMALIZE_PRODUCT_NAME_SQL = (
    "SELECT name, "
    + PRODUCT_OF_NAME.format(name="name")
    + " AS product FROM (SELECT DISTINCT unnest(items).name AS name FROM baskets) WHERE name IS NOT NULL"
)


def drop_noise_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets without the noise fields, every value unchanged."""
    return cln.drop_noise_fields(baskets(spark, tables_dir))


DROP_NOISE_FIELDS_SQL = """SELECT seq, _id, mall, date, client,
  list_transform(items, lambda x: CASE WHEN x IS NULL THEN NULL
                                       ELSE {'name': x.name, 'units': x.units, 'amount': x.amount} END) AS items,
  exported_at
FROM baskets"""


def client_tickets(
    spark: SparkSession,
    tables_dir: str,
    client: int = DEFAULT_CLIENT,
    end_date: str = DEFAULT_END_DATE,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """One client's tickets in the window with day, store and basket."""
    return cln.client_tickets(baskets(spark, tables_dir), client, Window.of(end_date, days))


CLIENT_TICKETS_SQL = window_tickets_sql(
    f"""SELECT seq, ticket_id, day, mall,
  list_transform(items, lambda x: CASE WHEN x IS NULL THEN NULL
                                       ELSE {{'name': x.name, 'units': x.units, 'amount': x.amount}} END) AS items
FROM window_tickets WHERE client = {DEFAULT_CLIENT}"""
)


def unit_price(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each clean line's amount divided by its units, unrounded."""
    return cat.unit_price(window_lines(spark, tables_dir, end_date, days))


UNIT_PRICE_SQL = (
    "WITH " + lines_cte() + "\nSELECT seq, pos, product, CAST(amount AS DOUBLE) / units AS unit_price FROM lines"
)


def fill_null_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymous tickets take the last known client before them in export order."""
    return cln.fill_null_clients(baskets(spark, tables_dir)).select("seq", "client", "filled")


FILL_NULL_CLIENTS_SQL = """SELECT seq,
  coalesce(client, last_value(client IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS client,
  client IS NULL AND last_value(client IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT NULL AS filled
FROM baskets"""
