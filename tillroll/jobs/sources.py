"""Jobs over the raw ticket export and the saved text layouts.

``ingest_ticket_export`` is the entry of the raw-export flow: it parses every
record once, writes the clean tickets partitioned by day and the corrupt
records to a quarantine, and later steps read the written tickets, so the
window filter prunes whole day folders.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.basket_sql import TICKETS_CTE, client_hash_sql, product_tables_sql
from tillroll.jobs.products import window_tables
from tillroll.operators.cleaning import basket_tickets, drop_anonymous_tickets, drop_junk_items
from tillroll.operators.versions import MERGED_COLUMNS, current_versions
from tillroll.params import DEFAULT_DAYS, DEFAULT_END_DATE, Window
from tillroll.schemas import TICKETS
from tillroll.session import output_folder
from tillroll.sources import export as ex
from tillroll.sources import text as tx
from tillroll.plans.product_tables import ProductTables
from tillroll.sources.tables import dealt_by_day, read_table


def _source_key(tables_dir: str) -> str:
    """A short stable name for an input folder, so reruns over it overwrite their outputs."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def ticket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_export")


def read_ticket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record as a typed nested ticket, with a flag for records that are not JSON."""
    return ex.read_ticket_export(ticket_export(spark, tables_dir))


def unwrap_typed_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record with its typed literals unwrapped outside quoted text."""
    return ticket_export(spark, tables_dir).select("seq", ex.unwrap_typed_literals("record").alias("text"))


def export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that are not one JSON object, with their position and file."""
    return ex.export_rejects(ex.parse_records(ticket_export(spark, tables_dir)))


def write_ingest(parsed: DataFrame, folder: str) -> DataFrame:
    """Writes the clean tickets and the quarantine in one pass; returns the stored tickets.

    Every record is parsed once: accepted tickets and corrupt records go to
    one table partitioned by ``status`` and then by day, so readers of either
    part prune the other away.  The folder is overwritten, so a rerun
    replaces the previous result.
    """
    spark = parsed.sparkSession
    path = f"{folder.rstrip('/')}/records"
    rows = dealt_by_day(ex.ingest_records(parsed), "seq")
    rows.write.mode("overwrite").partitionBy("status", "day").parquet(path)
    return read_tickets(spark, path)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """A stored tickets table; the day comes from its partition folders.

    A folder written by ``write_ingest`` also holds the quarantine; only its
    accepted part is read.
    """
    if path.rstrip("/").endswith("/records"):
        stored = spark.read.schema(ex.INGEST_RECORDS).parquet(path).where(F.col("status") == ex.ACCEPTED)
        return stored.select(*TICKETS.fieldNames())
    return spark.read.schema(TICKETS).parquet(path).select(*TICKETS.fieldNames())


def read_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine written by ``write_ingest``: seq, source file and record text."""
    stored = spark.read.schema(ex.INGEST_RECORDS).parquet(f"{folder.rstrip('/')}/records")
    return stored.where(F.col("status") == ex.REJECTED).select("seq", "source_file", "record")


def ingest_ticket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw export into a clean tickets table and a quarantine, both written."""
    folder = output_folder(spark, "ingest_ticket_export", _source_key(tables_dir))
    return write_ingest(ex.parse_records(ticket_export(spark, tables_dir)), folder)


def merge_exports(existing: DataFrame, export: DataFrame, folder: str) -> DataFrame:
    """Folds raw export records into existing tickets and writes one current version of each ticket to ``folder``.

    The merged table is written whole, by day, so a ticket's old version goes even if its day has changed.  Corrupt
    records stay in the quarantine of ``ingest``, versions without a ticket id in ``without_id``.
    """
    spark = existing.sparkSession
    new = write_ingest(ex.parse_records(export), f"{folder}/ingest")
    nameless = F.col("ticket_id").isNull()
    existing.where(nameless).unionByName(new.where(nameless)).write.mode("overwrite").parquet(f"{folder}/without_id")
    merged = current_versions(existing, new)
    dealt_by_day(merged, "ticket_id").write.mode("overwrite").partitionBy("day").parquet(f"{folder}/tickets")
    return spark.read.schema(merged.schema).parquet(f"{folder}/tickets").select(*MERGED_COLUMNS)


def merge_ticket_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tickets of the baskets, brought up to date by the raw export: re-exported tickets count once."""
    existing = drop_junk_items(drop_anonymous_tickets(basket_tickets(read_table(spark, tables_dir, "baskets"))))
    folder = output_folder(spark, "merge_ticket_exports", _source_key(tables_dir))
    return merge_exports(existing, ticket_export(spark, tables_dir), folder)


def interaction_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "interaction_text")


def dictionary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_dictionary_text")


def read_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed interactions with the 32-bit client hash from saved text lines."""
    return tx.read_interactions(interaction_text(spark, tables_dir))


def read_item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, product)`` from saved dictionary lines."""
    return tx.read_item_dictionary(dictionary_text(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct saved interaction lines without empty and placeholder lines."""
    return tx.distinct_rows(interaction_text(spark, tables_dir))


def id_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest client and item id among the valid saved interactions."""
    return read_interactions(spark, tables_dir).agg(
        F.min("client").alias("min_client"),
        F.max("client").alias("max_client"),
        F.min("item_id").alias("min_item_id"),
        F.max("item_id").alias("max_item_id"),
    )


def saved_text_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed interactions and dictionary from the text files ``save_text_tables`` wrote."""
    interactions = tx.read_interactions(tx.read_lines(spark, f"{folder}/interactions"))
    return interactions, tx.read_item_dictionary(tx.read_lines(spark, f"{folder}/items"))


def save_text_tables(tables: ProductTables, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes a window's interactions and dictionary in the recommender's text layouts; returns both, read back.

    A product whose name is empty after cleaning has a dictionary line that readers skip; its interactions stay.
    """
    tx.write_lines(tx.interaction_lines(tables.interactions), f"{folder}/interactions")
    tx.write_lines(tx.dictionary_lines(tables.product_ids), f"{folder}/items")
    return saved_text_tables(tables.product_ids.sparkSession, folder)


def write_tables(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Save the window's interactions and dictionary as text, read both back, and return the interactions."""
    window = Window.of(end_date, days)
    tables = window_tables(spark, tables_dir, end_date, days)
    folder = output_folder(spark, "write_tables", f"{_source_key(tables_dir)}/{window.label}")
    return save_text_tables(tables, folder)[0]


# Reference SQL (DuckDB).  The typed-literal rule in RE2 syntax, with \1\2 as the replacement.
_UNWRAP_SQL = (
    "regexp_replace(record, '(\"[^\"\\\\]*(?:\\\\.[^\"\\\\]*)*\")|(?:NumberInt|NumberLong|ISODate)\\(([^()]*)\\)', "
    "'\\1\\2', 'g')"
)

UNWRAP_TYPED_LITERALS_SQL = f"SELECT seq, {_UNWRAP_SQL} AS text FROM ticket_export"

_PARSED_CTE = f"""parsed0 AS (
  SELECT seq, source_file, record, {_UNWRAP_SQL} AS text FROM ticket_export
),
parsed1 AS (
  SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS ok FROM parsed0
),
parsed AS (
  SELECT seq, source_file, record, NOT ok AS corrupt,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(text, '$._id') AS BIGINT) END AS ticket_id,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(text, '$.mall') AS INTEGER) END AS mall,
    CASE WHEN ok THEN json_extract_string(text, '$.date') END AS date,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(text, '$.client') AS BIGINT) END AS client,
    CASE WHEN ok AND json_type(text, '$.items') = 'ARRAY' THEN
      list_transform(CAST(json_extract(text, '$.items') AS JSON[]), lambda e:
        CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE
          {{'name': json_extract_string(e, '$.name'),
           'units': TRY_CAST(json_extract_string(e, '$.units') AS INTEGER),
           'amount': TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18,2))}} END) END AS items
  FROM parsed1
)"""

READ_TICKET_EXPORT_SQL = (
    "WITH " + _PARSED_CTE + "\nSELECT seq, ticket_id, mall, date, client, items, corrupt FROM parsed"
)

EXPORT_REJECTS_SQL = "WITH " + _PARSED_CTE + "\nSELECT seq, source_file, record FROM parsed WHERE corrupt"

INGEST_TICKET_EXPORT_SQL = (
    "WITH "
    + _PARSED_CTE
    + """
SELECT seq, ticket_id, mall,
  CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
  client,
  list_transform(
    list_filter(items, lambda x: x IS NOT NULL AND x.name IS NOT NULL AND x.name <> 'None'
                                 AND x.units IS NOT NULL AND x.amount IS NOT NULL),
    lambda x: {'name': x.name, 'units': x.units, 'amount': x.amount}) AS items
FROM parsed WHERE NOT corrupt AND client IS NOT NULL"""
)

# The same clean tickets from the baskets; a new version wins over an existing one, then the larger seq.
BASKET_TICKETS_SQL = (
    "WITH "
    + TICKETS_CTE
    + """
SELECT seq, ticket_id, mall, day, client,
  list_transform(
    list_filter(items, lambda x: x IS NOT NULL AND x.name IS NOT NULL AND x.name <> 'None'
                                 AND x.units IS NOT NULL AND x.amount IS NOT NULL),
    lambda x: {'name': x.name, 'units': x.units, 'amount': x.amount}) AS items
FROM tickets WHERE client IS NOT NULL"""
)

MERGE_TICKET_EXPORTS_SQL = f"""SELECT ticket_id, seq, mall, day, client, items, is_new FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY is_new DESC, seq DESC) AS place FROM (
    SELECT *, false AS is_new FROM ({BASKET_TICKETS_SQL}) UNION ALL SELECT *, true AS is_new FROM ({INGEST_TICKET_EXPORT_SQL})
  ) WHERE ticket_id IS NOT NULL
) WHERE place = 1"""

_READ_INTERACTIONS_CTE = """read_interactions AS (
  SELECT * FROM (
    SELECT TRY_CAST(split_part(t, ' ', 1) AS BIGINT) AS client,
           TRY_CAST(split_part(t, ' ', 2) AS INTEGER) AS item_id,
           TRY_CAST(split_part(t, ' ', 3) AS INTEGER) AS n_tickets
    FROM (SELECT trim(value, ' ') AS t FROM interaction_text)
    WHERE regexp_full_match(t, '-?[0-9]+ -?[0-9]+ -?[0-9]+')
  ) WHERE client IS NOT NULL AND item_id IS NOT NULL AND n_tickets IS NOT NULL
)"""

READ_INTERACTIONS_SQL = (
    "WITH " + _READ_INTERACTIONS_CTE
    + f"\nSELECT client, {client_hash_sql('client')} AS client_hash, item_id, n_tickets FROM read_interactions"
)

ID_RANGES_SQL = (
    "WITH " + _READ_INTERACTIONS_CTE
    + "\nSELECT MIN(client) AS min_client, MAX(client) AS max_client, "
    "MIN(item_id) AS min_item_id, MAX(item_id) AS max_item_id FROM read_interactions"
)

READ_ITEM_DICTIONARY_SQL = """SELECT item_id, product FROM (
  SELECT CASE WHEN regexp_full_match(id_part, '[+-]?[0-9]+') THEN TRY_CAST(id_part AS INTEGER) END AS item_id,
         regexp_replace(name_part, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS product
  FROM (
    SELECT regexp_extract(value, '^(.*?) {5}(.*)$', 1) AS id_part,
           regexp_extract(value, '^(.*?) {5}(.*)$', 2) AS name_part
    FROM item_dictionary_text WHERE regexp_matches(value, ' {5}')
  )
) WHERE item_id IS NOT NULL AND product <> ''"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT value FROM interaction_text WHERE value NOT IN ('', '()')"

WRITE_TABLES_SQL = product_tables_sql(
    f"SELECT client, {client_hash_sql('client')} AS client_hash, item_id, CAST(n_tickets AS INTEGER) AS n_tickets "
    "FROM interactions"
)
