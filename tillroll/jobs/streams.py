"""Streaming jobs over stored tables: each runs until the files present are consumed.

Outputs and checkpoints live under the shared folder, keyed by input, so a
rerun resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.products import ITEM_STATS_SQL
from tillroll.jobs.sources import BASKET_TICKETS_SQL, INGEST_TICKET_EXPORT_SQL, _source_key, read_tickets
from tillroll.params import DEFAULT_DAYS, DEFAULT_END_DATE, Window
from tillroll.session import output_folder
from tillroll.sources.tables import table_path
from tillroll.streaming import ingest as st


def stream_ticket_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the nested baskets into the clean tickets table; returns the table."""
    folder = output_folder(spark, "stream_ticket_ingest", _source_key(tables_dir))
    source = st.table_stream(spark, table_path(tables_dir, "baskets"))
    st.start_ticket_ingest(source, f"{folder}/tickets", f"{folder}/checkpoint").awaitTermination()
    return read_tickets(spark, f"{folder}/tickets")


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw export into clean tickets and a quarantine; returns the tickets."""
    folder = output_folder(spark, "stream_export_ingest", _source_key(tables_dir))
    source = st.table_stream(spark, table_path(tables_dir, "ticket_export"))
    st.start_export_ingest(source, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return st.read_stream_tickets(spark, f"{folder}/out")


def stream_item_stats(
    spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Keep the window's product table current while baskets stream in; returns the final table."""
    window = Window.of(end_date, days)
    folder = output_folder(spark, "stream_item_stats", f"{_source_key(tables_dir)}/{window.label}")
    source = st.table_stream(spark, table_path(tables_dir, "baskets"))
    st.start_item_stats(source, window, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return st.read_item_stats(spark, f"{folder}/out")


# Reference SQL (DuckDB): the final tables equal the batch results.
STREAM_TICKET_INGEST_SQL = BASKET_TICKETS_SQL

STREAM_EXPORT_INGEST_SQL = INGEST_TICKET_EXPORT_SQL

STREAM_ITEM_STATS_SQL = ITEM_STATS_SQL
