"""Streaming ingestion of tickets and a live product table, with Structured Streaming.

Every stream reads files as they land, keeps its progress in a checkpoint
folder, and gives the same final tables as the batch jobs:

* ``start_ticket_ingest``: nested baskets → clean tickets, appended by a file
  sink partitioned by day.  The sink's commit log makes each file count once,
  so a stopped query resumes without losing or repeating rows.
* ``start_export_ingest``: raw export records → clean tickets and quarantine.
  Both outputs of a micro-batch are written under that batch's id, replacing
  whatever a failed attempt of the same batch left, so a replay is harmless.
* ``start_item_stats``: sales of each micro-batch are summed per product and
  units and folded into stored totals.  A ticket may come again, whole or in part,
  so a second query keeps the (client, ticket, product) seen so far in Spark's
  state store and counts only new ones.  A batch costs what its own rows and the
  number of products cost.  The product table - with ids that follow name order -
  is worked out from both totals when it is read.

No watermark is used: late rows must be counted whenever they arrive.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import catalog as cat
from tillroll.operators import cleaning as cln
from tillroll.operators import sales as sa
from tillroll.params import Window
from tillroll.plans.product_tables import ProductTables
from tillroll.schemas import TICKETS
from tillroll.sources import export as ex
from tillroll.sources.tables import dealt_by_day

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, path: str, files_per_trigger: int = 64) -> DataFrame:
    """A stream over the files of a stored table (a folder of files, or a single file).

    The schema is taken from the files already there.  A single-file table is
    streamed from its folder with a file-name filter, since a file stream
    needs a folder to watch.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path.rstrip("/"))):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def basket_stream_tickets(baskets: DataFrame) -> DataFrame:
    """Clean tickets of a basket stream: known clients, junk items removed, written day."""
    tickets = cln.drop_anonymous_tickets(cln.basket_tickets(baskets))
    return cln.drop_junk_items(tickets).select(*TICKETS.fieldNames())


def _run(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(path) if path else writer.start()


def start_ticket_ingest(baskets: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the clean tickets of a basket stream to ``out``, partitioned by day."""
    writer = (
        dealt_by_day(basket_stream_tickets(baskets), "seq")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, out)


def start_export_ingest(export: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse a stream of raw records into ``out/tickets`` and ``out/rejects``, once per record."""
    root = out.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ex.parse_records(batch).persist()
        try:
            ex.export_rejects(parsed).write.mode("overwrite").parquet(f"{root}/rejects/{BATCH_COLUMN}={batch_id}")
            accepted = dealt_by_day(ex.clean_tickets(parsed), "seq")
            accepted.write.mode("overwrite").partitionBy("day").parquet(f"{root}/tickets/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    writer = export.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_batched(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written one folder per micro-batch, without the batch column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def read_stream_tickets(spark: SparkSession, out: str) -> DataFrame:
    return read_batched(spark, f"{out.rstrip('/')}/tickets", TICKETS)


REJECTS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("source_file", T.StringType()), T.StructField("record", T.StringType())]
)


def read_stream_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batched(spark, f"{out.rstrip('/')}/rejects", REJECTS)


PARTS_SCHEMA = "product string, units int, amount decimal(28,2), lines bigint"
TICKETS_SCHEMA = "product string, times_purchased bigint"


def _fold(totals: str, schema: str, sums: DataFrame, keys: list[str], batch_id: int) -> None:
    """Adds a batch's sums to the totals of the batch before and stores them with the batch's id.

    Two folders take turns, so the work and the space follow the batch and the number of products, and a batch
    that is run again finds the totals it began with.
    """
    spark = sums.sparkSession
    if batch_id:
        sums = sums.unionByName(spark.read.schema(schema).parquet(f"{totals}/turn={(batch_id - 1) % 2}"))
    added = sums.groupBy(*keys).agg(*[F.sum(x).cast(sums.schema[x].dataType).alias(x) for x in sums.columns if x not in keys])
    added.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{totals}/turn={batch_id % 2}")


def _latest(spark: SparkSession, totals: str, schema: str) -> DataFrame:
    rows = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, turn int").parquet(totals)
    return rows.where(F.col(BATCH_COLUMN) == rows.agg(F.max(BATCH_COLUMN)).scalar()).drop(BATCH_COLUMN, "turn")


@dataclass
class ItemStatsStream:
    """The two queries behind a live product table: sales per product, and tickets that hold it."""

    queries: list[StreamingQuery]

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_item_stats(
    baskets: DataFrame, window: Window, out: str, checkpoint: str, available_now: bool = True
) -> ItemStatsStream:
    """Keep totals in ``out`` from which ``read_item_stats`` gives the window's product table over all rows seen so far."""
    root = out.rstrip("/")
    lines = cln.window_lines(baskets, window)

    def add_sales(batch: DataFrame, batch_id: int) -> None:
        sums = cat.price_parts(batch).select("product", "units", F.col("amount").cast("decimal(28,2)").alias("amount"), "lines")
        _fold(f"{root}/sales", PARTS_SCHEMA, sums, ["product", "units"], batch_id)

    def add_tickets(batch: DataFrame, batch_id: int) -> None:
        _fold(f"{root}/tickets", TICKETS_SCHEMA, batch.groupBy("product").agg(F.count("*").alias("times_purchased")), ["product"], batch_id)

    sales = lines.writeStream.foreachBatch(add_sales).option("checkpointLocation", f"{checkpoint}/sales")
    new = lines.select("client", "ticket_id", "product").dropDuplicates()
    tickets = new.writeStream.foreachBatch(add_tickets).option("checkpointLocation", f"{checkpoint}/tickets")
    return ItemStatsStream([_run(sales, available_now), _run(tickets, available_now)])


def read_item_stats(spark: SparkSession, out: str) -> DataFrame:
    """The product table as of the last finished batches."""
    root = out.rstrip("/")
    tables = ProductTables.from_parts(_latest(spark, f"{root}/sales", PARTS_SCHEMA))
    return sa.item_stats(tables.catalog, tables.income.join(_latest(spark, f"{root}/tickets", TICKETS_SCHEMA), "product"))
