"""Consecutive ids for the distinct values of a key, in ascending key order.

A window with ``orderBy`` and no partition would number every value in one
task.  Here the values are range-partitioned and sorted within each partition,
each row takes its position inside its partition, and a table with one row per
partition supplies the count of values before it.  That table has at most
``spark.sql.shuffle.partitions`` rows, so broadcasting it is always safe.

Range bounds come from sampling, which may differ if a stage is recomputed, so
the numbered partitions are checkpointed to the shared checkpoint folder before
the offsets are taken: both sides then read the same rows, and a lost executor
re-reads the checkpoint instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def dense_ids(keys: DataFrame, key: str, start: int, id_col: str, partitions: int | None = None) -> DataFrame:
    """``(key, id_col)`` for each distinct non-null ``key``: ``start``, ``start + 1``, ... in key order.

    String keys are ordered by their UTF-8 bytes (Spark's binary collation).
    """
    spark = keys.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = (
        distinct.repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .select(key, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return numbered.join(F.broadcast(offsets), "_part").select(
        key, (F.lit(start) + F.col("_before") + F.col("_pos") - F.col("_first")).cast("int").alias(id_col)
    )
