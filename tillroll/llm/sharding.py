"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered on their own; a shard's rows are never sorted in one task.
PARTS_OF_SHARD = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for `key`; shard k gets a share of keys in proportion to weights[k].

    A score depends on the key, the shard and its weight alone, so a shard added at the end, or a raised
    weight, takes rows only into that shard. A null key is a key like any other. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        # 53 bits of the hash as a number above 0 and below 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((F.lit(float(weight)) / -F.log(unit)).alias("score"), F.lit(shard).alias("shard")))
    return scores[0]["shard"] if len(scores) == 1 else F.greatest(*scores)["shard"]


def number_in_shards(records: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add `slot`, the gapless position from 0 of each row in its shard.

    Rows are numbered within hashed parts of each shard, after the rows of the shard's earlier parts.
    Keys should be unique; rows of equal key are numbered in any order.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(PARTS_OF_SHARD)).cast("int")
    parted = records.withColumn("_part", part)
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy(shard, "_part")
        .agg(F.count("*").alias("_rows"))
        .select(shard, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key))
    numbered = parted.withColumn("_place", place).join(starts, [shard, "_part"])
    return numbered.select(*records.columns, (F.col("_start") + F.col("_place") - 1).alias(slot))
