"""Fixity audit of archived records: replicas are compared by trees of hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored


#: A leaf covers 2**LEAF_BITS bytes of a file and every level above it 2**FAN_BITS nodes of the level below.
LEAF_BITS = 16
FAN_BITS = 4
#: Levels above the leaves; the topmost node covers 2**40 bytes of a file.
LEVELS = 6


def _fold(children: DataFrame, node: str) -> DataFrame:
    """One hash for each node from its children's hashes in offset order; a node has a bounded number of children."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "hash")))
    return children.groupBy("file", F.expr(node).alias("node")).agg(F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["place"], x["hash"])), "|"), 256).alias("hash"))


def hash_records(records: DataFrame) -> DataFrame:
    """(file, place, length, hash) of every record; `place` is its offset. A null payload hashes as no bytes."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    return records.select(F.col("file").cast("string").alias("file"), F.col("offset").cast("long").alias("place"), F.octet_length(payload).cast("long").alias("length"), F.sha2(payload, 256).alias("hash"))


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """Nodes (file, node, hash) of each level, leaves first. Node n of a level covers the nth range of offsets."""
    levels = [stored(_fold(hashes, f"shiftright(place, {LEAF_BITS})"), "fixity")]
    for _ in range(LEVELS):
        below = levels[-1].select("file", F.col("node").alias("place"), "hash")
        levels.append(_fold(below, f"shiftright(place, {FAN_BITS})"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    a, b = ours.alias("a"), theirs.alias("b")
    return a.join(b, [F.col(f"a.{x}") == F.col(f"b.{x}") for x in keys], "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas of an archive: file, offset, both lengths and hashes, and the fault.

    Each replica has rows of file, offset and payload, with one record at an offset; other columns are not read.
    The fault is `missing` (only the first replica has the record), `extra` (only the second) or `altered`.
    Equal replicas, also two empty ones, give no rows.

    Records are hashed where they lie. Trees over ranges of offsets are compared from their tops, and only
    ranges below a mismatch are looked at, so what is shuffled after the hashing is small for sound replicas.
    """
    hashes = [stored(hash_records(x).where("file is not null and place is not null"), "fixity") for x in (first, second)]
    trees = [hash_tree(x) for x in hashes]
    suspects = None
    for ours, theirs in reversed(list(zip(*trees))):
        if suspects is not None:
            under = suspects.select("file", F.explode(F.sequence(F.shiftleft("node", FAN_BITS), F.shiftleft(F.col("node") + 1, FAN_BITS) - 1)).alias("node"))
            ours, theirs = (x.join(under, ["file", "node"], "left_semi") for x in (ours, theirs))
        unequal = _differing(ours, theirs, ["file", "node"])
        suspects = stored(unequal.select(*[F.coalesce(f"a.{x}", f"b.{x}").alias(x) for x in ("file", "node")]), "fixity")
    ours, theirs = (
        x.withColumn("node", F.shiftright("place", LEAF_BITS)).join(suspects, ["file", "node"], "left_semi") for x in hashes
    )
    fault = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("altered")
    return _differing(ours, theirs, ["file", "place"]).select(
        F.coalesce("a.file", "b.file").alias("file"),
        F.coalesce("a.place", "b.place").alias("offset"),
        F.col("a.length").alias("first_length"),
        F.col("b.length").alias("second_length"),
        F.col("a.hash").alias("first_hash"),
        F.col("b.hash").alias("second_hash"),
        fault.alias("fault"),
    )
