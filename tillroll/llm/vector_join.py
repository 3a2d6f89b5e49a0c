"""Exact near-duplicate join of embeddings: rotated vectors meet in low-dimensional blocks."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.sources.tables import stored

#: Blocks that a rotated vector is split into.
BLOCKS = 4
#: Vectors compared in one task at a time are at most about twice as many; larger strips are cut into tiles.
TILE_SIZE = 2048
#: Pairs whose exact cosine is taken at a time.
_PAIRS = 1 << 16
#: Room for rounding in the block distances; the cosine itself decides.
_SLACK = 1e-9

_LINK_SCHEMA = "first long, links long, root long"


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task, which spreads a vector's length over all blocks."""
    normal = np.random.Generator(np.random.PCG64(dimensions)).standard_normal((dimensions, dimensions))
    return np.linalg.qr(normal)[0]


def _block_bounds(dimensions: int) -> np.ndarray:
    return np.unique(np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int))


def _budgets(dimensions: int, cosine: float) -> np.ndarray:
    """Each block's share of the greatest squared distance of a link; a linked pair keeps to it in one block at least."""
    return 2 * (1 - cosine) * np.diff(_block_bounds(dimensions)) / dimensions + _SLACK


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # The largest component comes first, so that very small and very large vectors keep a finite length.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _strip_batches(batches, cosine: float):
    for batch in batches:
        strips: list = [None] * batch.num_rows
        sizes = batch.column("dimensions").to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            turned = _unit(_matrix(batch.column("embedding").take(pa.array(rows)))) @ rotation(int(size))
            found = np.floor(turned[:, _block_bounds(size)[:-1]] / np.sqrt(_budgets(size, cosine))).astype(np.int32)
            for row, strip in zip(rows, found):
                strips[row] = strip
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(strips, pa.list_(pa.int32()))], [*batch.schema.names, "strips"])


def _tile_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the tiles `low` and `high` of one strip of one block; each vector gets the sum of its own."""
    batch = table.combine_chunks().to_batches()[0]
    first, copies, guest, tile = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("first", "copies", "guest", "tile"))
    block, low, high = (batch.column(x)[0].as_py() for x in ("block", "low", "high"))
    unit = _unit(_matrix(batch.column("embedding")))
    size = unit.shape[1]
    bounds, budgets, turned = _block_bounds(size), _budgets(size, cosine), unit @ rotation(size)
    part = turned[:, bounds[block] : bounds[block + 1]]
    length = (part * part).sum(1)
    links, pairs = np.zeros(len(first), np.int64), []
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    for start in range(0, len(left), 256):
        rows = left[start : start + 256]
        near = length[rows, None] + length[right] - 2 * part[rows] @ part[right].T <= budgets[block] + 1e-7
        near &= ~(guest[rows, None] & guest[right])
        if low == high:
            near &= rows[:, None] < right
        a, b = np.nonzero(near)
        for k in range(0, len(a), _PAIRS):
            i, j = rows[a[k : k + _PAIRS]], right[b[k : k + _PAIRS]]
            apart = np.add.reduceat((turned[i] - turned[j]) ** 2, bounds[:-1], axis=1)
            # A pair that also meets in an earlier block is counted there.
            counted = (apart[:, block] <= budgets[block]) & ~(apart[:, :block] <= budgets[:block]).any(1)
            counted &= (unit[i] * unit[j]).sum(1) >= cosine
            i, j = i[counted], j[counted]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            pairs.append((i, j))
    root, linked = first.copy(), np.flatnonzero(links)
    while True:
        before = root.copy()
        for i, j in pairs:
            least = np.minimum(root[i], root[j])
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        if (root == before).all():
            break
    return pa.table({"first": first[linked], "links": links[linked], "root": root[linked]})


def vector_classes(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least `cosine`, counted, and the classes they form.

    Returns vec_id, n_links, component_id (the smallest vec_id that links lead to) and kept (true for that
    vector) for each row. vec_id must be unique and not null. A vector without a label, of length zero, null,
    or with a null, infinite or undefined component has no links; so have vectors of different dimensions.

    Unit vectors are turned by one rotation and split into blocks. The squared distance of a linked pair is at
    most 2 - 2 cosine, so in one block it is within that block's share: there the first coordinates differ by
    the root of the share at most, and the pair meets in one strip or in two neighbours. Equal vectors are
    compared once for all. A strip of many vectors is cut into tiles, and pairs of tiles go to tasks of their own.
    """
    columns = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    content = [F.xxhash64("embedding").alias("content"), F.xxhash64(F.lit(1), "embedding").alias("more_content")]
    keys = ["label", "dimensions", "content", "more_content"]
    marked = columns.withColumn("dimensions", F.when(usable, F.size("embedding"))).select("vec_id", "label", "dimensions", *content, "embedding")
    firsts = marked.where("dimensions is not null").groupBy(*keys).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    schema = "label string, dimensions int, first long, copies long, embedding array<double>"
    narrow = firsts.select(F.col("label").cast("string").alias("label"), "dimensions", "first", "copies", "embedding")
    strips = stored(narrow.mapInArrow(partial(_strip_batches, cosine=cosine), schema + ", strips array<int>"), "vector_join")

    at = ["label", "dimensions", "block", "strip"]
    home = strips.select("label", "dimensions", "first", "copies", "embedding", F.posexplode("strips").alias("block", "home"))
    visits = F.explode(F.array(F.struct(F.col("home").alias("strip"), F.lit(False).alias("guest")), F.struct((F.col("home") + 1).alias("strip"), F.lit(True).alias("guest"))))
    placed = home.withColumn("visit", visits).select("label", "dimensions", "block", "visit.strip", "visit.guest", "first", "copies", "embedding")
    tiles = stored(placed.groupBy(*at).agg(F.ceil(F.count("*") / TILE_SIZE).alias("tiles")), "vector_join")
    tiled = (
        placed.join(tiles, at)
        .withColumn("tile", F.pmod(F.xxhash64("first"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, cosine)

    found = stored(tiled.groupBy(*at, "low", "high").applyInArrow(compare, _LINK_SCHEMA), "vector_join")

    counted = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "first", "root").withColumnRenamed("node", "first")
    totals = firsts.drop("embedding").join(counted, "first", "left").join(classes, "first", "left")
    component = F.coalesce("component", "first", "vec_id")
    joined = marked.drop("embedding").join(totals, keys, "left")
    return joined.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
