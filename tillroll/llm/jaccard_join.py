"""Exact Jaccard join of texts on word shingles, as a metric-space join over pivot regions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from tillroll.llm.components import connected_components
from tillroll.llm.pieces import free_tables, runs, text_runs
from tillroll.llm.shingles import text_shingles
from tillroll.sources.tables import stored

#: Shingles are counted in this many groups; a fixed number, so the counts can be sent to every task.
COUNT_GROUPS = 1 << 16
#: Bits of the filters sent to every task (8 MB). Fuller filters let more rows pass; they never drop a match.
FILTER_BITS = 1 << 26
#: Documents compared in one task at a time; larger regions are split into parts of about this size.
PART_SIZE = 256
#: Bytes of text hashed at a time, which takes about 50 times as much memory.
_HASHED_SIZE = 1 << 18

_SURVEY_SCHEMA = "doc_id long, n_shingles long, high long, low long, sketch binary, count_group int, n_found long"
_COMPARED_SCHEMA = "region long, part long, doc_id long, root long, shell int, near_pivot boolean"


def _shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    for a, b in runs([len(x) for x in texts], _HASHED_SIZE):
        yield from map(np.unique, text_shingles(texts[a:b], width))


def _groups(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - 16)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each shingle or more, set where an odd number of shingles fall.

    Two sets differ in at least as many shingles as their sketches do in bits. A longer sketch is
    shortened to 64-bit words by XOR of its pieces.
    """
    bits = max(64, 1 << (max(len(shingles), 1) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _survey_batches(batches, width: int):
    """A row for each document, then the task's number of shingles in each group."""
    free_tables()
    counts = np.zeros(COUNT_GROUPS, np.int64)
    types = {"count_group": pa.int32(), "sketch": pa.binary()}
    schema = pa.schema([(x, types.get(x, pa.int64())) for x in ("doc_id", "n_shingles", "high", "low", "sketch", "count_group", "n_found")])
    for batch, texts in text_runs(batches):
        rows, sketches = [], []
        for found in _shingle_sets(texts, width):
            sketches.append(_sketch(found))
            counts += np.bincount(_groups(found), minlength=COUNT_GROUPS) if len(found) > COUNT_GROUPS else 0
            if len(found) <= COUNT_GROUPS:
                np.add.at(counts, _groups(found), 1)
            rows.append((len(found), found.sum(dtype=np.uint64).astype(np.int64), np.bitwise_xor.reduce(found * (found | np.uint64(1)), initial=np.uint64(0)).astype(np.int64)))
        columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(sketches, pa.binary()), pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64())], schema=schema)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64())] * 4 + [pa.nulls(len(used), pa.binary()), pa.array(used.astype(np.int32)), pa.array(counts[used])], schema=schema)


def _rare_batches(batches, counts, width: int, percent: int):
    free_tables()
    order = counts.value
    for batch, texts in text_runs(batches):
        ids, made, owners = batch.column("doc_id").to_numpy(zero_copy_only=False), [], []
        for doc_id, found in zip(ids, _shingle_sets(texts, width)):
            if len(found):
                # Two sets that overlap in `percent` share one of their first shingles in any common order.
                needed = len(found) - -(-percent * len(found) // 100) + 1
                rare = found[np.lexsort((found, order[_groups(found)]))[:needed]]
                made.append((rare >> np.uint64(16)).astype(np.int64))
                owners.append(np.full(len(rare), doc_id, np.int64))
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (made, owners)]
        yield pa.RecordBatch.from_arrays(columns, ["shingle", "doc_id"])


def _bit(column: str):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(FILTER_BITS))


def _filter_batches(batches, bits, likely: bool, then: Callable):
    free_tables()
    marked = bits.value
    for batch in batches:
        bit = batch.column("_bit").to_numpy(zero_copy_only=False)
        yield then(batch.drop_columns("_bit").filter(pa.array((marked[bit >> 3] >> (bit & 7) & 1).astype(bool) == likely)))


def _as_is(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch


def split_by_keys(
    df: DataFrame, column: str, keys: DataFrame, then: Callable = _as_is, schema: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows of `df` whose `column` may be among the `keys`, and the rows whose `column` is surely not.

    A join with the keys needs the first only, which spares a shuffle most rows. `column` must not be null.
    `then` turns batches of both into rows of `schema` in the same Python worker.
    """
    bits = keys.select(_bit(column).alias("_bit"))
    pages = bits.groupBy(F.shiftright("_bit", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("_bit").bitwiseAND(F.lit(32767))).alias("bits"))
    allowed = np.zeros(FILTER_BITS // 8, np.uint8)
    for page in pages.toLocalIterator():
        allowed[page.page * 4096 : (page.page + 1) * 4096] = np.frombuffer(page.bits, np.uint8)
    sent = df.sparkSession.sparkContext.broadcast(allowed)
    marked = df.withColumn("_bit", _bit(column))
    return tuple(marked.mapInArrow(partial(_filter_batches, bits=sent, likely=x, then=then), schema or df.schema) for x in (True, False))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of a bounded number of sorted sets."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), counts > 1
    column = np.cumsum(common) - 1
    kept = common[place]
    owner, place = owner[kept], column[place[kept]]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[a:b], place[a:b] - start] = 1
        shared += (block @ block.T).astype(np.int64)
    shared[np.diag_indices(len(sets))] = sizes
    return shared


def _compare_part(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each document of one part: the smallest document it is linked to, its distance shell, and whether it reaches the pivot.

    Documents come in the order of their ids, and the pivot has the smallest.
    """
    shared = overlaps(sets)
    sizes = shared.diagonal()
    union = sizes[:, None] + sizes[None, :] - shared
    linked = (100 * shared >= percent * union) & (union > 0)
    root = ids.copy()
    while True:
        lower = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
        if (lower >= root).all():
            break
        root = np.minimum(root, lower)
    # Whole numbers: a shell is as wide as the greatest distance of a link.
    shell = 100 * (union[0] - shared[0]) // np.maximum((100 - percent) * union[0], 1)
    return root, shell, root == root[0]


def _whole_parts(batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by region and part, with the places where parts begin; a part that ends with a batch waits for the next."""

    def starts(table: pa.Table) -> np.ndarray:
        region, part = table.column("region").to_numpy(), table.column("part").to_numpy()
        return np.flatnonzero(np.concatenate([[True], (region[1:] != region[:-1]) | (part[1:] != part[:-1])]))

    held: pa.Table | None = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            *whole, last = starts(held)
            if whole:
                yield held.slice(0, last), np.array([*whole, last])
                held = held.slice(last)
    if held is not None:
        yield held, np.array([*starts(held), held.num_rows])


def _compare_batches(batches, width: int, percent: int):
    schema = pa.schema([("region", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("root", pa.int64()), ("shell", pa.int32()), ("near_pivot", pa.bool_())])
    free_tables()
    unpack = ZstdDecompressor()
    for table, bounds in _whole_parts(batches):
        region, part, ids = (table.column(x).to_numpy() for x in ("region", "part", "doc_id"))
        packed, made = table.column("packed").to_pylist(), []
        for a, b in zip(bounds[:-1], bounds[1:]):
            made.append(_compare_part(ids[a:b], list(_shingle_sets([unpack.decompress(x) for x in packed[a:b]], width)), percent))
        root, shell, near = (np.concatenate(x) for x in zip(*made))
        yield pa.RecordBatch.from_arrays([pa.array(region), pa.array(part), pa.array(ids), pa.array(root), pa.array(shell.astype(np.int32)), pa.array(near)], schema=schema)


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether each of a bounded number of sets may overlap in `percent` with another, judged by sizes and sketches.

    False is certain. Sets of sizes a and b are linked only if they differ in at most
    (a + b) * (100 - percent) / (100 + percent) shingles.
    """
    words = np.array([len(x) // 8 for x in sketches])
    found = np.zeros(len(sketches), bool)
    for count in np.unique(words):
        own = words == count
        near = np.flatnonzero((words >= count) & (sizes * percent <= 100 * sizes[own].max()))
        if len(near) < 2:
            continue
        table = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, count)) for i in near])
        for row in np.flatnonzero(own[near]):
            apart = np.bitwise_count(table ^ table[row]).sum(1, dtype=np.int64)
            linked = apart * (100 + percent) <= (sizes[near] + sizes[near[row]]) * (100 - percent)
            linked[row] = False
            found[near[linked]] = True
            found[near[row]] |= linked.any()
    return found


def _may_link_batches(batches, percent: int):
    for table, bounds in _whole_parts(batches):
        sizes, sketches = table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist()
        found = np.concatenate([may_link(sizes[a:b], sketches[a:b], percent) for a, b in zip(bounds[:-1], bounds[1:])])
        columns = [table.column(x).combine_chunks() for x in ("region", "doc_id")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], ["region", "doc_id", "may_link"])


def _with_company(regions: DataFrame, survey: DataFrame, percent: int) -> DataFrame:
    """The rows of `regions` whose document may be linked to another of its region.

    Sketches are a small part of the texts, so this spares most texts their way to the regions. A document
    without company in its part of a large region is held against all other parts too.
    """
    sketches = survey.where("n_shingles > 0").select("doc_id", "n_shingles", "sketch")

    def judged(members: DataFrame) -> DataFrame:
        rows = members.join(sketches, "doc_id").select("region", "part", "doc_id", "n_shingles", "sketch")
        placed = rows.repartition("region", "part").sortWithinPartitions("region", "part")
        return stored(placed.mapInArrow(partial(_may_link_batches, percent=percent), "region long, doc_id long, may_link boolean"), "jaccard_join")

    parts = regions.groupBy("region").agg(F.ceil(F.count("*") / PART_SIZE).alias("parts"))
    members = regions.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    first = judged(members)
    found = first.where("may_link").select("region", "doc_id")
    alone = first.where("not may_link").join(parts.where("parts > 1"), "region")
    if alone.isEmpty():
        return found
    chunks = alone.groupBy("region").agg(F.ceil(F.count("*") / PART_SIZE).alias("chunks"))
    place = (F.col("chunk") * (1 << 31) + F.col("part")).alias("part")
    hosts = members.join(chunks, "region").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    guests = (
        alone.join(chunks, "region")
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where(F.col("part") != F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    )
    again = judged(hosts.select("region", place, "doc_id").union(guests.select("region", place, "doc_id")))
    return found.union(again.where("may_link").select("region", "doc_id")).distinct()


def _packed(batch: pa.RecordBatch) -> pa.RecordBatch:
    pack = ZstdCompressor().compress
    texts = pa.array([pack(x.as_buffer()) for x in batch.column("text").cast(pa.binary())], pa.binary())
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "packed"])


def _compare(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare all documents of each (region, part) with one another."""
    packed, _ = split_by_keys(docs, "doc_id", members, _packed, "doc_id long, packed binary")
    rows = members.join(packed, "doc_id").select("region", "part", "doc_id", "packed")
    sorted_rows = rows.repartition("region", "part").sortWithinPartitions("region", "part", "doc_id")
    return stored(sorted_rows.mapInArrow(partial(_compare_batches, width=width, percent=percent), _COMPARED_SCHEMA), "jaccard_join")


def _regions(docs: DataFrame, survey: DataFrame, width: int, percent: int) -> DataFrame:
    """(region, doc_id): each document in the region of every pivot it may lie near, one document for each set."""
    counts = np.zeros(COUNT_GROUPS, np.int64)
    found = survey.where("count_group is not null").groupBy("count_group").agg(F.sum("n_found").alias("n")).toArrow()
    counts[found.column("count_group").to_numpy()] = found.column("n").to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(counts)
    rare = stored(docs.mapInArrow(partial(_rare_batches, counts=sent, width=width, percent=percent), "shingle long, doc_id long"), "jaccard_join")
    pivots = rare.groupBy("shingle").agg(F.min("doc_id").alias("region"), F.max("doc_id").alias("_last")).where("region < _last").drop("_last")
    pivots = stored(pivots, "jaccard_join")
    likely, _ = split_by_keys(rare, "shingle", pivots)
    near = likely.join(pivots, "shingle").select("region", "doc_id").distinct()
    firsts = survey.where("n_shingles > 0").groupBy("n_shingles", "high", "low").agg(F.min("doc_id").alias("doc_id"))
    # Sizes of linked sets differ by one step at most; a document alone with its size in a region has no link there.
    size = F.floor(F.log("n_shingles") / math.log(100 / percent)).cast("int") if percent < 100 else F.col("n_shingles")
    sized = stored(near.join(firsts, "doc_id").select("region", "doc_id", size.alias("size")), "jaccard_join")
    counts = sized.groupBy("region", "size").count()
    around = counts.select("region", F.explode(F.array(*[F.col("size") + k for k in (-1, 0, 1)])).alias("size"), "count")
    company = around.groupBy("region", "size").agg(F.sum("count").alias("count")).where("count > 1")
    return _with_company(stored(sized.join(company, ["region", "size"], "left_semi").select("region", "doc_id"), "jaccard_join"), survey, percent)


def jaccard_classes(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of `width`-word shingles overlap in `percent` of their union or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for each document.
    Links are exact. A null or empty text has no shingles and no links; fewer words than `width` make one
    shingle. doc_id must be unique and not null; other columns are not read.

    Jaccard distance is a metric, but texts that share no shingle all lie at distance 1, so pivots are taken
    where texts meet: for each of a document's rarest shingles, the smallest document that has it too. Two
    linked documents share such a shingle and so fall into the region of one pivot, where all are compared.
    Documents whose sketches rule out every link in a region leave it before texts are sent there.
    Regions beyond PART_SIZE are cut into parts, each with the pivot. Documents that reach the pivot there
    are in its class. Each of the others is compared with the rest of the region too, in the distance shells
    around the pivot in which the triangle inequality allows a link.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")).where("doc_id is not null")
    survey = stored(docs.mapInArrow(partial(_survey_batches, width=width), _SURVEY_SCHEMA), "jaccard_join")
    regions = stored(_regions(docs, survey, width, percent), "jaccard_join")
    parts = regions.groupBy("region").agg(F.ceil(F.count("*") / PART_SIZE).alias("parts"), F.min("doc_id").alias("pivot"))
    sized = regions.join(parts, "region")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    pivots = parts.select("region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("pivot").alias("doc_id"))
    members = sized.where("doc_id != pivot").select("region", part.alias("part"), "doc_id").union(pivots.select("region", "part", "doc_id"))
    compared = _compare(docs, members, width, percent)
    edges = compared.select("doc_id", "root")

    large = compared.join(parts.where("parts > 1"), "region").where("doc_id != pivot")
    apart = large.where("not near_pivot")
    if not apart.isEmpty():
        chunks = apart.groupBy("region").agg(F.ceil(F.count("*") / PART_SIZE).alias("chunks"))
        place = lambda chunk, shell, at: ((chunk * 1000 + shell) * (1 << 32) + at).cast("long").alias("part")
        held = large.join(chunks, "region").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        sent = (
            apart.join(chunks, "region")
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")))
            .withColumn("shell", F.explode(F.sequence(F.greatest(F.col("shell") - 1, F.lit(0)), F.col("shell") + 1)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        )
        again = [x.select("region", place(F.col("chunk"), F.col("shell"), F.col("part")), "doc_id") for x in (held, sent)]
        edges = edges.union(_compare(docs, again[0].union(again[1]).distinct(), width, percent).select("doc_id", "root"))

    surveyed = survey.where("n_shingles is not null")
    copies = surveyed.where("n_shingles > 0").groupBy("n_shingles", "high", "low").agg(F.min("doc_id").alias("first"))
    classes = connected_components(edges, "doc_id", "root")
    linked = copies.join(classes, copies["first"] == classes["node"], "left").select("n_shingles", "high", "low", F.coalesce("component", "first").alias("component_id"))
    found = surveyed.join(linked, ["n_shingles", "high", "low"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
