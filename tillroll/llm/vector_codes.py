"""Short codes for vectors: each part is replaced by its nearest entry in a codebook found by Lloyd's rounds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.dual_tree import LEAF_SIZE, Tree, assign_points, entry_sums, tree_order
from tillroll.llm.whole_vectors import finite_vectors, floor_scaled, one_list, vector_runs
from tillroll.sources.tables import stored

#: Vectors that share their trees.
RUN_SIZE = 1 << 14

_RUN_SCHEMA = "vec_id array<long>, label array<string>, orders array<int>, parts array<int>"
_SUMS_SCHEMA = "part int, entry int, place int, total long, used long"


def _plant(batches: Iterable[pa.RecordBatch], scale: int, parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each run of vectors: every part's points in the order of their tree."""
    for table, vectors in vector_runs(batches, scale, RUN_SIZE):
        points = np.split(vectors, parts, axis=1)
        orders = [tree_order(x, LEAF_SIZE) for x in points]
        values = np.concatenate([x[order].ravel() for x, order in zip(points, orders)])
        columns = [table.column("vec_id").combine_chunks(), table.column("label").combine_chunks(), np.concatenate(orders).astype(np.int32), values.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([one_list(x) for x in columns], ["vec_id", "label", "orders", "parts"])


def _trees(batch: pa.RecordBatch, row: int, parts: int) -> Iterator[Tree]:
    values = batch.column("parts")[row].values.to_numpy().astype(np.int64)
    for points in np.split(values, parts):
        yield Tree(points.reshape(len(batch.column("vec_id")[row].values), -1), LEAF_SIZE)


def _sum_entries(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    sums, used = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            for part, tree in enumerate(_trees(batch, row, len(codebooks))):
                more, counts = entry_sums(tree, codebooks[part])
                sums[part] += more
                used[part] += counts
    part, entry = np.nonzero(used)
    width = codebooks.shape[2]
    columns = [np.repeat(part.astype(np.int32), width), np.repeat(entry.astype(np.int32), width), np.tile(np.arange(width, dtype=np.int32), len(part))]
    columns += [sums[part, entry].ravel(), np.repeat(used[part, entry], width)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "entry", "place", "total", "used"])


def _write_codes(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = len(codebooks)
    for batch in batches:
        for row in range(batch.num_rows):
            ids, labels = batch.column("vec_id")[row].values, batch.column("label")[row].values
            codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
            orders = batch.column("orders")[row].values.to_numpy().reshape(parts, -1)
            for part, tree in enumerate(_trees(batch, row, parts)):
                chosen, apart = assign_points(tree, codebooks[part])
                codes[orders[part], part] = chosen
                error[orders[part]] += apart
            digits = codes.tobytes().hex()
            written = [digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(written, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])


def compress_vectors(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Each vector as `parts` bytes: the numbers of the codebook entries nearest to its parts.

    Vectors that are null, empty, or hold a null or non-finite component are left out, as are those of another
    length than the vector of smallest vec_id. Component x counts as floor(scale * x). The codebook of each part
    begins with that part of the `entries` (at most 256) vectors of smallest vec_id. Each round moves every
    entry that is nearest to some parts (squared distance, ties to the smaller number) to the floor of their
    mean. All sums are whole numbers, so the order of rows and the number of tasks change nothing.

    Returns vec_id, code (two hex digits a part), error (squared distance), label_error (errors summed over
    equal labels, null being one) and codebooks_sha256. The trees over parts are built and stored once; those
    over entries are built anew each round.
    """
    spark = embeddings.sparkSession
    if not 1 <= entries <= 256:
        raise ValueError(f"entries must be from 1 to 256, got {entries!r}")
    vectors = finite_vectors(embeddings).where(F.size("embedding") > 0)
    first = vectors.orderBy("vec_id", "embedding").limit(entries)
    chosen = [x.embedding for x in first.collect()]
    if not chosen:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    dimensions = len(chosen[0])
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("embedding") == dimensions)
    if any(len(x) != dimensions for x in chosen):
        chosen = [x.embedding for x in vectors.orderBy("vec_id", "embedding").limit(entries).collect()]
    codebooks = np.stack(np.split(floor_scaled(chosen, scale), parts, axis=1))
    runs = stored(vectors.mapInArrow(partial(_plant, scale=scale, parts=parts), _RUN_SCHEMA), "vector_codes")
    for _ in range(rounds):
        sums = runs.mapInArrow(partial(_sum_entries, codebooks=codebooks), _SUMS_SCHEMA)
        moved = codebooks.copy()
        for x in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("used").alias("used")).collect():
            moved[x.part, x.entry, x.place] = x.total // x.used
        codebooks = moved
    coded = stored(runs.mapInArrow(partial(_write_codes, codebooks=codebooks), "vec_id long, label string, code string, error long"), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
