"""Exact k-means over vectors whose blocks of dimensions are kept as dictionaries of distinct subvectors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.whole_vectors import finite_vectors, floor_scaled, one_list, vector_runs
from tillroll.sources.tables import stored

#: Dimensions of a block. Wider blocks need fewer additions a vector, but repeat less.
BLOCK_WIDTH = 2
#: Vectors that share their dictionaries.
RUN_SIZE = 1 << 15

_CODED_SCHEMA = "vec_id array<long>, codes array<int>, entries array<int>, sizes array<int>"
_SUMS_SCHEMA = "cluster int, place int, total long, vectors long"


def distinct_subvectors(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix and, for each row, which of them it is."""
    codes = np.zeros(len(block), np.int64)
    for column in block.T:
        values, places = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(values) + places, return_index=True, return_inverse=True)
    return block[first], codes


def _encode(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for table, vectors in vector_runs(batches, scale, RUN_SIZE):
        found = [distinct_subvectors(vectors[:, k : k + BLOCK_WIDTH]) for k in range(0, vectors.shape[1], BLOCK_WIDTH)]
        codes = np.concatenate([x for _, x in found]).astype(np.int32)
        entries = np.concatenate([x.ravel() for x, _ in found]).astype(np.int32)
        columns = [table.column("vec_id").combine_chunks(), codes, entries, np.array([len(x) for x, _ in found], np.int32)]
        yield pa.RecordBatch.from_arrays([one_list(x) for x in columns], ["vec_id", "codes", "entries", "sizes"])


def _decoded(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """For each run: its ids, and for each block its first dimension, its distinct subvectors and every vector's code."""
    for batch in batches:
        for k in range(batch.num_rows):
            ids, codes, entries, sizes = (batch.column(x)[k].values for x in ("vec_id", "codes", "entries", "sizes"))
            codes, entries, blocks, start = codes.to_numpy().reshape(-1, len(ids)), entries.to_numpy().astype(np.int64), [], 0
            for block, size in enumerate(sizes.to_pylist()):
                first = block * BLOCK_WIDTH
                width = min(BLOCK_WIDTH, dimensions - first)
                blocks.append((first, entries[start : start + size * width].reshape(size, width), codes[block]))
                start += size * width
            yield ids, blocks


def nearest_centroids(blocks: list[tuple[int, np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vector's nearest centroid (ties: the smaller number) and its squared distance.

    A distinct subvector's distances to all centroids are computed once; a vector adds up those of its codes.
    """
    total = np.zeros((len(blocks[0][2]), len(centroids)), np.int64)
    for first, entries, codes in blocks:
        apart = entries[:, None, :] - centroids[None, :, first : first + entries.shape[1]]
        total += (apart * apart).sum(2)[codes]
    nearest = total.argmin(1)
    return nearest, total[np.arange(len(total)), nearest]


def _sum_clusters(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums and sizes of a task's clusters, from how often each cluster holds each distinct subvector."""
    clusters, dimensions = centroids.shape
    sums, vectors = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
    for _, blocks in _decoded(batches, dimensions):
        nearest, _ = nearest_centroids(blocks, centroids)
        vectors += np.bincount(nearest, minlength=clusters)
        for first, entries, codes in blocks:
            held = np.bincount(nearest * len(entries) + codes, minlength=clusters * len(entries)).reshape(clusters, -1)
            sums[:, first : first + entries.shape[1]] += held @ entries
    used = np.flatnonzero(vectors)
    places = np.tile(np.arange(dimensions, dtype=np.int32), len(used))
    columns = [np.repeat(used.astype(np.int32), dimensions), places, sums[used].ravel(), np.repeat(vectors[used], dimensions)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cluster", "place", "total", "vectors"])


def _assign(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, blocks in _decoded(batches, centroids.shape[1]):
        nearest, distance = nearest_centroids(blocks, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """k-means in whole numbers: the same clusters on any cluster of machines, whatever the order of rows.

    Only vectors of `dimensions` components, none null or non-finite, take part; component x counts as
    floor(scale * x). The first centroids are the vectors whose SHA-256 of "seed:vec_id" is smallest. Each round
    puts every vector to its nearest centroid (ties: the smaller number) and moves each centroid that has
    vectors to the floor of their mean. With fewer vectors than `clusters`, there are as many clusters as vectors.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 (of the final
    centroid's components, joined by commas). Equal vectors share a cluster; repeated rows count each. No
    usable vector gives no rows. Vectors are encoded once; a round reads codes and sends a task's sums on.
    """
    spark = embeddings.sparkSession
    vectors = finite_vectors(embeddings).drop("label").where(F.size("embedding") == dimensions)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = floor_scaled([x.embedding for x in vectors.orderBy(draw, "embedding").limit(clusters).collect()], scale).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    coded = stored(vectors.mapInArrow(partial(_encode, scale=scale), _CODED_SCHEMA), "centroids")
    for _ in range(rounds):
        sums = coded.mapInArrow(partial(_sum_clusters, centroids=centroids), _SUMS_SCHEMA)
        moved = centroids.copy()
        for row in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).collect():
            moved[row.cluster, row.place] = row.total // row.vectors
        centroids = moved
    assigned = stored(coded.mapInArrow(partial(_assign, centroids=centroids), "vec_id long, cluster int, distance long"), "centroids")
    inertia = {x.cluster: x.inertia for x in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(k, x, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k, x in inertia.items()]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
