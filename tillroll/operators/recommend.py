"""Implicit-feedback recommendations: training, scoring and top-n per client.

Training is Spark ML's ALS on ticket counts (Hu, Koren and Volinsky's
confidence model).  Each distinct client is one user through a dense 32-bit
index, so clients whose 32-bit hashes collide are never merged.  Seed and block
counts are fixed, so a rerun on the same data gives the same factors.

Scoring works on plain factor tables ``(client, features)`` and
``(item_id, features)``, whether they come from a fitted model or from storage:

* one client: its vector is a scalar subquery, every item row takes a dot
  product with it, and a bounded top-n (``TakeOrderedAndProject``) picks the
  best; no join at all;
* many clients: blocks of clients meet blocks of items, each block one row.  A
  task scores a pair of blocks with one matrix product and keeps the top n of
  each client, so single client × item pairs never leave the task; the winners
  of all item blocks are then ranked per client.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.operators.clients import client_index
from tillroll.params import check_k
from tillroll.session import shared_dir

# Sizes of the blocks scored at a time; their scores take 32 MiB whatever the number of clients and items.
CLIENTS_PER_BLOCK = 1024
ITEMS_PER_BLOCK = 4096


@dataclass(frozen=True)
class AlsParams:
    """Training parameters: the job's rank 10, regularization 1.0, alpha 40 and 20 iterations."""

    rank: int = 10
    reg_param: float = 1.0
    alpha: float = 40.0
    max_iter: int = 20
    seed: int = 42
    ratings_per_block: int = 1_000_000
    item_blocks: int = 4
    checkpoint_interval: int = 5


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two float arrays, summed in double precision, as a float."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v).cast("float")


def score_items(client_factors: DataFrame, item_factors: DataFrame, client: int) -> DataFrame:
    """``(client, item_id, score)`` for every item; no rows when the client has no factors."""
    vector = client_factors.where(F.col("client") == F.lit(client).cast("bigint")).select("features").scalar()
    with_vector = item_factors.select("item_id", "features", vector.alias("_client_features")).where(
        F.col("_client_features").isNotNull()
    )
    return with_vector.select(
        F.lit(client).cast("bigint").alias("client"),
        "item_id",
        dot("features", "_client_features").alias("score"),
    )


def top_scores(scores: DataFrame, n: int) -> DataFrame:
    """The ``n`` best rows of one client's scores, ties by smaller item_id, ranked 1 to n."""
    n = check_k(n, "n")
    best = scores.orderBy(F.desc("score"), "item_id").limit(n)
    return best.select(
        "client",
        F.row_number().over(W.orderBy(F.desc("score"), "item_id")).cast("int").alias("rank"),
        "item_id",
        "score",
    )


def _top_rows(users: np.ndarray, items: np.ndarray, item_ids: np.ndarray, counts: np.ndarray, excluded=None):
    """Per user row, the ``counts[i]`` best items by float32 score, ties by smaller id.

    ``item_ids`` are ascending, so a stable order on the score keeps ties in id order.
    ``excluded`` are (row indexes, item ids) that a row must not get.
    Returns (row index, item id, score) arrays.
    """
    scores = (users.astype(np.float64) @ items.astype(np.float64).T).astype(np.float32)
    if excluded is not None:
        at = np.minimum(np.searchsorted(item_ids, excluded[1]), len(item_ids) - 1)
        here = item_ids[at] == excluded[1]
        scores[excluded[0][here], at[here]] = -np.inf
        counts = np.minimum(counts, np.isfinite(scores).sum(1))
    rows, ids, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    n_items = scores.shape[1]
    for i in range(scores.shape[0]):
        k = int(min(counts[i], n_items))
        if k <= 0:
            continue
        s = scores[i]
        if k < n_items:
            threshold = np.partition(s, n_items - k)[n_items - k]
            candidates = np.nonzero(s >= threshold)[0]
        else:
            candidates = np.arange(n_items)
        order = candidates[np.argsort(-s[candidates], kind="stable")][:k]
        rows.append(np.full(k, i))
        ids.append(item_ids[order])
        values.append(s[order])
    return np.concatenate(rows), np.concatenate(ids), np.concatenate(values)


def _pack_clients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of CLIENTS_PER_BLOCK clients, their vectors laid end to end."""
    for batch in batches:
        for start in range(0, batch.num_rows, CLIENTS_PER_BLOCK):
            part = batch.slice(start, CLIENTS_PER_BLOCK)
            sizes = part.column("excluded").value_lengths().fill_null(0)
            columns = [part.column("client"), part.column("n"), part.column("features").flatten(), part.column("excluded").flatten(), sizes]
            rows = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns]
            yield pa.RecordBatch.from_arrays(rows, ["clients", "wanted", "client_features", "excluded", "excluded_sizes"])


def _score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, the best items of every client, as many as it wants."""
    names = ("clients", "wanted", "client_features", "items", "item_features", "excluded", "excluded_sizes")
    for batch in batches:
        for k in range(batch.num_rows):
            clients, wanted, users, ids, items, excluded, sizes = (batch.column(x)[k].values.to_numpy() for x in names)
            without = (np.repeat(np.arange(len(clients)), sizes), excluded) if len(excluded) else None
            rows, best, scores = _top_rows(users.reshape(len(clients), -1), items.reshape(len(ids), -1), ids, wanted, without)
            columns = [pa.array(x) for x in (clients[rows], wanted[rows], best, scores)]
            yield pa.RecordBatch.from_arrays(columns, ["client", "n", "item_id", "score"])


def top_items_per_client(clients: DataFrame, item_factors: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """For each ``(client, features, n)`` row, its ``n`` best items, ranked, ties by smaller item_id.

    An ``excluded`` column of item ids, if there is one, names items a client must not get; they are left out
    before the best are taken, so its list stays full.  It is no longer than the list of all items.

    Clients and item ids are unique; rows without features take no part.  Every
    client is scored against every item, one pair of blocks at a time.  An item
    block holds the ids of one range of ``items_per_block``, so its size is bounded.
    """
    excluded = F.col("excluded") if "excluded" in clients.columns else F.lit(None)
    packed = "clients array<bigint>, wanted array<int>, client_features array<float>, excluded array<int>, excluded_sizes array<int>"
    client_blocks = (
        clients.where("features is not null")
        .select("client", F.col("n").cast("int").alias("n"), "features", excluded.cast("array<int>").alias("excluded"))
        .mapInArrow(_pack_clients, packed)
    )
    # In one partition: each client task then meets all item blocks, and clients are not computed again for each part of the items.
    item_blocks = (
        item_factors.where("features is not null")
        .select("item_id", "features")
        .repartition(1)
        .groupBy(F.floor(F.col("item_id") / items_per_block))
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "features"))).alias("items"))
        .select(F.col("items.item_id").alias("items"), F.flatten("items.features").alias("item_features"))
    )
    best = client_blocks.crossJoin(item_blocks).mapInArrow(_score_blocks, "client bigint, n int, item_id int, score float")
    order = W.partitionBy("client").orderBy(F.desc("score"), "item_id")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= F.col("n")).select("client", "rank", "item_id", "score")


def top_recommendations_all(client_factors: DataFrame, item_factors: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best items of every client with factors."""
    n = check_k(n, "n")
    return top_items_per_client(client_factors.select("client", "features", F.lit(n).alias("n")), item_factors)


def als_estimator(params: AlsParams = AlsParams(), n_ratings: int = 0) -> ALS:
    """The estimator, with client blocks that grow with the ratings and are the same for the same data.

    Each iteration sends a client's factors once to every item block it bought from, so the number of item
    blocks is fixed: what is shuffled then grows with the clients, not with clients times blocks.
    """
    return ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        alpha=params.alpha,
        implicitPrefs=True,
        seed=params.seed,
        numUserBlocks=4 + n_ratings // params.ratings_per_block,
        numItemBlocks=params.item_blocks,
        checkpointInterval=params.checkpoint_interval,
        userCol="client_index",
        itemCol="item_id",
        ratingCol="n_tickets",
        coldStartStrategy="drop",
        nonnegative=False,
    )


@dataclass
class TrainedModel:
    """A fitted model with its factors keyed by client id and item id; without ratings there is no model and no factors."""

    model: ALSModel | None
    client_factors: DataFrame
    item_factors: DataFrame


def als_ratings(interactions: DataFrame, index: DataFrame, unique_pairs: bool = False) -> DataFrame:
    """``(client_index, item_id, n_tickets)``, one row for each client and item; repeated pairs add their counts.

    ``unique_pairs`` says that no pair repeats, so the interactions need not be shuffled to add any up.
    """
    pairs = interactions if unique_pairs else interactions.groupBy("client", "item_id").agg(F.sum("n_tickets").alias("n_tickets"))
    return pairs.join(index, "client").select("client_index", "item_id", F.col("n_tickets").cast("float").alias("n_tickets"))


def train(
    interactions: DataFrame, clients: DataFrame | None = None, params: AlsParams = AlsParams(), unique_pairs: bool = False
) -> TrainedModel:
    """Fit implicit ALS on ``(client, item_id, n_tickets)``; repeated pairs add their counts.

    ``clients`` (default: the interaction clients) fixes the dense index; the
    training input is persisted because ALS reads it once per iteration.
    ``unique_pairs`` says that no pair repeats, as in a window's interactions.
    """
    shared_dir(interactions.sparkSession)
    index = client_index(clients if clients is not None else interactions.select("client"))
    data = als_ratings(interactions, index, unique_pairs).persist()
    try:
        n_ratings = data.count()
        model = als_estimator(params, n_ratings).fit(data) if n_ratings else None
    finally:
        data.unpersist()
    if model is None:
        empty = interactions.sparkSession.createDataFrame([], "client bigint, item_id int, features array<float>")
        return TrainedModel(None, empty.select("client", "features"), empty.select("item_id", "features"))
    user = model.userFactors.select(F.col("id").alias("client_index"), "features")
    client_factors = user.join(index, "client_index").select("client", "features")
    item_factors = model.itemFactors.select(F.col("id").cast("int").alias("item_id"), "features")
    return TrainedModel(model, client_factors, item_factors)


def factors_table(trained: TrainedModel) -> DataFrame:
    """Both factor tables in one: side ('client' or 'item'), id and the latent vector."""
    clients = trained.client_factors.select(F.lit("client").alias("side"), F.col("client").alias("id"), "features")
    items = trained.item_factors.select(F.lit("item").alias("side"), F.col("item_id").cast("bigint").alias("id"), "features")
    return clients.unionByName(items)
