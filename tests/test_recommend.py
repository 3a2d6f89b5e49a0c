"""Recommendation checks: planted preferences, exact scoring, repeatability and top-n paths.

Clients, items and factors below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.operators import recommend as rc


@pytest.fixture(scope="module")
def planted(spark):
    """Two disjoint groups of 20 clients; each client buys 4 of its group's 5 items, one held out."""
    rows, held_out = [], {}
    for group, (clients, items) in enumerate([(range(1, 21), range(100, 105)), (range(21, 41), range(200, 205))]):
        for k, client in enumerate(clients):
            left_out = list(items)[k % 5]
            held_out[client] = (group, left_out)
            for item_id in items:
                if item_id != left_out:
                    rows.append((client, item_id, 3))
    interactions = spark.createDataFrame(rows, "client bigint, item_id int, n_tickets bigint")
    return interactions, held_out


def test_held_out_item_beats_the_other_group(spark, planted):
    interactions, held_out = planted
    trained = rc.train(interactions, params=rc.AlsParams(ratings_per_block=1000))
    users = {r.client: np.array(r.features) for r in trained.client_factors.collect()}
    items = {r.item_id: np.array(r.features) for r in trained.item_factors.collect()}
    assert set(users) == set(held_out)
    for client, (group, item_id) in held_out.items():
        other = range(200, 205) if group == 0 else range(100, 105)
        held = users[client] @ items[item_id]
        assert all(held > users[client] @ items[o] for o in other), client


def test_training_repeats_with_fixed_seed_and_blocks(spark, planted):
    interactions, _ = planted
    params = rc.AlsParams(max_iter=5, ratings_per_block=1000)
    first = sorted((r.item_id, tuple(r.features)) for r in rc.train(interactions, params=params).item_factors.collect())
    second = sorted((r.item_id, tuple(r.features)) for r in rc.train(interactions, params=params).item_factors.collect())
    assert first == second


def test_more_ratings_make_more_client_blocks_but_no_more_item_blocks(spark):
    small, large = (rc.als_estimator(n_ratings=n) for n in (100_000, 150_000_000))
    assert (small.getNumUserBlocks(), large.getNumUserBlocks()) == (4, 154)
    assert small.getNumItemBlocks() == large.getNumItemBlocks() == 4


def test_pairs_are_shuffled_to_add_counts_only_where_they_may_repeat(spark):
    index = spark.createDataFrame([(1, 0), (2, 1)], "client bigint, client_index int")
    pairs = spark.createDataFrame([(1, 100, 2), (1, 101, 1), (2, 100, 4)], "client bigint, item_id int, n_tickets bigint")
    unique, summed = rc.als_ratings(pairs, index, unique_pairs=True), rc.als_ratings(pairs.union(pairs), index)
    assert sorted(map(tuple, unique.collect())) == [(0, 100, 2.0), (0, 101, 1.0), (1, 100, 4.0)]
    assert sorted(map(tuple, summed.collect())) == [(0, 100, 4.0), (0, 101, 2.0), (1, 100, 8.0)]
    plans = [x._jdf.queryExecution().sparkPlan().toString() for x in (unique, summed)]
    assert ["Aggregate" in x for x in plans] == [False, True]


def test_colliding_clients_stay_distinct_users(spark):
    # 1 and 4294967296 fold to the same 32-bit hash.
    rows = [(1, 100, 2), (4294967296, 101, 2), (7, 100, 1), (7, 101, 1)]
    interactions = spark.createDataFrame(rows, "client bigint, item_id int, n_tickets bigint")
    trained = rc.train(interactions, params=rc.AlsParams(max_iter=3, ratings_per_block=1000))
    assert sorted(r.client for r in trained.client_factors.collect()) == [1, 7, 4294967296]


def factor_tables(spark, n_clients=30, n_items=40, rank=4, seed=5):
    rng = random.Random(seed)
    clients = [(1000 + c, [float(rng.randint(-3, 3)) for _ in range(rank)]) for c in range(n_clients)]
    items = [(i * 3 + 1, [float(rng.randint(-3, 3)) for _ in range(rank)]) for i in range(n_items)]
    return (
        spark.createDataFrame(clients, "client bigint, features array<float>"),
        spark.createDataFrame(items, "item_id int, features array<float>"),
        clients,
        items,
    )


def brute_force_top(clients, items, n):
    """Every client × item score, sorted by score then id: the definition, for checking only."""
    best = {}
    for client, u in clients:
        scored = sorted(((-float(np.float32(np.dot(u, v))), item_id) for item_id, v in items))
        best[client] = [(rank + 1, item_id, -s) for rank, (s, item_id) in enumerate(scored[:n])]
    return best


def test_scores_are_dot_products(spark):
    cf, itf, clients, items = factor_tables(spark)
    client, u = clients[3]
    got = {r.item_id: r.score for r in rc.score_items(cf, itf, client).collect()}
    assert got == {item_id: pytest.approx(float(np.dot(u, v)), rel=1e-6, abs=1e-6) for item_id, v in items}
    assert rc.score_items(cf, itf, 999).count() == 0


def test_top_n_paths_agree_with_brute_force_and_break_ties_by_id(spark):
    cf, itf, clients, items = factor_tables(spark)
    expected = brute_force_top(clients, items, 5)
    wide = rc.top_recommendations_all(cf, itf, 5)
    blocked = rc.top_items_per_client(cf.selectExpr("client", "features", "5 AS n"), itf, items_per_block=7)
    for result in (wide, blocked):
        got = {}
        for r in result.collect():
            got.setdefault(r.client, []).append((r["rank"], r.item_id, r.score))
        assert {c: sorted(v) for c, v in got.items()} == expected
    client = clients[0][0]
    single = [(r["rank"], r.item_id, r.score) for r in rc.top_scores(rc.score_items(cf, itf, client), 5).collect()]
    assert single == expected[client]


def test_clients_are_computed_once_however_items_are_dealt(spark):
    cf, itf, clients, items = factor_tables(spark)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        wanted = cf.selectExpr("client", "features", "5 AS n").mapInArrow(counted, "client bigint, features array<float>, n int")
        got = rc.top_items_per_client(wanted, itf, items_per_block=7).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.client, r["rank"], r.item_id, r.score) for r in got} == {(c, *x) for c, rows in brute_force_top(clients, items, 5).items() for x in rows}
    assert computed.value == len(clients)
