"""Pairs, held-out tests of the recommender, exclusion of bought products and the text layouts, on made-up baskets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import cleaning, recommend, sources
from tillroll.operators import together as tg

BASKETS = (
    "seq bigint, _id bigint, mall int, date string, client bigint, "
    "items array<struct<name:string,a_data:string,units:int,amount:decimal(18,2)>>, n_a_data string, DtoMV string, exported_at timestamp"
)


def write_baskets(spark, folder, tickets) -> str:
    """``tickets`` are (client, day, product names)."""
    stamp = dt.datetime(2017, 1, 1)
    rows = [
        (k, k, 1, f"{day}T10:00:00.000+0000", client, [(x, None, 1, Decimal("1.00")) for x in names], None, None, stamp)
        for k, (client, day, names) in enumerate(tickets)
    ]
    spark.createDataFrame(rows, BASKETS).write.parquet(f"{folder}/baskets.parquet")
    return str(folder)


@pytest.mark.parametrize("products_per_part", [1, 500])
def test_pairs_and_their_lift(spark, products_per_part, monkeypatch):
    tickets = [(1, 1, "ABC"), (1, 2, "AB"), (2, 1, "AC"), (3, 1, "D"), (3, 2, "B")]
    merged = spark.createDataFrame([(c, t, p) for c, t, names in tickets for p in names], "client long, ticket_id long, product string")
    ids = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3), ("D", 4)], "product string, item_id int")
    monkeypatch.setattr(tg.pair_counts, "__defaults__", (products_per_part,))
    found = {(r.item_id, r["rank"]): (r.other_product, r.n_tickets, round(r.confidence, 4), round(r.lift, 4)) for r in tg.bought_together(merged, ids, 2).collect()}
    assert found == {
        (1, 1): ("B", 2, 0.6667, 1.1111), (1, 2): ("C", 2, 0.6667, 1.6667), (2, 1): ("A", 2, 0.6667, 1.1111), (2, 2): ("C", 1, 0.3333, 0.8333),
        (3, 1): ("A", 2, 1.0, 1.6667), (3, 2): ("B", 1, 0.5, 0.8333),
    }
    with pytest.raises(ValueError):
        tg.bought_together(merged, ids, 0)


def test_recommender_is_tested_on_later_purchases(spark, tmp_path):
    names = {0: ["A1", "A2", "A3"], 1: ["B1", "B2", "B3"]}
    tickets = [(c, day, names[c % 2]) for c in range(12) for day in ("2016-10-01", "2016-12-20")]
    tickets += [(c, "2016-11-01", ["B1", "B2", "B3"]) for c in range(101, 111, 2)] + [(50, "2016-12-20", ["A1"])]
    folder = write_baskets(spark, tmp_path, tickets)
    assert tuple(recommend.evaluate_recommender(spark, folder, n=3).first()) == (12, 1.0, 0.5)
    assert tuple(recommend.evaluate_recommender(spark, folder, end_date="2016-12-01", n=3).first()) == (0, None, None)
    assert tuple(recommend.evaluate_recommender(spark, folder, end_date="2010-12-01", n=3).first()) == (0, None, None)
    with pytest.raises(ValueError):
        recommend.evaluate_recommender(spark, folder, days=30, test_days=30)


def test_popularity_is_counted_without_grouping_the_tickets_again(spark, tmp_path, monkeypatch):
    tickets = [(c, day, ["A", "B"] if c else ["A"]) for c in range(6) for day in ("2016-10-01", "2016-12-20")]
    folder = write_baskets(spark, tmp_path, tickets + [(9, "2016-10-02", ["B", "B", "C"])])
    uses, merged = [], recommend.ProductTables.merged.func
    monkeypatch.setattr(recommend.ProductTables, "merged", property(lambda tables: uses.append(1) or merged(tables)))
    # A and B are each on six tickets; the smaller id is A's, which all six clients buy again (B: five of them).
    assert recommend.evaluate_recommender(spark, folder, n=1).first().popularity_hit_rate == 1.0
    assert len(uses) == 1


def test_bought_products_make_room_for_the_next_best(spark, tmp_path):
    groups = {g: [f"{g}{k}" for k in range(5)] for g in "XY"}
    missing = {c: groups["XY"[c % 2]][c % 5] for c in range(20)}
    tickets = [(c, "2016-12-01", [x for x in groups["XY"[c % 2]] if x != missing[c]]) for c in range(20)]
    folder = write_baskets(spark, tmp_path, tickets)
    rows = recommend.recommend_excluding_bought(spark, folder).collect()
    assert {r.client: r["product"] for r in rows if r["rank"] == 1} == missing
    bought = {(c, x) for c, _, names in tickets for x in names}
    assert not bought & {(r.client, r["product"]) for r in rows} and len(rows) == 20 * 5
    one = recommend.recommend_excluding_bought(spark, folder, client=3, n=9).collect()
    assert len(one) == 6 and sorted(r["rank"] for r in one) == [1, 2, 3, 4, 5, 6]
    plain = recommend.recommend(spark, folder, client=3, n=5).collect()
    assert {r["product"] for r in plain} == set(groups["Y"]) and len({r.item_id for r in plain}) == 5
    assert recommend.recommend(spark, folder, client=777).count() == 0


def test_products_without_a_name_keep_their_interactions(spark, tmp_path):
    folder = write_baskets(spark, tmp_path, [(1, "2016-12-01", ["()", "A"]), (2, "2016-12-01", ["[]"])])
    assert sorted((r.client, r.item_id) for r in sources.write_tables(spark, folder).collect()) == [(1, 100000), (1, 100001), (2, 100000)]


def test_a_window_may_end_on_the_last_day_of_the_calendar(spark, tmp_path):
    folder = write_baskets(spark, tmp_path, [(1, "9999-12-31", ["A"]), (1, "9999-12-30", ["A"])])
    assert cleaning.date_window(spark, folder, "9999-12-31", 1).select(F.col("ticket_id")).collect() == [(0,)]
