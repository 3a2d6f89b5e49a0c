"""The ticket rules on small hand-built inputs whose results are worked out by hand.

All tickets, clients and product names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import client_hash, normalize_product_name, ticket_day
from tillroll.operators import catalog as cat
from tillroll.operators import cleaning as cln
from tillroll.operators import clients as cl
from tillroll.operators import rankings as rk
from tillroll.operators import requests as rq
from tillroll.operators import sales as sa
from tillroll.operators.ids import dense_ids
from tillroll.params import Window
from tillroll.plans.product_tables import ProductTables

BASKET_SCHEMA = (
    "seq bigint, _id bigint, mall int, date string, client bigint, "
    "items array<struct<name:string,a_data:string,units:int,amount:decimal(18,2)>>, "
    "n_a_data string, DtoMV string, exported_at timestamp"
)


def item(name, units, amount, a_data=None):
    return (name, a_data, units, None if amount is None else Decimal(amount))


def baskets(spark, rows):
    stamp = dt.datetime(2017, 1, 1)
    full = [(seq, tid, mall, date, client, items, None, None, stamp) for seq, tid, mall, date, client, items in rows]
    return spark.createDataFrame(full, BASKET_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    """Seven made-up tickets covering the cleaning and merging rules."""
    return baskets(
        spark,
        [
            (1, 10, 1, "2016-12-31T23:30:00.000-0500", 1, [item("A", 1, "2.00"), item("A", 1, "2.00"), item("B", 2, "3.00")]),
            (2, 11, 1, "2016-06-01T10:00:00.000+0000", 1, [item("A", -1, "-2.00"), item("C", 0, "0.00")]),
            (3, 12, 2, "2016-01-01T00:00:00.000+0200", 2, [item("None", 1, "9.99"), item("A", 3, "6.00"), None]),
            (4, 13, 2, "2016-02-01T00:00:00.000+0000", None, [item("A", 10, "20.00")]),
            (5, 14, 3, "2015-12-31T12:00:00.000+0000", 3, [item("A", 1, "2.00")]),
            (6, 12, 2, "2016-01-01T00:00:00.000+0200", 2, [item("A", 3, "6.00")]),
            (7, 15, 4, "2016-05-05T08:00:00.000+0000", 4, []),
        ],
    )


# 2016 is a leap year: 366 days run from 2016-01-01.
WINDOW = Window.of("2016-12-31", 366)


def test_client_hash_vectors(spark):
    values = [0, 1, 4294967296, -1, 2147483648, 77000000001]
    df = spark.createDataFrame([(v,) for v in values], "client bigint")
    got = [r[0] for r in df.select(client_hash("client")).collect()]
    assert got == [0, 1, 1, 0, -2147483648, -309411312]


def test_ticket_day_keeps_the_written_day(spark):
    dates = ["2016-03-01T23:30:00.000-0500", "2015-02-29T10:00:00.000+0000", None, "2016-3-1", "2016-03"]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    got = [r[0] for r in df.select(ticket_day("date")).collect()]
    assert got == [dt.date(2016, 3, 1), None, None, None, None]


def test_product_names(spark):
    names = ["WATER 1,5L", "[OIL (1L)]", "OIL 1L", "a,b,c,d,e", " Café  "]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select(normalize_product_name("name").alias("p"))
    got = [r[0] for r in once.collect()]
    assert got == ["WATER 1.5L", "OIL 1L", "OIL 1L", "a.b.c.d.e", " Café  "]
    twice = [r[0] for r in once.select(normalize_product_name("p")).collect()]
    assert twice == got


def test_window_rejects_bad_parameters():
    with pytest.raises(ValueError):
        Window.of("2016-12-31", 0)
    with pytest.raises(ValueError):
        Window.of("2016-13-01", 7)
    with pytest.raises(ValueError):
        Window.of("20161231", 7)
    assert Window.of("2016-12-31", 1).start == dt.date(2016, 12, 31)


def test_golden_lines(golden):
    lines = cln.window_lines(golden, WINDOW)
    got = sorted((r.seq, r.pos, r.product, r.units, str(r.amount)) for r in lines.collect())
    assert got == [
        (1, 1, "A", 1, "2.00"),
        (1, 2, "A", 1, "2.00"),
        (1, 3, "B", 2, "3.00"),
        (2, 1, "A", -1, "-2.00"),
        (3, 2, "A", 3, "6.00"),
        (6, 1, "A", 3, "6.00"),
    ]


def test_golden_product_tables(golden):
    tables = ProductTables(cln.window_lines(golden, WINDOW), cln.basket_tickets(golden, WINDOW))
    merged = sorted((r.client, r.ticket_id, r.product, r.units, str(r.amount)) for r in tables.merged.collect())
    assert merged == [(1, 10, "A", 2, "4.00"), (1, 10, "B", 2, "3.00"), (1, 11, "A", -1, "-2.00"), (2, 12, "A", 6, "12.00")]
    stats = sorted(tuple(r) for r in tables.item_stats.collect())
    assert stats == [
        (100000, "A", Decimal("2.00"), 7, Decimal("14.00"), 3),
        (100001, "B", Decimal("1.50"), 2, Decimal("3.00"), 1),
    ]
    inter = sorted(tuple(r) for r in tables.interactions.collect())
    assert inter == [(1, 100000, 2), (1, 100001, 1), (2, 100000, 1)]
    assert sorted(r.client for r in tables.clients.collect()) == [1, 2, 4]
    untrained = [r.client for r in cl.untrained_clients(tables.clients, tables.interactions).collect()]
    assert untrained == [4]
    shares = {r.product: r.share for r in sa.income_share(tables.item_stats).collect()}
    assert shares == {"A": Decimal("82.35"), "B": Decimal("17.65")}
    assert sa.total_income(tables.item_stats).first()[0] == Decimal("17.00")


def test_empty_window_gives_no_rows(golden):
    tables = ProductTables(cln.window_lines(golden, Window.of("2010-01-01", 30)))
    assert tables.item_stats.count() == 0
    assert rk.sales_rankings(tables.item_stats).count() == 0
    assert sa.total_income(tables.item_stats).first()[0] is None


def test_mean_price_rounds_exact_halves_away_from_zero(spark):
    lines = spark.createDataFrame(
        [("P", 1, Decimal("1.00")), ("P", 1, Decimal("1.01")), ("N", -1, Decimal("1.00")), ("N", -1, Decimal("1.01")),
         ("T", 3, Decimal("0.01")), ("T", 1, Decimal("0.01"))],
        "product string, units int, amount decimal(18,2)",
    )
    got = {r.product: r.avg_price for r in cat.average_price(lines).collect()}
    # P: mean 1.005; N: mean -1.005; T: (0.00333… + 0.01) / 2 = 0.00666…
    assert got == {"P": Decimal("1.01"), "N": Decimal("-1.01"), "T": Decimal("0.01")}


def stats_frame(spark, incomes):
    rows = [(100000 + i, f"P{i:02d}", Decimal("1.00"), i + 1, Decimal(v), 10 - i) for i, v in enumerate(incomes)]
    return spark.createDataFrame(
        rows, "item_id int, product string, avg_price decimal(18,2), units bigint, income decimal(38,2), times_purchased bigint"
    )


def test_top_income_keeps_ties_and_dense_ranks(spark):
    stats = stats_frame(spark, ["10", "10", "9", "8", "7", "6", "5"])
    got = [(r["rank"], r.product) for r in rk.top_income(stats, 5).collect()]
    assert got == [(1, "P00"), (1, "P01"), (2, "P02"), (3, "P03"), (4, "P04"), (5, "P05")]
    short = stats_frame(spark, ["3", "3", "1"])
    assert sorted({r["rank"] for r in rk.top_income(short, 5).collect()}) == [1, 2]
    with pytest.raises(ValueError):
        rk.top_income(stats, 0)
    with pytest.raises(ValueError):
        rk.top_by(stats, "price", 5)


def test_share_is_null_when_total_is_zero(spark):
    stats = stats_frame(spark, ["5", "-5"])
    assert [r.share for r in sa.income_share(stats).collect()] == [None, None]


def test_dense_ids_follow_binary_order_across_partitions(spark):
    rng = random.Random(7)
    words = list({"".join(rng.choice("abcXYZéß ") for _ in range(rng.randint(1, 6))) for _ in range(600)})
    df = spark.createDataFrame([(w,) for w in words + words[:50]], "product string").repartition(7)
    got = {r.product: r.item_id for r in dense_ids(df, "product", 100000, "item_id", partitions=5).collect()}
    expected = {w: 100000 + i for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_fill_null_clients_matches_a_sequential_fill(spark):
    rng = random.Random(3)
    clients = [None if rng.random() < 0.4 else rng.randint(1, 5) for _ in range(200)]
    clients[0] = None
    rows = [(i, 1000 + i, 1, "2016-01-01T00:00:00.000+0000", c, []) for i, c in enumerate(clients)]
    df = baskets(spark, rows).repartition(4)
    got = {r.seq: (r.client, r.filled) for r in cln.fill_null_clients(df, rows_per_bucket=7).collect()}
    last, expected = None, {}
    for i, c in enumerate(clients):
        expected[i] = (c, False) if c is not None else (last, last is not None)
        last = c if c is not None else last
    assert got == expected


def test_client_exists_matches_by_equality(spark, golden):
    requests = spark.createDataFrame(
        [(1, "2016-12-31", 366, " 1 "), (2, "2016-12-31", 366, "3"), (3, "2016-12-31", 366, "x1"),
         (4, "2015-12-31", 1, "3"), (5, "2016-12-31", 0, "1"), (6, None, 7, "1")],
        "request_id bigint, end_date string, days int, client string",
    )
    got = {r.request_id: (r.client, r.exists) for r in rq.client_exists(requests, cln.basket_tickets(golden)).collect()}
    assert got == {1: (1, True), 2: (3, False), 3: (None, False), 4: (3, True), 5: (1, False), 6: (1, False)}


def test_request_reasons_in_order(spark):
    requests = spark.createDataFrame(
        [(1, "2016-02-30", 0, "x", 5), (2, "2016-02-28", 0, "x", 5), (3, "2016-02-28", 3, "x", 5), (4, "2016-02-28", 3, "12", 5)],
        "request_id bigint, end_date string, days int, client string, top_n int",
    )
    got = {r.request_id: (r.valid, r.reason) for r in rq.validate_requests(requests).collect()}
    assert got == {1: (False, "bad_end_date"), 2: (False, "bad_days"), 3: (False, "bad_client"), 4: (True, None)}


def test_windowed_top_income_matches_one_window_at_a_time(spark, golden):
    lines = cln.ticket_lines(cln.drop_anonymous_tickets(cln.basket_tickets(golden)))
    windows = spark.createDataFrame(
        [(dt.date(2016, 1, 1), dt.date(2016, 12, 31)), (dt.date(2015, 12, 31), dt.date(2016, 1, 1)),
         (dt.date(2016, 6, 1), dt.date(2016, 6, 1)), (dt.date(2010, 1, 1), dt.date(2010, 1, 2))],
        "start date, end date",
    )
    got = sorted((r.start, r.product, r.income, r["rank"]) for r in rq.windowed_top_income(lines, windows).collect())
    expected = []
    for start, end in [(dt.date(2016, 1, 1), dt.date(2016, 12, 31)), (dt.date(2015, 12, 31), dt.date(2016, 1, 1)),
                       (dt.date(2016, 6, 1), dt.date(2016, 6, 1))]:
        window = Window.of(end, (end - start).days + 1)
        stats = ProductTables(cln.ticket_lines(cln.in_window(lines.select(
            "seq", "ticket_id", "mall", "day", "client",
            F.array(F.struct(F.col("product").alias("name"), "units", "amount")).alias("items"),
        ), window))).item_stats
        for r in rk.top_income(stats, 5).collect():
            expected.append((start, r.product, r.income, r["rank"]))
    assert got == sorted(expected)
