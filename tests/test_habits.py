"""Due products, shared cards and income changes on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import habits, sales
from tillroll.params import Window

END = dt.date(2016, 12, 31)


def test_products_are_due_their_usual_gap_after_the_last_purchase(spark):
    bought = {
        "milk": [(-14, 1), (-7, 1), (-7, 2), (0, 1)],  # every 7 days: due on day 7
        "oil": [(-10, 1), (-5, 1), (-5, -1), (-1, 1)],  # the return leaves two buying days
        "rice": [(-7, 1), (-4, 1), (-2, 1)],  # every 2.5 days, rounded up: due on day 1
        "salt": [(-9, 1), (-6, 1), (-3, 1)],  # due on day 0, which is over
        "tea": [(-16, 1), (-8, 1), (0, 1)],  # due on day 8
    }
    rows = [(1, product, END + dt.timedelta(days=day), units) for product, days in bought.items() for day, units in days]
    lines = spark.createDataFrame(rows, "client long, product string, day date, units int")
    found = {(r["product"], r.n_days, (r.last_day - END).days, (r.due_day - END).days) for r in habits.due_products(lines, END).collect()}
    assert found == {("milk", 3, 0, 7), ("rice", 3, -2, 1)}
    assert {r["product"] for r in habits.due_products(lines, END, 8).collect()} == {"milk", "rice", "tea"}
    with pytest.raises(ValueError):
        habits.due_products(lines, END, 0)


def shared(spark, tickets, minutes=30):
    """``tickets`` are (_id, seq, client, mall, date)."""
    baskets = spark.createDataFrame(tickets, "_id long, seq long, client long, mall int, date string")
    return {tuple(r) for r in habits.shared_cards(habits.ticket_moments(baskets, Window.of(END, 30)), minutes).collect()}


def test_cards_in_two_stores_at_once_are_shared(spark):
    tickets = [
        (1, 1, 1, 5, "2016-12-10T23:45:00.000+0000"), (2, 2, 1, 6, "2016-12-11T00:15:00.000+0000"), (3, 3, 1, 7, "2016-12-20T10:00:00.000+0000"),
        (4, 4, 2, 5, "2016-12-10T10:00:00.000+0000"), (5, 5, 2, 6, "2016-12-10T10:30:00.001+0000"),  # a millisecond too far apart
        (6, 6, 3, 5, "2016-12-10T10:00:00.000-0500"), (7, 7, 3, 6, "2016-12-10T15:10:00.000+0000"),  # ten minutes apart in UTC
        (8, 8, 4, 5, "2016-12-10T10:00:00.000+0000"), (8, 9, 4, 6, "2016-12-10T10:00:00.000+0000"), (9, 10, 4, 6, "2016-12-10T10:00:00.000+0000"),
        (10, 11, 5, 5, "2016-12-10T10:00:00.000+0000"), (11, 12, 5, 6, "2016-12-10T25:00:00.000+0000"), (12, 13, 5, None, "2016-12-10T10:00:00.000+0000"),
        (13, 14, None, 5, "2016-12-10T10:00:00.000+0000"), (14, 15, None, 6, "2016-12-10T10:00:00.000+0000"), (15, 16, 5, 6, None),
    ]
    assert shared(spark, tickets) == {(1, 3, 2, 3), (3, 2, 2, 2)}
    assert shared(spark, tickets, 31) == {(1, 3, 2, 3), (2, 2, 2, 2), (3, 2, 2, 2)}
    assert shared(spark, tickets, 0) == set() and {x[0] for x in shared(spark, tickets, 20_000)} == {1, 2, 3}
    with pytest.raises(ValueError):
        shared(spark, tickets, -1)


def test_income_changes_by_volume_and_price(spark):
    schema = "product string, units int, amount decimal(18,2)"
    earlier = [("kept", 3, "10.00"), ("gone", 2, "5.00"), ("returned", -1, "-2.00"), ("same price", 2, "4.00")]
    current = [("kept", 2, "9.00"), ("kept", 2, "9.00"), ("new", 1, "7.00"), ("returned", 1, "2.00"), ("same price", 5, "10.00")]
    frames = [spark.createDataFrame([(p, u, Decimal(a)) for p, u, a in x], schema) for x in (current, earlier)]
    rows = {r["product"]: (r.status, r.earlier_units, r.units, str(r.volume_effect), str(r.price_effect)) for r in sales.income_change(*frames).collect()}
    assert rows == {
        "kept": ("kept", 3, 4, "3.33", "4.67"), "gone": ("gone", 2, 0, "-5.00", "0.00"), "new": ("new", 0, 1, "7.00", "0.00"),
        "returned": ("kept", -1, 1, "4.00", "0.00"), "same price": ("kept", 2, 5, "6.00", "0.00"),
    }
