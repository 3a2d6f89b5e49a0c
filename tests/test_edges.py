"""Records, texts and windows at the edge of what the jobs accept."""

from __future__ import annotations

import pytest
from tillroll.params import Window
from tillroll.plans.product_tables import ProductTables
from tillroll.sources.text import read_interactions

GOOD = '{ "_id" : NumberLong(5), "client" : NumberLong(77) }'


def test_line_with_a_line_break_is_no_interaction(spark):
    lines = spark.createDataFrame([("77 1 2",), ("77 1 2\n",), ("77 1 2 ",)], "value string")
    assert read_interactions(lines).count() == 2


def test_window_longer_than_the_calendar_has_an_open_start():
    assert Window.of("2016-12-31", 10_000_000).start.year == 1


def test_hot_product_counts_each_ticket_once(spark):
    # Every client buys MILK twice on each of two tickets; a third of all lines are MILK.
    rows = [(c, 10 * c + t, p, 1, "1.00") for c in range(1, 40) for t in (0, 1) for p in ("MILK", "MILK", f"P{c}", f"Q{c}", f"R{c}", "TEA")]
    lines = spark.createDataFrame(rows, "client long, ticket_id long, product string, units int, amount string")
    tables = ProductTables(lines.withColumn("amount", lines.amount.cast("decimal(18,2)")))
    ids = {r["product"]: r.item_id for r in tables.product_ids.collect()}
    milk = [r.n_tickets for r in tables.interactions.where(f"item_id = {ids['MILK']}").collect()]
    assert milk == [2] * 39
    assert {r.item_id: r.units for r in tables.units_income.collect()}[ids["MILK"]] == 156
