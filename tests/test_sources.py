"""Readers and writers of the export and text layouts, checked by exact round trips.

Records, names and ids below are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal
from tillroll.sources import text as tx


def lines_frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_interaction_lines(spark):
    values = ["77000000001 100000 2", " 77000000001 100000 2 ", "77000000001  100000 2", "a\tb\tc", "client item count",
              "", "-5 -6 -7", "99999999999999999999 1 1", "1 2147483648 1", "1 2 3 4"]
    got = [tuple(r) for r in tx.read_interactions(lines_frame(spark, values)).collect()]
    assert sorted(got) == sorted([(77000000001, -309411312, 100000, 2), (77000000001, -309411312, 100000, 2), (-5, 4, -6, -7)])


def test_dictionary_lines(spark):
    values = ["100000     OIL 1L", "100001       PADDED   ", "100002     TWO     PARTS", "1O0003     BROKEN",
              "100004     ", "100005", "+100006     PLUS", " 100007     LEADING", "100008\t    TAB"]
    got = sorted(tuple(r) for r in tx.read_item_dictionary(lines_frame(spark, values)).collect())
    assert got == [(100000, "OIL 1L"), (100001, "PADDED"), (100002, "TWO     PARTS"), (100006, "PLUS")]


def test_text_layouts_round_trip(spark, tmp_path):
    inter = spark.createDataFrame([(77000000001, 100000, 3), (5, 100001, 1)], "client bigint, item_id int, n_tickets bigint")
    catalog = spark.createDataFrame([(100000, "OIL 1L"), (100001, "A  B")], "item_id int, product string")
    tx.write_lines(tx.interaction_lines(inter), str(tmp_path / "i"))
    tx.write_lines(tx.interaction_lines(inter), str(tmp_path / "i"))
    tx.write_lines(tx.dictionary_lines(catalog), str(tmp_path / "d"))
    back = sorted((r.client, r.item_id, r.n_tickets) for r in tx.read_interactions(tx.read_lines(spark, str(tmp_path / "i"))).collect())
    assert back == [(5, 100001, 1), (77000000001, 100000, 3)]
    names = sorted(tuple(r) for r in tx.read_item_dictionary(tx.read_lines(spark, str(tmp_path / "d"))).collect())
    assert names == [(100000, "OIL 1L"), (100001, "A  B")]


def test_distinct_rows_compares_exactly(spark):
    values = ["a b", "a b", "a b ", "", "()", "   ", "A B"]
    got = sorted(r.value for r in tx.distinct_rows(lines_frame(spark, values)).collect())
    assert got == ["   ", "A B", "a b", "a b "]


def test_ticket_json_arrays_round_trip(spark, tmp_path):
    doc = """[
  {"seq": 1, "_id": 10, "mall": 3, "date": "2016-01-01T00:00:00.000+0000", "client": 7, "n_a_data": "x",
   "items": [{"name": "A", "a_data": "q", "units": 2, "amount": 1.50}, null]},
  {"seq": 2, "_id": 10, "date": null, "client": null, "items": []}
]"""
    (tmp_path / "a.json").write_text(doc, encoding="utf-8")
    rows = sorted(tx.read_ticket_json(spark, str(tmp_path)).collect(), key=lambda r: r.seq)
    assert [(r.seq, r.ticket_id, r.mall, r.client) for r in rows] == [(1, 10, 3, 7), (2, 10, None, None)]
    assert [tuple(i) if i else None for i in rows[0]["items"]] == [("A", 2, Decimal("1.50")), None]
    assert rows[1]["items"] == []
