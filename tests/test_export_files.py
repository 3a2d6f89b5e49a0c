"""Jobs over raw export files: records split at braces, one current version of each ticket, report and recommendations.

All tickets, clients and products are made up for the tests, as are the broken records.
"""

from __future__ import annotations

import pytest

from tillroll.jobs import recommend, sources
from tillroll.session import output_folder


def record(ticket: int, client: int, product: str, amount: str = "2.00", day: str = "2016-12-01", end: str = "\n") -> str:
    lines = [
        "{",
        f'    "_id" : NumberLong({ticket}),',
        '    "mall" : NumberInt(3),',
        f'    "date" : ISODate("{day}T10:00:00.000+0000"),',
        f'    "items" : [ {{ "name" : "{product}", "units" : NumberInt(1), "amount" : {amount} }} ],',
        f'    "client" : NumberLong({client})',
        "}",
    ]
    return end.join(lines)


GOOD = [record(k, 70 + k % 4, f"P{k % 3}") for k in range(60)]


def test_one_run_reports_saves_and_recommends(spark, tmp_path):
    # Two groups of clients buy their own products (a comma in a name becomes a period); client 1 lacks one of them.
    rows = [(c, f"G{c % 2} no {p},5 ") for c in range(1, 21) for p in range(4) if (c, p) != (1, 3)]
    texts = [record(100 * c + k, c, name) for k, (c, name) in enumerate(rows)] + ['{ "_id" 5 }', record(9, 99, "None")]
    (tmp_path / "export.json").write_text("\n".join(texts) + "\n")
    found = recommend.recommend_from_export(spark, str(tmp_path / "export.json"), client=1).orderBy("rank").collect()
    assert {r["product"] for r in found[:4]} == {f"G1 no {p}.5 " for p in range(4)} and len(found) == 5
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] and [r.score for r in found] == sorted((r.score for r in found), reverse=True)
    folder = output_folder(spark, "recommend_from_export", sources._source_key(str(tmp_path / "export.json")))
    assert spark.read.parquet(f"{folder}/end=2016-12-31_days=365/rankings").where("metric = 'income'").count() == 8
    assert [r.record for r in sources.read_ingest_rejects(spark, f"{folder}/ingest").collect()] == ['{ "_id" 5 }']
    saved = recommend.recommend_from_files(spark, f"{folder}/end=2016-12-31_days=365", client=1).orderBy("rank").collect()
    assert [(r.item_id, r.score) for r in saved] == [(r.item_id, r.score) for r in found]
    for client in (99, 12345):  # one with a basket but no purchase, one unknown
        assert recommend.recommend_from_export(spark, str(tmp_path / "export.json"), client=client).count() == 0
    with pytest.raises(ValueError):
        recommend.recommend_from_export(spark, str(tmp_path / "export.json"), client="7")


def test_merging_keeps_one_version_of_each_ticket(spark, tmp_path):
    old = [
        (1, 10, 1, "2016-01-01", 5, []), (4, 10, 1, "2016-01-02", 5, []), (2, 11, 2, "2016-01-01", 6, None), (3, None, 2, "2016-01-01", 6, []),
    ]
    schema = "seq long, ticket_id long, mall int, day string, client long, items array<struct<name:string,units:int,amount:decimal(18,2)>>"
    existing = spark.createDataFrame(old, schema).withColumn("day", spark.range(1).selectExpr("date'2016-01-01'").scalar())
    raw = [(0, "f", record(11, 6, "A", day="2016-03-01")), (1, "f", record(11, 6, "B", day="2016-03-02")), (2, "f", record(12, 7, "C")), (3, "f", "{"), (4, "f", '{ "client" : 7 }')]
    export = spark.createDataFrame(raw, "seq long, source_file string, record string")
    merged = sources.merge_exports(existing, export, str(tmp_path / "a"))
    found = {r.ticket_id: r for r in merged.collect()}
    assert {k: (r.seq, str(r.day), r.is_new) for k, r in found.items()} == {
        10: (4, "2016-01-01", False), 11: (1, "2016-03-02", True), 12: (2, "2016-12-01", True)
    }
    assert merged.count() == 3 and found[11]["items"][0].name == "B"
    again = sources.merge_exports(merged.drop("is_new"), export, str(tmp_path / "b"))
    assert sorted(map(str, again.drop("is_new").collect())) == sorted(map(str, merged.drop("is_new").collect()))
    assert spark.read.parquet(str(tmp_path / "a" / "without_id")).count() == 2
    assert [r.seq for r in sources.read_ingest_rejects(spark, str(tmp_path / "a" / "ingest")).collect()] == [3]
