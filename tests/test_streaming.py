"""Streams resume from their checkpoints and end equal to the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import normal
from tillroll.operators import cleaning as cln
from tillroll.params import Window
from tillroll.plans.product_tables import ProductTables
from tillroll.sources.tables import read_table
from tillroll.streaming import ingest as st


def rows_of(df):
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    """The smallest baskets table cut by seq into three files; two land first, one later."""
    baskets = read_table(spark, os.path.join(data_root, "sf0.001"), "baskets")
    root = tmp_path_factory.mktemp("landing")
    parts = []
    bounds = baskets.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    cuts = [(None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)]
    for i, (lo, hi) in enumerate(cuts):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("seq") > lo
        if hi is not None:
            cond &= F.col("seq") <= hi
        path = str(root / f"part-{i}")
        baskets.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return baskets, root, parts


def move_in(parts, landing, upto):
    for i in range(upto):
        src = parts[i]
        for name in os.listdir(src):
            if name.endswith(".parquet") and not os.path.exists(landing / f"{i}-{name}"):
                os.link(os.path.join(src, name), landing / f"{i}-{name}")


def test_ticket_stream_resumes_without_loss_or_repeats(spark, landed, tmp_path):
    baskets, root, parts = landed
    landing = tmp_path / "in"
    landing.mkdir()
    move_in(parts, landing, 2)
    out, ck = str(tmp_path / "tickets"), str(tmp_path / "ck")
    source = st.table_stream(spark, str(landing), files_per_trigger=1)
    st.start_ticket_ingest(source, out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    move_in(parts, landing, 3)
    st.start_ticket_ingest(st.table_stream(spark, str(landing), files_per_trigger=1), out, ck).awaitTermination()
    st.start_ticket_ingest(st.table_stream(spark, str(landing), files_per_trigger=1), out, ck).awaitTermination()
    stream = spark.read.parquet(out).select("seq", "ticket_id", "mall", "day", "client", "items")
    batch = st.basket_stream_tickets(baskets)
    assert 0 < first < stream.count()
    assert rows_of(stream) == rows_of(batch)


def test_item_stats_stream_ends_equal_to_batch(spark, landed, tmp_path):
    baskets, root, parts = landed
    landing = tmp_path / "in"
    landing.mkdir()
    window = Window.of("2016-12-31", 365)
    out, ck = str(tmp_path / "stats"), str(tmp_path / "ck")
    move_in(parts, landing, 1)
    st.start_item_stats(st.table_stream(spark, str(landing), files_per_trigger=1), window, out, ck).awaitTermination()
    move_in(parts, landing, 3)
    st.start_item_stats(st.table_stream(spark, str(landing), files_per_trigger=1), window, out, ck).awaitTermination()
    expected = ProductTables(cln.window_lines(baskets, window)).item_stats
    assert rows_of(st.read_item_stats(spark, out)) == rows_of(expected)
