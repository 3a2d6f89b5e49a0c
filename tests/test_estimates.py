"""Jobs whose output is an estimate or a trained model, checked against their definitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.jobs import products, recommend


def test_als_factors_cover_every_trained_client_and_item(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    factors = recommend.als_train(spark, tables_dir)
    sides = {r.side: r.n for r in factors.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    interactions = products.interactions(spark, tables_dir)
    assert sides == {
        "client": interactions.select("client").distinct().count(),
        "item": interactions.select("item_id").distinct().count(),
    }
    assert all(len(r.features) == 10 for r in factors.limit(20).collect())
