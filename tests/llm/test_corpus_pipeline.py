"""The corpus pipeline on made-up documents whose columns have the names that its stages use themselves."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tillroll.sources.tables import read_table

RANDOM = np.random.Generator(np.random.PCG64(3))
WORDS = ["sun", "moon", "river", "stone", "word", "tree", "lamp", "cloud", "road", "hill", "bird", "sand"]
SCHEMA = "doc_id long, text string, lang string, kept string, measures long, expected_grade double, region string, `a.b` int"


def test_every_stage_decides_and_keeps_all_columns(spark, tmp_path):
    marks = ("junk spam", "rude nasty", "calm clear")
    texts = [f"{' '.join(RANDOM.choice(WORDS, 80))} {marks[k % 3]}" for k in range(600)]
    texts += [texts[599], texts[599] + " calm", "too short calm clear", None, ""]
    rows = [(k, x, "en", "kept?", k, 0.5, "north", 7) for k, x in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 3 > 0), int(k % 3 == 1)) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, ids = read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema == docs.schema
        kept = found.collect()
        assert {tuple(r)[3:] for r in kept} <= {x[3:] for x in rows}
        ids.append({r.doc_id for r in kept})
        docs = spark.createDataFrame(kept, docs.schema)
    good = set(range(2, 600, 3))
    assert len(ids[0] & good) > 190 and not any(k % 3 == 0 for k in ids[0] if k < 600)
    assert len(ids[1] & good) > 180 and not ids[1] & {602, 603, 604}
    assert {599, 600, 601} & ids[2] == {599} and len(ids[2] & good) == len(ids[1] & good)
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[2]


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
