"""From raw documents to packed training sequences: grade, filter, drop near copies, pack.

Each stage is a function of (spark, docs, tables folder) that works on all documents its predecessor kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.sources.tables import read_table, stored


#: Columns of documents that stages read.
READ = ("doc_id", "lang", "source", "text")


def _filtered(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``keep`` returns, with the columns of ``docs``.

    Columns that no stage reads pass through in one, so that their names cannot clash with what a stage adds.
    """
    others = [x for x in docs.columns if x not in READ]
    if not others:
        return keep(docs).select(docs.columns)
    packed = docs.select(*[x for x in docs.columns if x in READ], F.struct(*[f"`{x}`" for x in others]).alias("other_columns"))
    return keep(packed).select(*[x if x in READ else F.col("other_columns").getField(x).alias(x) for x in docs.columns])


def keep_good_grades(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the rated documents grades as good."""
    return _filtered(docs, lambda x: jobs.graded_documents(spark, x, tables_dir).where("kept"))


def keep_usual_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with enough varied words whose tokens are as usual for their language."""
    return _filtered(docs, lambda x: jobs.judged_documents(x).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    return _filtered(docs, jobs.without_near_copies)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each part of each document lies in the training sequences."""
    return jobs.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_grades),
    ("quality rules", keep_usual_tokens),
    ("near duplicates", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the stored `documents`; each result is written to the shared folder and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
