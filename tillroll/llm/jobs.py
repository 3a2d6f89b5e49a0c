"""Jobs that run the text operators on stored tables: functions of (spark, tables folder).

Vocabulary files come from the folder named by the environment variable TOKENIZER_DIR, unless given.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.best_fit import pack_in_fewest
from tillroll.llm.bpe_automaton import encode_documents
from tillroll.llm.centroids import cluster_vectors
from tillroll.llm.fertility import judge_documents, measure_texts
from tillroll.llm.jaccard_join import jaccard_classes, split_by_keys
from tillroll.llm.ordinal_quality import best_cut, fit_quality, grade_documents, rated_sample
from tillroll.llm.packing import pack_documents
from tillroll.llm.sharding import number_in_shards, rendezvous_shard
from tillroll.llm.url_filter import UrlRule, judge_urls
from tillroll.llm.vector_codes import compress_vectors
from tillroll.llm.vector_join import vector_classes
from tillroll.llm.wrappers import extract_pages
from tillroll.sources.tables import read_table, stored

#: Hosts and paths judged by hand; the longest that fits a url decides.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
#: One in so many rated documents is held out to choose the chance from which documents are kept.
HELD_OUT = 5


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 poor text, 1 good text with abuse in it, 2 good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`docs` with their grades and `kept`: false if the text or a passage of it is too unlikely to be good and free of abuse."""
    documents, ratings = read_table(spark, tables_dir, "documents"), rated_sample(document_ratings(read_table(spark, tables_dir, "labels")))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    model = fit_quality(documents, ratings.where(~held_out), 3)
    kept = F.coalesce(F.col("worst_passage") >= best_cut(documents, ratings.where(held_out), model), F.lit(True))
    return grade_documents(docs, model).withColumn("kept", kept)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, the chance of the best grade, and whether to keep it."""
    graded = graded_documents(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir)
    return graded.select("doc_id", "expected_grade", F.col("grade_tails")[1].alias("best_grade_chance"), "kept")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard by its id, its place there, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_in_shards(records, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _encoding_digests(doc_ids: pa.Array, found: list, automaton) -> pa.RecordBatch:
    columns = [
        doc_ids,
        pa.array([len(x) for x in found], pa.int64()),
        pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in found], pa.string()),
        pa.array([hashlib.sha256(automaton.decode(x).encode()).hexdigest() for x in found], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Fingerprints of every document's token ids and of the text they decode to, to compare tokenizers by."""
    docs = read_table(spark, tables_dir, "documents")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), _encoding_digests, schema)


def judged_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`docs` with `measures`, `base_failed` and `kept`; they are stored once, as the bands need all measures first."""
    return judge_documents(stored(measure_texts(docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir)), "token_quality"))


def token_quality(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word and token measures of every document, and whether they pass the rules and their language's bands."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(measure_texts(docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir)).drop("text"), "token_quality")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = ["chars_per_token", "byte_share", "token_entropy"]
    judged = judge_documents(measured)
    return judged.select("doc_id", *[F.col("measures")[x].alias(x) for x in measures], "base_failed", "kept", *[F.col("measures")[x].alias(x) for x in more])


def _checksums(ids: pa.ListArray) -> pa.Array:
    """CRC-32 of each list of token ids, as little-endian 32-bit numbers."""
    values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def _part_digests(parts: pa.RecordBatch) -> pa.RecordBatch:
    ids = parts.column("ids")
    columns = [parts.column("doc_id"), parts.column("start"), pc.list_value_length(ids).cast(pa.int64()), _checksums(ids)]
    rest = ["doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([*columns, *[parts.column(x) for x in rest]], ["doc_id", "start", "length", "ids_crc32", *rest])


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each part of each document lies in the packed sequences, with a checksum of its ids."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir), then=_part_digests, schema=schema)


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def fewest_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few sequences of 4,096 tokens as can be found, only longer ones cut, with checksums of their ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_in_fewest(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir), of_ids=_checksums, content="ids_crc32 long")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict, with the listed rule that gave it, if one did."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def text_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and its class of near copies."""
    return jaccard_classes(read_table(spark, tables_dir, "documents"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` without those that have a near copy of smaller id."""
    dropped = stored(jaccard_classes(docs).where("component_id != doc_id").select("doc_id"), "near_copies")
    likely, others = split_by_keys(docs, "doc_id", dropped)
    return others.union(likely.join(dropped, "doc_id", "left_anti").select(docs.columns))


def embedding_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near copies with the same label, its class, and whether it stands for the class."""
    return vector_classes(read_table(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's cluster and distance, with the inertia and a fingerprint of the cluster's centroid."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector as a code of four bytes, with what it loses by it."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
