"""Quality rules from how a public vocabulary splits a text: rejection bands for each language."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.pieces import PieceTable, text_runs, worker_table

#: What is measured of each text, in this order; the last three describe its tokens.
MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "chars_per_token": "double",
    "byte_share": "double",
    "token_entropy": "double",
}
BANDED = ("chars_per_token", "byte_share", "token_entropy")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A language is a key of the band table only if it is written as a two-letter code, so the table has a fixed bound.
LANGUAGE_CODE = re.compile("[a-z]{2}")

#: Kind of each byte: 0 inside a character, 1 white space, 2 symbol, 3 another character's first byte.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[0x80:0xC0] = 0
_KINDS[[0x20, *range(0x09, 0x0E)]] = 1
_KINDS[[*b"#*$%&|<>"]] = 2
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def vocabulary_table(model: bytes) -> PieceTable:
    """Table over white-space separated words for a SentencePiece model with byte fallback; byte tokens count as negative."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    sign = np.array([-1 if processor.is_byte(k) else 1 for k in range(processor.vocab_size())], np.int32)

    def encode(words: list[bytes]) -> list[np.ndarray]:
        found = processor.encode([x.decode("utf-8", "replace") for x in words], num_threads=1)
        return [sign[x] * np.array(x, np.int32) if x else np.zeros(0, np.int32) for x in found]

    return PieceTable(encode)


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(numbers) < 4:
        return 0
    n = numbers.astype(np.uint64) + np.uint64(1)
    windows = n[:-2] * _MIX[0] + n[1:-1] * _MIX[1] + n[2:] * _MIX[2]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(n), bool)
    for k in range(3):
        covered[k : k + len(found)] |= found
    return int(covered.sum())


def _measure(text: bytes, numbers: np.ndarray, tokens: np.ndarray) -> tuple:
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=4)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    chars, n = int(kinds[2] + kinds[3]), len(tokens)
    ratio = share = entropy = None
    if n:
        ordered = np.sort(tokens)
        counts = np.diff(np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [n]]))
        ratio, share = chars / n, float(np.count_nonzero(tokens < 0)) / n
        # Bits per token as a share of what n different tokens would have, so that long and short texts compare.
        entropy = float(1 - (counts * np.log2(counts)).sum() / (n * np.log2(n))) if n > 1 else 1.0
    return len(numbers), chars, int(kinds[2]), len(lines) - len(set(lines)), repeated_words(numbers), ratio, share, entropy


def _measure_batches(batches, model, text_column: str):
    table = worker_table(vocabulary_table, model.value)
    for batch, texts in text_runs(batches, text_column):
        found = table.numbers_and_ids([x.split() for x in texts])
        columns = zip(*[_measure(text, numbers, ids) for text, (numbers, ids) in zip(texts, found)])
        made = [pa.array(x, pa.int64() if kind == "long" else pa.float64()) for x, kind in zip(columns, MEASURES.values())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(made, list(MEASURES))], [*batch.schema.names, "measures"])


def measure_texts(docs: DataFrame, vocabulary_file: str, text_column: str = "text") -> DataFrame:
    """`docs` with a struct `measures` (see MEASURES) of each whole text; null and empty texts have no words or tokens.

    Words are runs of characters other than ASCII white space. The vocabulary file is read here and sent to the tasks.
    """
    with open(vocabulary_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    measures = T.StructType([T.StructField(k, T.LongType() if v == "long" else T.DoubleType()) for k, v in MEASURES.items()])
    schema = T.StructType([*docs.schema.fields, T.StructField("measures", measures)])
    return docs.mapInArrow(partial(_measure_batches, model=model, text_column=text_column), schema)


def fails_base_rules(measures: str = "measures") -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    m = F.col(measures)
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def language_key(lang: str = "lang") -> Column:
    """The language a document's band is looked up by; all that is not a two-letter code shares one band."""
    code = F.lower(F.trim(F.col(lang)))
    return F.when(code.rlike(f"^{LANGUAGE_CODE.pattern}\\z"), code).otherwise(F.lit("other"))


#: A measure may lie this many standard deviations from its language's median (the deviation is taken from
#: the quartiles), and at least this far off: a share of the median, or a plain difference for byte_share.
BAND_DEVIATIONS = 4.0
LEAST_WIDTHS = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.06}
_QUARTILE_DEVIATIONS = 0.6745
#: A source with fewer rows of a class weighs less than others there.
FEW_ROWS = 30
#: What all rows of a source weigh in their own class; towards the neighbouring classes they weigh a hundredth.
OWN_WEIGHT = 1_000_000_000


def _size_class(measures: str = "measures") -> Column:
    """Texts compare with those of about their length, as a longer text repeats more of its tokens."""
    return F.floor(F.log2(F.greatest(F.col(measures)["n_words"], F.lit(1)))).cast("int")


def language_bands(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The band of each measure, for each language and size class, from all documents that pass the base rules.

    Copies have equal measures and count once. Sources with many rows of a class weigh the same, so that junk from
    one cannot widen the band; without a `source` column all rows are of one. Rows also count a little towards the next
    smaller and larger class, which decides where a class has few rows of its own. There are at most 677
    languages times 42 size classes, and measures are rounded, so each band comes from a bounded number of values.
    """
    group = ["band_language", "band_size", "band_source"]
    origin = F.col(source).cast("string") if source in measured.columns else F.lit("")
    values = (
        measured.where(~fails_base_rules())
        .select(language_key(lang).alias(group[0]), _size_class().alias(group[1]), F.xxhash64(origin).alias(group[2]), *[F.round(F.col("measures")[x], 3).alias(x) for x in BANDED])
        .distinct()
    )
    alike = values.groupBy(*group, *BANDED).agg(F.count("*").alias("rows"))
    sizes = alike.groupBy(*group).agg(F.sum("rows").alias("source_rows"))
    step = F.explode(F.array(*[F.lit(x) for x in (-1, 0, 1)]))
    weight = (F.when(F.col("step") == 0, OWN_WEIGHT).otherwise(OWN_WEIGHT // 100) * F.col("rows") / F.greatest("source_rows", F.lit(FEW_ROWS))).cast("long") + 1
    weighed = alike.join(sizes, group).withColumn("step", step).withColumn("weight", weight).withColumn("band_size", F.col("band_size") + F.col("step"))
    quartiles = weighed.groupBy("band_language", "band_size").agg(*[F.percentile(x, [0.25, 0.5, 0.75], F.col("weight")).alias(x) for x in BANDED])
    bands = []
    for name in BANDED:
        low, middle, high = (F.col(name)[k] for k in range(3))
        least = LEAST_WIDTHS[name] * (F.lit(1.0) if name == "byte_share" else middle)
        bands += [
            (middle - F.greatest(BAND_DEVIATIONS / _QUARTILE_DEVIATIONS * (middle - low), least)).alias(f"least_{name}"),
            (middle + F.greatest(BAND_DEVIATIONS / _QUARTILE_DEVIATIONS * (high - middle), least)).alias(f"most_{name}"),
        ]
    return quartiles.select("band_language", "band_size", *bands)


def judge_documents(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """`measured` with `base_failed` and `kept`: the base rules passed and every measure within its language's band.

    `measured` is read twice, so it should be a stored table. A text without words fails the base rules.
    """
    within = [F.col("measures")[x].between(F.col(f"least_{x}"), F.col(f"most_{x}")) for x in BANDED]
    kept = ~F.col("base_failed")
    for condition in within:
        kept = kept & F.coalesce(condition, F.lit(True))
    keyed = measured.withColumns({"band_language": language_key(lang), "band_size": _size_class(), "base_failed": fails_base_rules()})
    judged = keyed.join(F.broadcast(language_bands(measured, lang)), ["band_language", "band_size"], "left").withColumn("kept", kept)
    return judged.select(*measured.columns, "base_failed", "kept")
