"""Quality classifier: ordinal cumulative-link regression on hashed text features."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tillroll.llm.pieces import PieceTable, text_runs, worker_table

#: Features are hashed into this many weights: half for words, half for word shapes and repetition.
N_WEIGHTS = 1 << 18
#: A word counts as evidence once it occurs in this many of the rated texts.
LEAST_TEXTS = 5
#: Rated documents a model is fitted on, at most; which ones depends on their ids alone.
MAX_RATED = 12_000
#: Longer texts are also graded in passages of at most so many words.
PASSAGE_WORDS = 200

_LETTERS = ((re.compile(r"[^\W\d_]*[^\W\d_A-Z][^\W\d_]*"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "0"))


def _word_features(words: list[bytes]) -> list[np.ndarray]:
    """For each word, a feature of its letters in lower case and one of its shape, such as `a,` or `A!!`."""
    half, made = N_WEIGHTS // 2, np.empty((len(words), 2), np.int32)
    for k, word in enumerate(words):
        text = word.decode("utf-8", "replace")
        shape = text
        for pattern, letter in _LETTERS:
            shape = pattern.sub(letter, shape)
        made[k] = xxh3_64_intdigest(text.lower().strip(".,;:!?\"'()").encode()) % half, half + xxh3_64_intdigest(shape.encode()) % half
    return list(made)


def feature_table(_) -> PieceTable:
    return PieceTable(_word_features)


def _features(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features of a text and their values: 1 for a word that occurs, the share of words for a shape."""
    n, half = len(pairs) // 2, N_WEIGHTS // 2
    if not n:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    words = np.unique(pairs[::2])
    shapes, counts = np.unique(pairs[1::2], return_counts=True)
    variety = half + int(10 * len(words) / n)
    return np.concatenate([words, shapes, [variety]]).astype(np.int32), np.concatenate([np.ones(len(words)), 4 * counts / n, [1]]).astype(np.float32)


def _feature_batches(batches, text_column: str):
    table = worker_table(feature_table, None)
    for batch, texts in text_runs(batches, text_column):
        made = [_features(x) for x in table.ids([t.split() for t in texts])]
        columns = [pa.array([x[k] for x in made], pa.list_(kind)) for k, kind in enumerate((pa.int32(), pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), *columns], ["grade", "features", "feature_values"])


@dataclass
class OrdinalModel:
    """P(grade > k) = logistic(weights · features - thresholds[k]), with rising thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probability of each grade or a better one, for grades 1 and up."""
        return _logistic(float((self.weights[features] * values).sum()) - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(
    features: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 500, rate: float = 0.05, decay: float = 2e-4
) -> OrdinalModel:
    """Maximum likelihood by Adam over all rated texts; deterministic. Grades are 0 to n_grades - 1; some may be missing."""
    grades, sizes = np.asarray(grades, np.int64), np.fromiter(map(len, features), np.int64, len(features))
    flat, value, row = np.concatenate(features), np.concatenate(values).astype(np.float64), np.repeat(np.arange(len(features)), sizes)
    common = np.bincount(flat, minlength=N_WEIGHTS)[flat] >= LEAST_TEXTS
    used, flat = np.unique(flat[common], return_inverse=True)
    value, row = value[common], row[common]
    above = (np.bincount(grades, minlength=n_grades)[::-1].cumsum()[::-1][1:] + 0.5) / (len(grades) + 1)
    start = np.maximum.accumulate(np.log((1 - above) / above) + 1e-3 * np.arange(n_grades - 1))
    # The first threshold and the logarithms of the steps between thresholds, which keep them in order.
    point = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    bounds = np.full((len(grades), 2), [0.0, 1.0])
    for step in range(1, steps + 1):
        w, gaps = point[: len(used)], np.exp(point[len(used) + 1 :])
        thresholds = point[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, value * w[flat], len(grades))
        low, high = bounds.copy().T
        low[grades > 0] = _logistic(thresholds[grades[grades > 0] - 1] - score[grades > 0])
        high[grades < n_grades - 1] = _logistic(thresholds[grades[grades < n_grades - 1]] - score[grades < n_grades - 1])
        chance = np.maximum(high - low, 1e-12)
        slope = np.bincount(flat, value * (high + low - 1)[row], len(used)) / len(grades) - decay * w
        rise = np.bincount(np.minimum(grades, n_grades - 2), np.where(grades < n_grades - 1, high * (1 - high) / chance, 0), n_grades - 1)
        rise -= np.bincount(np.maximum(grades - 1, 0), np.where(grades > 0, low * (1 - low) / chance, 0), n_grades - 1)
        later = rise[::-1].cumsum()[::-1] / len(grades)
        gradient = np.concatenate([slope, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(N_WEIGHTS, np.float32)
    weights[used] = point[: len(used)]
    return OrdinalModel(weights, point[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(point[len(used) + 1 :]))]))


def rated_sample(ratings: DataFrame, max_rated: int = MAX_RATED) -> DataFrame:
    """(doc_id, grade) of at most `max_rated` rated documents, those whose ids hash lowest; null grades and ids do not count."""
    return (
        ratings.where("doc_id is not null and grade is not null")
        .select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_rated)
    )


def fit_quality(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> OrdinalModel | None:
    """Fit on at most `max_rated` rated documents, those whose ids hash lowest; None if no document has a rating.

    `ratings` has doc_id and grade; null grades and ids do not count.
    """
    rated = docs.select("doc_id", "text").join(F.broadcast(rated_sample(ratings, max_rated)), "doc_id").select("text", "grade")
    found = rated.mapInArrow(partial(_feature_batches, text_column="text"), "grade int, features array<int>, feature_values array<float>").toArrow()
    if not found.num_rows:
        return None
    columns = [found.column(k).combine_chunks() for k in ("features", "feature_values")]
    bounds = columns[0].offsets.to_numpy()[1:-1]
    features, values = (np.split(x.flatten().to_numpy(), bounds - columns[0].offsets[0].as_py()) for x in columns)
    return fit_ordinal(features, values, found.column("grade").to_numpy(), n_grades)


def best_cut(docs: DataFrame, ratings: DataFrame, model: OrdinalModel | None, default: float = 0.5) -> float:
    """The `worst_passage` from which to keep documents, by rated ones that the model was not fitted on.

    There, the share of documents of the best grade that are kept and the share of the next grade that are not add
    up to most. It is `default` if either grade is missing.
    """
    if model is None:
        return default
    rated = docs.select("doc_id", "text").join(F.broadcast(ratings), "doc_id").select("text", "grade")
    found = grade_documents(rated, model).select("grade", "worst_passage").toArrow()
    grades, chances = (found.column(k).to_numpy() for k in ("grade", "worst_passage"))
    best, next_best = (np.sort(chances[grades == len(model.thresholds) - k]) for k in range(2))
    if not len(best) or not len(next_best):
        return default
    gain = np.searchsorted(next_best, best) / len(next_best) - np.searchsorted(best, best) / len(best)
    return float(best[gain.argmax()])


def _worst_passage(model: OrdinalModel, pairs: np.ndarray, whole: float) -> float:
    passages = -(-len(pairs) // (2 * PASSAGE_WORDS))
    if passages < 2:
        return whole
    return min(whole, *(float(model.tails(*_features(x.ravel()))[-1]) for x in np.array_split(pairs.reshape(-1, 2), passages)))


def _grade_batches(batches, model, text_column: str):
    table, fitted = worker_table(feature_table, None), model.value
    for batch, texts in text_runs(batches, text_column):
        ids = table.ids([t.split() for t in texts])
        tails = [fitted.tails(*_features(x)) for x in ids]
        worst = [_worst_passage(fitted, x, float(t[-1])) for x, t in zip(ids, tails)]
        made = [pa.array([float(x.sum()) for x in tails], pa.float64()), pa.array([x.tolist() for x in tails], pa.list_(pa.float64())), pa.array(worst, pa.float64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "expected_grade", "grade_tails", "worst_passage"])


def grade_documents(docs: DataFrame, model: OrdinalModel | None, text_column: str = "text") -> DataFrame:
    """`docs` with `expected_grade` and `grade_tails`, the chances of grade 1 or better, 2 or better, and so on.

    `worst_passage` is the least chance of the best grade that the text or one of its passages has, so that a long
    good text does not outweigh a few bad words. Every text is read whole. Null and empty texts are graded by the
    thresholds alone; without a model all three are null.
    """
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "grade_tails": F.lit(None).cast("array<double>"), "worst_passage": F.lit(None).cast("double")})
    made = [T.StructField("expected_grade", T.DoubleType()), T.StructField("grade_tails", T.ArrayType(T.DoubleType())), T.StructField("worst_passage", T.DoubleType())]
    schema = T.StructType([*docs.schema.fields, *made])
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_grade_batches, model=sent, text_column=text_column), schema)
