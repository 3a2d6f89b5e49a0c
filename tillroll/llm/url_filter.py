"""URL filter: listed hosts and paths first, then naive Bayes on the words of host and path."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest


class UrlRule(NamedTuple):
    """Judges a host and its subdomains for paths that begin with `path`."""

    verdict: str
    host: str
    path: str


#: Words that mark hosts of advertising, gambling, adult, drug and spam sites; the classifier learns their company.
UNWANTED_WORDS = (
    "ad", "ads", "adult", "bet", "bets", "betting", "casino", "click", "crack", "dating", "escort", "gambling",
    "jackpot", "loans", "lottery", "malware", "nude", "pharmacy", "phishing", "pills", "poker", "porn", "sex",
    "slots", "spam", "torrent", "tracker", "viagra", "virus", "warez", "xxx",
)
#: A listed word counts as seen on so many unwanted hosts.
LISTED_WEIGHT = 10
#: Counts of all words are hashed into three rows of this many, so the lexicon has a fixed size and leaves no word out.
LEXICON_BITS = 20
#: The share of places whose counts are taken for chance; a string that is no word passes in all three rows once in a thousand.
COMMON_PLACES = 0.9
#: Words are hashed into this many weights, so the classifier has a fixed size.
N_WEIGHTS = 1 << 18
LONGEST_WORD = 24


def url_host(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?`, `#` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to `?`, `#` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule], field: str) -> Column:
    """`rule` (host and path) or `verdict` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, rule.host + rule.path if field == "rule" else rule.verdict).otherwise(found)
    return found


class HashedCounts:
    """Counts of words in three hashed rows (a count-min sketch), less what other words add to most places.

    With few words most places are empty and nothing is taken off. With very many, only words that stand out from
    the rest count, so a string that is no word stays unknown however many words there are.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.noise = np.quantile(rows, COMMON_PLACES, axis=1).astype(np.int64).tolist()

    @staticmethod
    def places(word: str) -> list[int]:
        # The same hash as Spark's xxhash64.
        number = xxh64_intdigest(word.encode("utf-8", "replace"), 42)
        return [(number >> (k * LEXICON_BITS)) % (1 << LEXICON_BITS) for k in range(3)]

    def add(self, word: str, count: int) -> None:
        self.rows[range(3), self.places(word)] += count

    def get(self, word: str) -> int:
        first, second, third = self.places(word)
        # Most pieces of a name are no words, which the first row shows.
        if (found := self.rows.item(0, first) - self.noise[0]) <= 0:
            return 0
        return max(0, min(found, self.rows.item(1, second) - self.noise[1], self.rows.item(2, third) - self.noise[2]))

    def total(self) -> int:
        return int(self.rows[0].sum())


class Segmenter:
    """Splits joined names into the most likely words by their frequencies (Viterbi)."""

    def __init__(self, counts: dict[str, int] | HashedCounts):
        self.total = math.log((counts.total() if isinstance(counts, HashedCounts) else sum(counts.values())) + 1)
        self.count = lru_cache(maxsize=100_000)(counts.get)
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            choices = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                # An unknown word costs more the longer it is.
                count = self.count(word)
                cost = self.total - math.log(count) if count else self.total + 3.0 * len(word)
                choices.append((best[start][0] + cost, start))
            best.append(min(choices))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def host_words(self, host: str) -> list[str]:
        return [word for part in re.findall(r"[^\W\d_]+", host) for word in self.split(part)]


def _weight_of(kind: str, word: str) -> int:
    return xxh3_64_intdigest(f"{kind}:{word}".encode()) % N_WEIGHTS


def _path_words(path: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", path.lower())


def _training_batches(batches, lexicon):
    """(weight, unwanted) for each word of a host and for each of its paths' words."""
    segmenter, listed = Segmenter(lexicon.value), {*UNWANTED_WORDS}
    for batch in batches:
        made = []
        for host, word in zip(batch.column("host").to_pylist(), batch.column("word").to_pylist()):
            words = segmenter.host_words(host)
            unwanted = not listed.isdisjoint(words)
            made += [(_weight_of("host", x), unwanted) for x in words] if word is None else [(_weight_of("path", word), unwanted)]
        columns = list(zip(*made)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.bool_())], ["weight", "unwanted"])


class UrlModel(NamedTuple):
    lexicon: HashedCounts
    weights: np.ndarray
    prior: float


def fit_urls(urls: DataFrame) -> UrlModel:
    """Learn words and their weights from all hosts of `urls` (host, path); each host counts a word once.

    What stands on one host alone is taken for a name, not a word.
    Hosts whose names hold a listed word teach what unwanted hosts look like, all others what wanted ones do.
    """
    hosts = urls.select("host").where("host != ''").distinct()
    paths = urls.where("host != ''").select("host", F.explode(F.split(F.lower("path"), r"[^\p{L}]+")).alias("word")).where("word != ''").distinct()
    parts = hosts.select("host", F.explode(F.split("host", r"[^\p{L}]+")).alias("word")).where("word != ''").union(paths)
    common = parts.where(F.length("word") <= LONGEST_WORD).groupBy("word").count().where("count > 1")
    size, number = 1 << LEXICON_BITS, F.xxhash64("word")
    places = [F.shiftrightunsigned(number, k * LEXICON_BITS).bitwiseAND(F.lit(size - 1)) + k * size for k in range(3)]
    placed = common.select(F.explode(F.array(*places)).alias("place"), "count").groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    rows = np.zeros(3 * size, np.int64)
    rows[placed.column("place").to_numpy()] = placed.column("count").to_numpy()
    lexicon = HashedCounts(rows.reshape(3, size))
    for word in UNWANTED_WORDS:
        lexicon.add(word, LISTED_WEIGHT)
    sent = urls.sparkSession.sparkContext.broadcast(lexicon)
    words = hosts.select("host", F.lit(None).cast("string").alias("word")).union(paths)
    counts = words.mapInArrow(partial(_training_batches, lexicon=sent), "weight int, unwanted boolean").groupBy("weight", "unwanted").count().toArrow()
    seen = np.zeros((2, N_WEIGHTS))
    seen[counts.column("unwanted").to_numpy().astype(int), counts.column("weight").to_numpy()] = counts.column("count").to_numpy()
    smoothing, totals = 0.1, seen.sum(1, keepdims=True)
    used = (totals.sum() > 0) * (seen.sum(0) > 0).sum() + 1
    for word in UNWANTED_WORDS:
        # Counted after the totals, so that listed words leave the weights of all others alone.
        seen[1, _weight_of("host", word)] += LISTED_WEIGHT
        seen[1, _weight_of("path", word)] += 1
    chances = (seen + smoothing) / (totals + smoothing * used)
    weights = np.where(seen.sum(0) > 0, np.log(chances[1]) - np.log(chances[0]), 0.0)
    return UrlModel(lexicon, weights, math.log(0.1))


def _score_batches(batches, model):
    lexicon, weights, prior = model.value
    segmenter = Segmenter(lexicon)

    @lru_cache(maxsize=100_000)
    def host_score(host: str) -> float:
        return float(sum(weights[_weight_of("host", x)] for x in segmenter.host_words(host)))

    for batch in batches:
        urls = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
        scores = [prior + host_score(host) + float(sum(weights[_weight_of("path", x)] for x in _path_words(path))) for host, path in urls]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "unwanted_score"])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """The key, host, path, rule, verdict (`allow` or `block`) and unwanted_score of every row.

    The longest fitting rule decides; without one, a row is blocked if its score is above 0, that is, if its
    words are likelier on unwanted hosts. A null url, or one without `://`, has an empty host and path and is
    allowed. Only key and url are read.
    """
    urls = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    sent = pages.sparkSession.sparkContext.broadcast(tuple(fit_urls(urls)))
    scored = urls.mapInArrow(partial(_score_batches, model=sent), f"{urls.schema.simpleString()[7:-1]}, unwanted_score double")
    host, path = F.col("host"), F.col("path")
    learnt = F.when((host != "") & (F.col("unwanted_score") > 0), "block").otherwise("allow")
    verdict = F.coalesce(longest_rule(host, path, rules, "verdict"), learnt)
    return scored.select(key, "host", "path", longest_rule(host, path, rules, "rule").alias("rule"), verdict.alias("verdict"), "unwanted_score")
