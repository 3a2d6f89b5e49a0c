"""Clusters, codes and smallest packings against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest

from tillroll.llm import best_fit, centroids, dual_tree, vector_codes, whole_vectors
from tillroll.llm.jobs import fewest_sequences

RANDOM = np.random.Generator(np.random.PCG64(11))
SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster int"


def vector_rows(dimensions: int) -> list[tuple]:
    """Groups of close vectors, equal ones, and vectors that must be left out; the last two columns clash with results."""
    centres = RANDOM.standard_normal((6, dimensions))
    vectors = [centres[k % 6] + 0.2 * RANDOM.standard_normal(dimensions) for k in range(150)] + [centres[0]] * 30
    rows = [(k, [float(np.float32(x)) for x in v], None if k % 7 == 0 else k % 3, "x", 1) for k, v in enumerate(vectors)]
    odd = [None, [], [None] * dimensions, [float("nan"), *[1.0] * (dimensions - 1)], [*[1.0] * (dimensions - 1), float("inf")]]
    return rows + [(1000 + k, v, 0, "x", 1) for k, v in enumerate(odd)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = ((points[:, None] - entries) ** 2).sum(2)
    return apart.argmin(1), apart.min(1)


def moved(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    chosen, _ = nearest(points, entries)
    return np.array([points[chosen == k].sum(0) // (chosen == k).sum() if (chosen == k).any() else x for k, x in enumerate(entries)])


@pytest.mark.parametrize("run_size", [16, 1 << 15])
def test_clusters_equal_plain_rounds(spark, monkeypatch, run_size):
    monkeypatch.setattr(centroids, "RUN_SIZE", run_size)
    rows = vector_rows(9)
    kept = rows[:180]
    points = np.floor(256 * np.array([x[1] for x in kept])).astype(np.int64)
    first = sorted(range(180), key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:8]
    middle = points[first]
    for _ in range(3):
        middle = moved(points, middle)
    chosen, distance = nearest(points, middle)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: r for r in centroids.cluster_vectors(frame, clusters=8, rounds=3, dimensions=9).collect()}
    assert {k: (r.cluster, r.distance) for k, r in found.items()} == {k: (chosen[k], distance[k]) for k in range(180)}
    for k, r in found.items():
        assert (r.cluster_inertia, r.inertia) == (distance[chosen == chosen[k]].sum(), distance.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[chosen[k]])).encode()).hexdigest()
    assert centroids.cluster_vectors(frame.where("vec_id >= 1000"), dimensions=9).count() == 0
    assert centroids.cluster_vectors(frame.where("vec_id < 3"), dimensions=9).where("distance = 0").count() == 3


@pytest.mark.parametrize("run_size", [70, 1 << 14])
def test_codes_equal_plain_rounds(spark, monkeypatch, run_size):
    monkeypatch.setattr(vector_codes, "RUN_SIZE", run_size)
    monkeypatch.setattr(dual_tree, "LEAF_SIZE", 8)
    rows = vector_rows(8)
    parts = np.split(np.floor(1024 * np.array([x[1] for x in rows[:180]])).astype(np.int64), 4, axis=1)
    books = [x[:20] for x in parts]
    for _ in range(2):
        books = [moved(x, book) for x, book in zip(parts, books)]
    codes, errors = zip(*(nearest(x, book) for x, book in zip(parts, books)))
    error, by_label = sum(errors), defaultdict(int)
    for row, lost in zip(rows, error):
        by_label[row[2]] += lost
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel()).encode()).hexdigest()
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, vector_codes.compress_vectors(frame, entries=20, rounds=2).collect()))
    assert found == [(k, "".join(f"{x[k]:02x}" for x in codes), error[k], by_label[rows[k][2]], digest) for k in range(180)]
    assert vector_codes.compress_vectors(frame.where("vec_id >= 1000")).count() == 0


def test_trees_settle_separate_groups_as_a_whole():
    groups = np.repeat([[0, 0], [1000, 0], [0, 1000], [1000, 1000]], 64, axis=0) + RANDOM.integers(0, 50, (256, 2))
    points = dual_tree.Tree(groups[dual_tree.tree_order(groups, 16)], 16)
    entries = np.array([[20, 20], [1020, 20], [20, 1020], [1020, 1020], *([9000 + k, 9000] for k in range(4))])
    settled, single = dual_tree.nearest_entries(points, entries)
    assert sum(len(nodes) for _, nodes, _ in settled) <= 8 and not single
    sums, counts = dual_tree.entry_sums(points, entries)
    assert counts.tolist() == [64] * 4 + [0] * 4 and (sums[0] == groups[:64].sum(0)).all()


def test_components_too_large_for_exact_sums_are_refused():
    with pytest.raises(ValueError, match="must stay below"):
        whole_vectors.floor_scaled(np.array([[1.0, 1e30]]), 256)


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every way to fill one around the longest piece left."""

    @lru_cache(None)
    def needed(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        fills = {left[1:]}
        open_fills = [(capacity - left[0], 0, left[1:])]
        while open_fills:
            room, start, rest = open_fills.pop()
            for k in range(start, len(rest)):
                if rest[k] <= room:
                    after = rest[:k] + rest[k + 1 :]
                    fills.add(after)
                    open_fills.append((room - rest[k], k, after))
        return 1 + min(map(needed, fills))

    return needed(tuple(sorted(lengths, reverse=True)))


def test_reduction_keeps_a_best_packing():
    for trial in range(150):
        capacity = int(RANDOM.integers(8, 40))
        lengths = RANDOM.integers(1 if trial % 2 else capacity // 5 + 1, capacity * 2 // 3 + 1, RANDOM.integers(0, 10))
        counts = np.bincount(lengths, minlength=capacity + 1)
        plan = best_fit.SequencePlan(capacity)
        rest = np.repeat(np.arange(capacity + 1), best_fit.reduce_lengths(counts, plan))
        assert plan.sequences + fewest(tuple(rest.tolist()), capacity) == fewest(tuple(lengths.tolist()), capacity)


def test_documents_fill_few_sequences_without_gaps(spark, tmp_path):
    from tokenizers import Tokenizer

    words = np.array(["sun", "moon", "rivers", "Über", "12,5", "stone."])
    texts = [None, "", "  ", "one", "a b " * 9000, *(" ".join(RANDOM.choice(words, n)) for n in RANDOM.integers(1, 6000, 60)), "same", "same"]
    frame = spark.createDataFrame([(k, x, 7, 1) for k, x in enumerate(texts)], "doc_id long, text string, number int, task int")
    frame.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = {k: len(tokenizer.encode(x or "", add_special_tokens=False).ids) + 1 for k, x in enumerate(texts)}
    rows = fewest_sequences(spark, str(tmp_path)).collect()
    expected = {(k, p, p * 4096, min(4096, n - p * 4096)) for k, n in sizes.items() for p in range(-(-n // 4096))}
    assert len(rows) == len(expected) and {(r.doc_id, r.piece, r.start, r.length) for r in rows} == expected
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 4096 and len(used) <= sum(sizes.values()) / 4096 + 3
    spark.createDataFrame([], frame.schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert fewest_sequences(spark, str(tmp_path / "none")).count() == 0
