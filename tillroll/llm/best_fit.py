"""Packing documents into as few sequences as possible: dominance reduction, then best fit.

Only how many documents have each length matters, so the packing is planned on these counts - at most
`capacity` numbers, whatever the corpus - and documents of equal length are dealt to its places by number.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.llm.pieces import worker_table
from tillroll.llm.word_ids import WordIds, encoded_runs
from tillroll.sources.tables import stored


def dominating_set(counts: np.ndarray, longest: int, capacity: int) -> list[int] | None:
    """Lengths that share a sequence with one of `longest` in some best packing, or None if none is proven.

    A set is proven if whatever else could lie beside `longest` fits in the places of the set's members: then
    exchanging them never takes more sequences (the dominance criterion of Martello and Toth).
    """
    room = capacity - longest
    left = counts[: room + 1].copy()
    if longest <= room:
        left[longest] -= 1
    sizes = np.flatnonzero(left)
    if not len(sizes):
        return []
    largest = int(sizes[-1])
    small = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if largest == room or len(small) < 2 or small[:2].sum() > room:
        return [largest]
    if len(small) == 3 and small.sum() <= room:
        return None
    # At most two more fit beside `longest`.
    fitting = sizes[np.searchsorted(sizes, room - sizes, "right") - 1]
    pairs = np.where(fitting + sizes <= room, fitting + sizes, 0)
    if pairs.max() <= largest:
        return [largest]
    left[largest] -= 1
    second = np.flatnonzero(left[: room - largest + 1])
    if not len(second):
        return None
    larger = np.flatnonzero(left[second[-1] + 1 :])[:2] + second[-1] + 1
    two = np.append(np.repeat(larger, np.minimum(left[larger], 2)), largest)[:2]
    return [largest, int(second[-1])] if len(two) < 2 or two.sum() > room else None


class SequencePlan:
    """Runs of places: `count` documents of one length, `each` to a sequence, from a first sequence and offset on."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placed = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, count: int, each: int, first: int, offset: int) -> None:
        self.runs.append((length, int(self.placed[length]), each, first, offset))
        self.placed[length] += count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents, each given by its length and its number among those of this length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        found = runs[np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (lengths << 48) + numbers, "right") - 1]
        turn = numbers - found[:, 1]
        return found[:, 3] + turn // found[:, 2], found[:, 4] + turn % found[:, 2] * lengths


def reduce_lengths(counts: np.ndarray, plan: SequencePlan) -> np.ndarray:
    """Places all documents whose sequences dominance proves, longest first; returns the counts of the others."""
    left = counts.copy()
    for longest in range(plan.capacity, 0, -1):
        while left[longest] and (others := dominating_set(left, longest, plan.capacity)) is not None:
            together = [longest, *others]
            times = min(int(left[x]) // together.count(x) for x in together)
            first, offset = plan.open(times), 0
            for length in together:
                plan.place(length, times, 1, first, offset)
                left[length] -= times
                offset += length
    return left


def best_fit(counts: np.ndarray, plan: SequencePlan) -> None:
    """Places documents, longest first, each where it leaves the least room; equal sequences are filled together."""
    rooms: dict[int, list[tuple[int, int]]] = {}
    filled = np.zeros(plan.capacity + 1, bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        count = int(counts[length])
        while count:
            fitting = np.flatnonzero(filled[length:])
            room = length + int(fitting[0]) if len(fitting) else plan.capacity
            each = room // length
            if len(fitting):
                first, sequences = rooms[room].pop()
                filled[room] = bool(rooms[room])
            else:
                sequences = -(-count // each)
                first = plan.open(sequences)
            full = min(sequences, count // each)
            rest = min(count - full * each, each) if full < sequences else 0
            for start, number, taken in ((first, full, each), (first + full, int(rest > 0), rest), (first + full + (rest > 0), sequences - full - (rest > 0), 0)):
                if number:
                    if taken:
                        plan.place(length, number * taken, taken, start, plan.capacity - room)
                    if after := room - taken * length:
                        rooms.setdefault(after, []).append((start, number))
                        filled[after] = True
            count -= full * each + rest


def plan_sequences(counts: np.ndarray, capacity: int) -> SequencePlan:
    """A packing of counts[k] documents of each length k up to `capacity`."""
    plan = SequencePlan(capacity)
    best_fit(reduce_lengths(counts, plan), plan)
    return plan


def _cut(batches, model, capacity: int, end_id: int, of_ids: Callable) -> Iterator[pa.RecordBatch]:
    task, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch, ids, bounds in encoded_runs(batches, worker_table(WordIds, model.value)):
        # Every document is closed by `end_id`, which moves the later ones on by one place.
        stops = np.arange(1, len(bounds)) + bounds[1:]
        ids, bounds = np.insert(ids, bounds[1:], np.int32(end_id)), np.append(0, stops)
        pieces = -(-np.diff(bounds) // capacity)
        document = np.repeat(np.arange(len(pieces)), pieces)
        piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = piece * capacity
        lengths = np.minimum(capacity, np.diff(bounds)[document] - starts)
        begins = bounds[document] + starts
        order = np.argsort(lengths, kind="stable")
        firsts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        numbers = np.empty_like(lengths)
        numbers[order] = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order))) + met[lengths[order]]
        met += np.bincount(lengths, minlength=capacity + 1)
        content = of_ids(pa.ListArray.from_arrays(pa.array(np.append(begins, len(ids)), pa.int32()), pa.array(ids)))
        columns = [batch.column("doc_id").take(pa.array(document)), pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(lengths), content]
        columns += [pa.array(np.full(len(piece), task, np.int32)), pa.array(numbers)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "content", "task", "number"])


def _place(batches, plan) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequence, offset = plan.value.places(*(batch.column(x).to_numpy() for x in ("length", "number")))
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])


def pack_in_fewest(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    of_ids: Callable[[pa.ListArray], pa.Array] = lambda ids: ids,
    content: str = "ids array<int>",
) -> DataFrame:
    """Token ids of every document, closed by `end_id`, in as few sequences of at most `capacity` ids as are found.

    Only documents longer than `capacity` are cut, into pieces of `capacity` ids and a rest. Each row is a piece:
    doc_id, piece (from 0), start (ids of the document before it), length, its ids, sequence_id and offset. A
    null or empty text is a document of one id. Repeated rows are packed once each; no documents give no rows.
    `of_ids` turns the lists of ids into the column `content` before they leave the Python worker.

    Pieces are stored once with their number among those of equal length, so a lost executor moves none.
    The tokenizer must drop white space and end words in `</w>`; its file is read here and sent to the tasks.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        model = context.broadcast(json.dumps(json.load(file)))
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    name, kind = content.split(" ", 1)
    schema = f"doc_id long, piece int, start long, length long, content {kind}"
    cut = partial(_cut, model=model, capacity=capacity, end_id=end_id, of_ids=of_ids)
    pieces = stored(columns.mapInArrow(cut, f"{schema}, task int, number long"), "best_fit")
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "best_fit")
    counts = np.zeros(capacity + 1, np.int64)
    for x in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[x.length] = x.pieces
    plan = context.broadcast(plan_sequences(counts, capacity))
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).select("doc_id", "piece", "start", "length", "content", (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(partial(_place, plan=plan), f"{schema}, sequence_id long, offset long").withColumnRenamed("content", name)
