"""Harmonic packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import worker_table
from tillroll.llm.word_ids import WordIds, encoded_runs

PACKED_SCHEMA = "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"
def cut_lengths(length: int, capacity: int, padding: float) -> Iterator[tuple[int, int]]:
    """(length, class) of the parts of a document; `class` parts of its class fill one sequence.

    A part stays whole if its class wastes at most `padding` of a sequence; else the largest slot of
    capacity / class that fits is cut off and the rest goes on.
    """
    while length > 0:
        part = min(length, capacity)
        count = capacity // part
        if count * part < (1 - padding) * capacity:
            count += 1
            part = capacity // count
        yield part, count
        length -= part


class _Packer:
    """Open sequences of one worker, one for each class; full ones go to `rows`."""

    def __init__(self, first_id: int, capacity: int, padding: float):
        self.next_id, self.capacity, self.padding = first_id, capacity, padding
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        for length, count in cut_lengths(len(ids), self.capacity, self.padding):
            parts = self.open.setdefault(count, [])
            parts.append((doc_id, start, ids[start : start + length].copy(), len(ids)))
            start += length
            if len(parts) == count:
                self.close(self.open.pop(count))

    def close(self, parts: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in parts:
            self.rows.append((doc_id, start, ids, total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Lay the parts of unfilled sequences end to end: full sequences, then ever smaller powers of two."""
        parts = [x for count in sorted(self.open) for x in self.open[count]]
        left, room, filling = sum(len(x[2]) for x in parts), 0, []
        for doc_id, start, ids, total in parts:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                filling.append((doc_id, start, ids[:room], total))
                taken = len(filling[-1][2])
                start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
                if not room:
                    self.close(filling)
                    filling = []
        self.open = {}

    def batch(self) -> pa.RecordBatch:
        columns, self.rows = [list(x) for x in zip(*self.rows)] or [[]] * 6, []
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in columns[2]], dtype=np.int64)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *columns[2]])))
        return pa.RecordBatch.from_arrays([ids if k == 2 else pa.array(x, pa.int64()) for k, x in enumerate(columns)], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def _pack(batches, model, capacity: int, end_id: int, padding: float, then: Callable):
    packer = _Packer(TaskContext.get().partitionId() << 36, capacity, padding)
    for batch, ids, bounds in encoded_runs(batches, worker_table(WordIds, model.value)):
        for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
            packer.add(doc_id, np.append(ids[start:end], np.int32(end_id)))
        yield then(packer.batch())
    packer.finish()
    yield then(packer.batch())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    padding: float = 1 / 32,
    then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Token ids of every document, closed by `end_id`, packed into sequences of at most `capacity` ids.

    Part lengths fall into classes of capacity/1, capacity/2, ...; a sequence of class k takes k parts,
    so each task fills its own sequences without seeing other tasks, and nothing is shuffled. What is
    left open at a task's end is laid end to end, the last ids in sequences of a power of two.

    Each row is one part of a document: its first position, its ids, the document's number of ids, its
    sequence and its place there. A null or empty text is a document of one id, `end_id`. Repeated rows
    are packed once each. `then` turns each batch of parts into rows of `schema` before they leave the
    Python worker.

    The tokenizer must drop white space and end words in `</w>`; its file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    run = partial(_pack, model=model, capacity=capacity, end_id=end_id, padding=padding, then=then or (lambda x: x))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
