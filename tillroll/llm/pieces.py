"""Token ids of repeated text pieces: each worker encodes a distinct piece once and looks it up afterwards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces a worker keeps before it starts afresh (about 50 MB); bounds memory, not results.
KEPT_PIECES = 250_000
#: Characters of text encoded at a time; one longer text is still taken whole.
RUN_SIZE = 1 << 20


class PieceTable(dict):
    """Numbers of pieces, with the token ids of each piece stored end to end in one array."""

    def __init__(self, encode: Callable[[list], Sequence[np.ndarray]]):
        super().__init__()
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list = []
        self.flat = np.zeros(1 << 16, np.int32)
        self.starts, self.sizes = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.used = 0

    def __missing__(self, piece) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def ids(self, texts: list[list]) -> list[np.ndarray]:
        """Token ids of each text, given as its list of pieces."""
        return [found for _, found in self.numbers_and_ids(texts)]

    def numbers_and_ids(self, texts: list[list]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Numbers of each text's pieces, equal for equal pieces within this call, and its token ids."""
        if len(self) > KEPT_PIECES:
            self.forget()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        self._store_new()
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        found = self.flat[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(total)]
        pieces = np.concatenate([[0], np.cumsum(counts)])
        bounds = np.concatenate([[0], ends])[pieces]
        return [(numbers[p:q], found[a:b]) for p, q, a, b in zip(pieces[:-1], pieces[1:], bounds[:-1], bounds[1:])]

    def _store_new(self) -> None:
        if not self.new:
            return
        encoded = self.encode(self.new)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first, last, end = len(self) - len(self.new), len(self), self.used + int(sizes.sum())
        self.flat = _grown(self.flat, end)
        self.starts, self.sizes = _grown(self.starts, last), _grown(self.sizes, last)
        self.flat[self.used : end] = np.concatenate(encoded)
        self.sizes[first:last] = sizes
        self.starts[first:last] = self.used + np.cumsum(sizes) - sizes
        self.used, self.new = end, []


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


_kept_tables: dict[tuple, PieceTable] = {}


def worker_table(build: Callable, model) -> PieceTable:
    """The table of this Python worker for `build(model)`; kept between tasks, one at a time."""
    if (build, model) not in _kept_tables:
        free_tables()
        _kept_tables[build, model] = build(model)
    return _kept_tables[build, model]


def free_tables() -> None:
    """Give back the memory that earlier stages left in this Python worker."""
    _kept_tables.clear()
    pa.default_memory_pool().release_unused()


def runs(sizes: Sequence[int], run_size: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts of these sizes that begin within the same `run_size` bytes."""
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[:-1]
    firsts = np.flatnonzero(np.diff(starts // run_size, prepend=-1)).tolist()
    yield from zip(firsts, [*firsts[1:], len(starts)])


def text_runs(batches: Iterable[pa.RecordBatch], column: str = "text", run_size: int = RUN_SIZE) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut into runs of about `run_size` bytes of text, each with its texts; a null is an empty text.

    Only one run's texts are held as Python objects at a time.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        for a, b in runs(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), run_size):
            yield batch.slice(a, b - a), [x or b"" for x in texts.slice(a, b - a).to_pylist()]
