"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its arc labels."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import PieceTable, text_runs, worker_table

ENCODED_SCHEMA = "doc_id long, ids array<int>"
#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Transitions kept in the table before it starts afresh; bounds memory, not results.
KEPT_TRANSITIONS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for themselves."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(k if k in plain else next(other)) for k in range(256)]


class MergeAutomaton:
    """States are the tokens last read; an arc leads to each token that may follow in a correct encoding.

    It is built merge by merge. Before any merge, every byte may follow every byte. The merge of a and b
    changes three things: the arc b leaves the state of a; a new arc ab joins every state that has the
    arc a at that time; and the state it leads to starts as a copy of b's state at that time. Each merge
    is kept as such a gadget, so the automaton stays as small as the list of merges, and `follows`
    resolves an arc through the gadgets once and then finds it in a table.
    """

    def __init__(self, model: str):
        described = json.loads(model)
        vocabulary, merges = described["model"]["vocab"], described["model"]["merges"]
        byte_of = {letter: k for k, letter in enumerate(byte_letters())}
        self.labels = [b""] * (1 + max([*vocabulary.values(), *(x["id"] for x in described["added_tokens"])]))
        for token, number in vocabulary.items():
            if all(x in byte_of for x in token):
                self.labels[number] = bytes(byte_of[x] for x in token)
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.numbers = {self.labels[number]: number for token, number in vocabulary.items() if token not in self.special}
        size = len(self.labels)
        self.made, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.removed: dict[tuple[int, int], int] = {}
        for k, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self._add_gadget(k, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self.longest = max(map(len, self.numbers))
        self.shorter = [self._longest_token(x, 0, len(x) - 1) for x in self.labels]
        self.table: dict[tuple[int, int], bool] = {}
        for token, number in self.special.items():
            self.labels[number] = token.encode()

    def _add_gadget(self, k: int, a: int, b: int, merged: int) -> None:
        self.removed.setdefault((a, b), k)
        if self.made[merged] < 0:
            self.made[merged], self.left[merged], self.right[merged] = k, a, b

    def _has_arc(self, state: int, token: int, before: int) -> bool:
        """Whether `token` may follow `state` in the automaton as it was before merge number `before`."""
        while True:
            if self.removed.get((state, token), before) < before:
                return False
            newer = max(self.made[state], self.made[token])
            if newer < 0:
                return True
            if self.made[state] > self.made[token]:
                state, before = self.right[state], newer
            else:
                # A merge takes effect from the left, so the arc it removes no longer carries its own token.
                token, before = self.left[token], newer + 1

    def follows(self, state: int, token: int) -> bool:
        found = self.table.get((state, token))
        if found is None:
            if len(self.table) >= KEPT_TRANSITIONS:
                self.table.clear()
            found = self.table[state, token] = self._has_arc(state, token, len(self.removed) + 1)
        return found

    def _longest_token(self, text: bytes, start: int, end: int) -> int:
        """The longest token of text[start:end] that begins at `start`, or -1."""
        for stop in range(end, start, -1):
            if (found := self.numbers.get(text[start:stop])) is not None:
                return found
        return -1

    def encode_word(self, word: bytes) -> list[int]:
        """The one path of tokens that spells `word`; a place from which no path leads on is left for good."""
        place, path, closed = 0, [], set()
        token = self._longest_token(word, 0, min(len(word), self.longest))
        while place < len(word):
            while token >= 0 and (place + len(self.labels[token]) in closed or path and not self.follows(path[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                place += len(self.labels[token])
                token = self._longest_token(word, place, min(len(word), place + self.longest))
            else:
                closed.add(place)
                last = path.pop()
                place -= len(self.labels[last])
                token = self.shorter[last]
        return path

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


class AutomatonTable(PieceTable):
    """Pre-split words of a text with their token ids; a special token's text is a piece of its own."""

    def __init__(self, model: str):
        self.automaton = MergeAutomaton(model)
        special = "|".join(regex.escape(x) for x in sorted(self.automaton.special, key=len, reverse=True))
        self.special = regex.compile(f"({special})") if special else None
        super().__init__(self._encode)

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        special, encode = self.automaton.special, self.automaton.encode_word
        return [np.array([special[x]] if x in special else encode(x.encode()), np.int32) for x in pieces]

    def split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        parts = self.special.split(text)
        return [x for k, part in enumerate(parts) for x in ([part] if k % 2 else WORDS.findall(part))]


def _ids_batch(doc_ids: pa.Array, found: list[np.ndarray], _) -> pa.RecordBatch:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
    return pa.RecordBatch.from_arrays([doc_ids, ids], ["doc_id", "ids"])


def _encode_batches(batches, model, then: Callable):
    table = worker_table(AutomatonTable, model.value)
    for batch, texts in text_runs(batches):
        found = table.ids([table.split(x.decode("utf-8", "replace")) for x in texts])
        yield then(batch.column("doc_id"), found, table.automaton)


def encode_documents(docs: DataFrame, tokenizer_file: str, then: Callable | None = None, schema: str = ENCODED_SCHEMA) -> DataFrame:
    """The token ids of each whole text, as the byte-level tokenizer in `tokenizer_file` gives them.

    A null or empty text has no ids. Special tokens written in a text become their own ids. `then` turns
    (document ids, id arrays, automaton) into a batch of `schema` before the ids leave the Python worker.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(partial(_encode_batches, model=model, then=then or _ids_batch), schema)


def _decode_batches(batches, model):
    automaton = worker_table(AutomatonTable, model.value).automaton
    for batch in batches:
        texts = [automaton.decode(np.array(x or [], np.int64)) for x in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text spelt by each row's `ids`; null or no ids give an empty text, bytes that are no UTF-8 the replacement character."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = encoded.sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(partial(_decode_batches, model=model), "doc_id long, text string")
