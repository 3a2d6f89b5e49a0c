"""Token ids of whole texts by a tokenizer that drops white space and marks the ends of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.pieces import runs

#: Distinct words a worker keeps; beyond it, the half that fewer texts needed is forgotten. Bounds memory, not results.
KEPT_WORDS = 300_000
#: Bytes of text encoded at a time; one longer text is still taken whole.
RUN_SIZE = 1 << 20
#: Words joined into one text for the tokenizer, which is faster than one call for each word.
JOINED_WORDS = 256
TEXTS_A_CALL = 64
#: Marks that end a word become a word of their own: the tokenizer parts them in any case, and fewer distinct words remain.
_END_MARKS = r"([\pL\pN])([.,;:!?]+)(\s|$)"


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + size], laid end to end."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


class WordIds:
    """Distinct words met so far, with the token ids of each; a text's ids are those of its words.

    This holds for tokenizers that drop white space and never join characters across it. Words are kept in
    Arrow arrays, not as Python objects, so a worker can remember many.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = pa.array([], pa.binary())
        self.flat = np.zeros(0, np.int32)
        self.sizes, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and where each text begins and the last one ends; a null has none."""
        parted = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.string()), ""), _END_MARKS, r"\1 \2\3")
        lists = pc.ascii_split_whitespace(parted)
        coded = lists.flatten().cast(pa.binary()).dictionary_encode()
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        starts, sizes = np.cumsum(self.sizes, dtype=np.int64) - self.sizes, self.sizes[numbers]
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return _gather(self.flat, starts[numbers], sizes), bounds

    def _numbers(self, distinct: pa.Array) -> np.ndarray:
        """Places of distinct words in the table, which takes in those that are new."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        found = pc.index_in(distinct, self.words)
        new = distinct.filter(pc.is_null(found))
        numbers = pc.fill_null(found, -1).to_numpy().copy()
        numbers[numbers < 0] = len(self.words) + np.arange(len(new))
        if len(new):
            ids, sizes = self._encode(new)
            self.words = pa.concat_arrays([self.words, new])
            self.flat, self.sizes = np.concatenate([self.flat, ids]), np.concatenate([self.sizes, sizes])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int32)])
        self.uses[numbers] += 1
        return numbers

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KEPT_WORDS // 2])
        starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.flat = _gather(self.flat, starts[kept], self.sizes[kept])
        self.words, self.sizes, self.uses = self.words.take(pa.array(kept)), self.sizes[kept], self.uses[kept]

    def _alone(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The tokenizer's own results are large, so only a few are held at a time.
        calls = (self.tokenizer.encode_batch_fast(texts[k : k + TEXTS_A_CALL], add_special_tokens=False) for k in range(0, len(texts), TEXTS_A_CALL))
        found = [np.array(x.ids, np.int32) for call in calls for x in call]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        return np.concatenate([np.zeros(0, np.int32), *found]), sizes

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [x.decode("utf-8", "replace") for x in words.to_pylist()]
        plain = np.fromiter((x.isalpha() for x in texts), bool, len(texts))
        letters, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        ids, sizes = [], []
        groups = [[texts[i] for i in letters[k : k + JOINED_WORDS]] for k in range(0, len(letters), JOINED_WORDS)]
        joined, lengths = self._alone([" ".join(x) for x in groups])
        for group, found in zip(groups, np.split(joined, np.cumsum(lengths)[:-1])):
            stops = np.flatnonzero(self.ends[found]) + 1
            # A letter whose lower case holds a mark is cut into more parts; such groups go word by word.
            found, counts = (found, np.diff(stops, prepend=0)) if len(stops) == len(group) else self._alone(group)
            ids.append(found)
            sizes.append(counts)
        rest, counts = self._alone([texts[i] for i in others])
        flat, counts = np.concatenate([*ids, rest]), np.concatenate([*sizes, counts])
        order = np.argsort(np.concatenate([letters, others]))
        return _gather(flat, (np.cumsum(counts, dtype=np.int64) - counts)[order], counts[order]), counts[order].astype(np.int32)


def encoded_runs(batches: Iterable[pa.RecordBatch], table: WordIds) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut into runs of about RUN_SIZE bytes of `text`, each with the ids and bounds of its texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        for a, b in runs(sizes, RUN_SIZE):
            part = batch.slice(a, b - a)
            yield part, *table.ids(part.column("text"))
            # Arrow keeps freed memory for itself, which here is more than what is in use.
            pa.default_memory_pool().release_unused()
