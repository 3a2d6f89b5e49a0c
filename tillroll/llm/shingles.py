"""Word shingles of texts as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: A random value for each byte; A-Z share those of a-z.
_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.zeros(257, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 4 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = _RANDOM.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    made = np.ones(1, np.uint64)
    while len(made) < count:
        made = np.concatenate([made, made * np.uint64(pow(base, len(made), 1 << 64))])
    return made[:count]


_UP = _DOWN = np.zeros(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_shingles(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """Hashes of the runs of `width` words of each text, repeats included, in text order.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of fewer
    words has one shingle, all its words; a text without words has none.
    """
    global _UP, _DOWN
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if len(_UP) < len(data) + 1:
        _UP, _DOWN = _powers(_BASE, 2 * len(data) + 2), _powers(_INVERSE, 2 * len(data) + 2)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _UP[: len(data)], dtype=np.uint64)])
    words = mixed((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([0, *(len(x) + 1 for x in texts)])
    first = np.searchsorted(starts, bounds)
    size = max(0, len(words) - width + 1)
    joined = np.zeros(size, np.uint64)
    for k in range(width):
        joined += words[k : k + size] * _PLACES[k]
    joined = mixed(joined)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield joined[a : b - width + 1]
        elif b > a:
            yield mixed((words[a:b] * _PLACES[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
