"""Hashes of words and word shingles for whole batches of texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

#: Texts are hashed in pieces of about this many bytes, so that the arrays stay in the processor's cache.
PIECE = 1 << 18

_GAP = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def _byte_values() -> np.ndarray:
    """A random value for each byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_UP, _DOWN = _powers(_BASE, PIECE + 1), _powers(pow(_BASE, -1, 1 << 64), PIECE + 1)


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of ``data``: a polynomial over its bytes, from differences of running sums."""
    octets = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACES[octets], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= PIECE else (
        _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    )
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[octets] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _cut(data: bytes) -> Iterator[bytes]:
    """Pieces of a long text, cut at white space; a single longer word stays whole."""
    at = 0
    while len(data) - at > PIECE:
        gap = max(data.rfind(b" ", at, at + PIECE), data.rfind(b"\n", at, at + PIECE))
        if gap < 0:
            found = _GAP.search(data, at + PIECE)
            gap = found.start() if found else len(data) - 1
        yield data[at : gap + 1]
        at = gap + 1
    yield data[at:]


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, A-Z read as a-z; a null text has none.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return.
    """
    batch: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = _hash_piece(b" ".join(batch))
        ends = np.cumsum([len(data) + 1 for data in batch])
        return iter(np.split(hashes, np.searchsorted(starts, ends[:-1])))

    for text in texts:
        data = (text or "").encode()
        if batch and size + len(data) > PIECE - len(batch):
            yield from flush()
            batch, size = [], 0
        if len(data) > PIECE // 2:
            if batch:
                yield from flush()
                batch, size = [], 0
            yield np.concatenate([_hash_piece(piece)[1] for piece in _cut(data)])
        else:
            batch.append(data)
            size += len(data)
    if batch:
        yield from flush()


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; fewer words give one shingle of all, no words none."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(total))
