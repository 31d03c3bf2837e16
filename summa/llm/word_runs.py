"""Periodic runs of words: passages that repeat themselves again and again without a gap.

A run with period ``p`` pairs its start with the place ``p`` words later: from
both places the text goes on alike until the run ends, and the words before
them differ.  Such maximal pairs are read off the tree of LCP intervals, the
groups of suffixes that share their first words.  A pair whose distance is
short against the words it shares is a run as it stands; nothing is extended.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from summa.llm.memory import give_back
from summa.llm.words import word_pieces

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

#: Words joined at a time when a text is written.
JOINED = 1 << 16


def number_words(text: bytes | None) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number, equal for equal words, and the words by number."""
    numbers: dict[bytes, int] = {}
    pieces = [
        np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, len(words))
        for words in word_pieces(text)
    ]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int32), list(numbers)


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by ranks of prefixes that double in length."""
    n, size = len(words), 1
    rank = words.astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        ranks = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if ranks[-1] == n - 1:
            return order
        rank[order] = ranks
        size *= 2


def shared_words(words: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many first words each suffix in ``order`` shares with the one before it.

    Only pairs with different words on their left are compared.  Any other
    suffix shares one word less than the suffix that starts a word earlier.
    """
    n = len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    new = (before < 0) | (left != left[before])
    ended = np.append(words, -1)
    shared = np.zeros(n, np.int64)
    live = np.flatnonzero(new & (before >= 0))
    while len(live):
        live = live[ended[live + shared[live]] == ended[before[live] + shared[live]]]
        shared[live] += 1
    places = np.arange(n)
    source = np.maximum.accumulate(np.where(new, places, 0))
    return (shared[source] - (places - source))[order]


def _pairs(order: list[int], shared: list[int], left: np.ndarray, repeats: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the maximal pairs of one LCP interval that overlap enough.

    Intervals are closed bottom-up.  An open one keeps the places of its
    suffixes in text order, and the smaller of two joined lists looks for its
    neighbours in the larger.  Farther places needn't be tried: a place in
    between would give the run a shorter period.
    """
    open_intervals: list[tuple[int, list[int]]] = []

    def join(depth: int, many: list[int], few: list[int]) -> Iterator[tuple[int, int, int]]:
        spots = [bisect_left(many, place) for place in few]
        for place, spot in zip(few, spots):
            for other in many[max(spot - 1, 0) : spot + 1]:
                period = abs(place - other)
                if (repeats - 1) * period <= depth and left[place] != left[other]:
                    yield min(place, other), depth + period, period
        if len(few) == 1:
            many.insert(spots[0], few[0])
        else:
            many += few
            many.sort()

    for place, depth in zip(order, [*shared[1:], 0]):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= depth:
            level, earlier = open_intervals.pop()
            many, few = (earlier, places) if len(earlier) >= len(places) else (places, earlier)
            yield from join(level, many, few)
            places = many
            if level == depth:
                break
        open_intervals.append((depth, places))


def word_runs(words: np.ndarray, min_length: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start and period.

    A run is a stretch with smallest period ``period`` that can't be extended
    and has at least ``min_length`` words and ``repeats`` periods.
    """
    least = min(max(min_length - p, (repeats - 1) * p) for p in range(1, min_length + 1))
    if len(words) < min_length:
        return []
    order = suffix_order(words)
    left = np.concatenate([[-1], words[:-1]])
    shared = shared_words(words, order, left)
    close = shared >= least
    mixed = close & (np.diff(left[order], prepend=-2) != 0)
    if not mixed.any():
        return []
    # Suffixes that all follow the same word form no maximal pair, so only mixed groups are looked into.
    group = np.cumsum(~close)
    shortest: dict[tuple[int, int], int] = {}
    for g in np.unique(group[mixed]):
        first, end = np.searchsorted(group, [g, g + 1])
        for start, length, period in _pairs(order[first:end].tolist(), shared[first:end].tolist(), left, repeats):
            if length >= min_length:
                shortest[start, length] = min(period, shortest.get((start, length), period))
    return sorted(((s, n, p) for (s, n), p in shortest.items()), key=lambda run: (run[0], run[2]))


def collapse(words: np.ndarray, runs: list[tuple[int, int, int]], vocabulary: list[bytes]) -> bytes:
    """The text with one period of each run, its words joined by single spaces."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = words[np.cumsum(change[:-1]) == 0]
    return b" ".join(
        b" ".join([vocabulary[i] for i in words[at : at + JOINED].tolist()]) for at in range(0, len(words), JOINED)
    )


def collapse_runs(docs: DataFrame, min_length: int = 6, repeats: int = 4) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists each run's start (a word number from 0), length and period
    in words; ``collapsed`` is the text without the repeats.  Every text is
    worked on whole where it is read, so nothing is shuffled.

    A null or blank text has no runs and an empty ``collapsed``.  Repeated
    rows each give a row, null ids stay null, an empty table gives an empty
    result, and columns other than ``doc_id`` and ``text`` aren't read.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words, vocabulary = number_words(text.as_py())
                runs = word_runs(words, min_length, repeats)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(collapse(words, runs, vocabulary))
            columns = [batch.column(0), pa.array(found, RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])
            give_back()

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {kind}, runs {runs}, collapsed string")
