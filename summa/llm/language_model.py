"""Stupid-backoff scores of documents under a word n-gram model of the whole corpus, by default of bigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summa.llm.hashing import mix, word_hashes
from summa.llm.memory import give_back

#: What a word costs each time that its context is cut because no other document has both.
BACKOFF = 0.4

#: Words of context and the word itself.
ORDER = 2

#: Text bytes whose runs of words one bucket of the count table should hold.
BUCKET_BYTES = 16 << 20

#: Characters of the documents that ask for their counts together.
CHUNK_CHARS = 8 << 20

#: A chunk's documents with their words, or (``docs`` is null) distinct runs of words with their counts.
PACKED = "bucket int, chunk long, docs array<bigint>, lengths array<bigint>, words binary, counts binary"
_ARROW = pa.schema([
    ("bucket", pa.int32()), ("chunk", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("words", pa.binary()), ("counts", pa.binary()),
])
SCORES = "doc_id long, n_words long, log_score double"


def _pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: equal high bytes compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _rows(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int | None], list[str | None]]]:
    """Documents in groups of about ``CHUNK_CHARS``, each with a number of its own."""
    chunk, docs, texts, size = 0, [], [], 0
    for batch in batches:
        for part, doc, text in zip(*(batch[name].to_pylist() for name in ("part", "row_id", "text"))):
            docs.append(doc)
            texts.append(text)
            size += len(text or "") + 16
            if size >= CHUNK_CHARS:
                yield (part << 32) + chunk, docs, texts
                chunk, docs, texts, size = chunk + 1, [], [], 0
    if docs:
        yield (part << 32) + chunk, docs, texts


def _runs(words: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all runs of 1 to ``order`` words within a document, and for each length where its runs end."""
    places = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    runs, ends, longer = [words], [np.arange(len(words))], words
    for n in range(1, order):
        longer = np.concatenate([words[:1], mix(mix(longer[:-1]) + words[1:])])
        ends.append(np.flatnonzero(places >= n))
        runs.append(longer[ends[-1]])
    return np.concatenate(runs), ends


def _explode(buckets: int, order: int = ORDER):
    """The documents of each chunk, and how often it has each run of words, dealt to buckets by the run's hash."""
    bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, docs, texts in _chunks(batches):
            hashes = list(word_hashes(texts))
            lengths = np.array([len(h) for h in hashes], dtype=np.int64)
            words = np.concatenate(hashes)
            del hashes, texts
            vocabulary, ids = np.unique(words, return_inverse=True)
            rows = [(int(mix(np.array([chunk], np.uint64))[0]) % buckets, chunk, docs, lengths, _pack(vocabulary), _pack(ids))]
            runs, counts = np.unique(_runs(words, lengths, order)[0], return_counts=True)
            ends = [0, *np.searchsorted(runs, bounds), len(runs)]
            rows += [
                (b, chunk, None, None, _pack(runs[start:end]), _pack(counts[start:end]))
                for b, (start, end) in enumerate(zip(ends, ends[1:])) if end > start
            ]
            yield pa.RecordBatch.from_arrays(_rows(rows), schema=_ARROW)
            del rows, runs, counts, words, ids
            give_back()

    return explode


def _count(table: pa.Table) -> pa.Table:
    """Answer each chunk with the corpus counts of its runs, in the order it asked; documents pass unchanged."""
    rows = [tuple(row.values()) for row in table.to_pylist()]
    asked = [row for row in rows if row[2] is None]
    answers = [row for row in rows if row[2] is not None]
    if asked:
        runs = [_unpack(row[4]) for row in asked]
        ends = np.cumsum([len(part) for part in runs])
        counts = np.concatenate([_unpack(row[5]) for row in asked])
        _, at = np.unique(np.concatenate(runs), return_inverse=True)
        totals = np.split(np.bincount(at, counts)[at].astype(np.int64), ends[:-1])
        answers += [(*row[:4], None, _pack(part)) for row, part in zip(asked, totals)]
    give_back()
    return pa.Table.from_arrays(_rows(answers), schema=_ARROW)


def _score(total: int, order: int):
    def score(table: pa.Table) -> pa.Table:
        """Scores of a chunk's documents from the corpus counts of their runs of words."""
        rows = sorted((tuple(row.values()) for row in table.to_pylist()), key=lambda row: (row[2] is None, row[0]))
        _, _, docs, lengths, vocabulary, ids = rows[0]
        lengths = np.array(lengths, dtype=np.int64)
        words = _unpack(vocabulary)[_unpack(ids).astype(np.int64)]
        owner = np.repeat(np.arange(len(docs)), lengths)
        runs, ends = _runs(words, lengths, order)
        sorting = np.argsort(runs, kind="stable")
        runs, owners = runs[sorting], np.concatenate([owner[end] for end in ends])[sorting]
        new = np.diff(runs, prepend=~runs[:1]) != 0
        new_here = new | (np.diff(owners, prepend=-1) != 0)
        answers = np.concatenate([np.zeros(0, np.uint64), *(_unpack(row[5]) for row in rows[1:])]).astype(np.int64)
        everywhere, here = np.empty((2, len(runs)), dtype=np.int64)
        everywhere[sorting] = answers[np.cumsum(new) - 1]
        here[sorting] = np.diff(np.append(np.flatnonzero(new_here), len(runs)))[np.cumsum(new_here) - 1]
        context, at = everywhere[: len(words)], len(words)
        logs = np.log(context / total)
        for end in ends[1:]:
            count = everywhere[at : at + len(end)]
            others = count - here[at : at + len(end)]
            logs[end] = np.where(others > 0, np.log(np.maximum(others, 1) / context[end - 1]), np.log(BACKOFF) + logs[end])
            context = np.zeros(len(words), dtype=np.int64)
            context[end] = count
            at += len(end)
        sums = np.bincount(owner, logs, minlength=len(docs))
        give_back()
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "n_words": lengths, "log_score": sums})

    return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for every row of ``docs``.

    The score of a word after another is the share of that bigram among all
    that start alike, or 0.4 times the word's share of the corpus if no other
    document has the bigram; a document's own bigrams aren't evidence for it.
    Both counts come from all documents.  A first word has its share of the
    corpus.  With a higher ``order`` longer contexts are tried first in the
    same way.

    Documents are taken in chunks.  A chunk asks once for each distinct word
    and bigram it has, however often they occur, so that even those found in
    every document bring one small row from each chunk to the bucket that
    counts them.  Buckets grow in number with the corpus.

    Texts without words have a score of 0 and a null mean.  Rows
    that repeat a ``doc_id`` or have none are scored as documents of their own.
    Other columns aren't read.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    size, total = docs.agg(F.sum(F.octet_length("text")), F.sum(n_words)).first()
    buckets = max(16, (size or 0) // BUCKET_BYTES)
    texts = docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long").alias("row_id"), "text")
    asked = texts.mapInArrow(_explode(buckets, order), PACKED)
    answered = asked.groupBy("bucket").applyInArrow(_count, PACKED)
    scores = answered.groupBy("chunk").applyInArrow(_score(total or 1, order), SCORES)
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scores.withColumn("mean_log_score", mean)
