"""Packing documents into training sequences along a space-filling curve, so that neighbours are alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summa.llm.hashing import mix
from summa.llm.memory import give_back
from summa.llm.tokens import worker_encoder
from summa.session import stored

#: Documents are counted into this many hashed token classes, then projected to DIMENSIONS of BITS bits.
CLASSES, DIMENSIONS, BITS = 4096, 3, 16

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _signs() -> np.ndarray:
    bits = mix(np.arange(1, CLASSES + 1, dtype=np.uint64))[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64)
    return 2.0 * (bits & np.uint64(1)) - 1.0


_CLASS_OF = (mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(99)) % np.uint64(CLASSES)).astype(np.int64)
_SIGNS = _signs()


def project(ids: np.ndarray) -> np.ndarray:
    """Coordinates of a document: random projections of its hashed token counts.

    Each projection of a count vector of length 1 has mean 0 and deviation 1
    over random signs, so a fixed curve spreads it over the whole range and
    no statistics of the corpus are needed.
    """
    counts = np.bincount(_CLASS_OF[ids], minlength=CLASSES).astype(np.float64)
    places = 1 / (1 + np.exp(-1.7 * (counts @ _SIGNS) / max(np.sqrt(counts @ counts), 1.0)))
    return np.minimum(places * (1 << BITS), (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Positions along the Hilbert curve of points with DIMENSIONS coordinates of BITS bits."""
    x = points.astype(np.int64).T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for d in range(DIMENSIONS):
            high = (x[d] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
        bit >>= 1
    for d in range(1, DIMENSIONS):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (BITS - 1)
    while bit > 1:
        turn ^= np.where((x[DIMENSIONS - 1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for d in range(DIMENSIONS):
            keys = (keys << 1) | ((x[d] >> b) & 1)
    return keys


def encode_documents(docs: DataFrame, tokenizer: Broadcast, end_id: int = 1) -> DataFrame:
    """``(doc_id, place, ids)``: ids closed by ``end_id`` as 16-bit numbers, and the place on the curve."""

    @F.arrow_udf("struct<place: long, ids: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = worker_encoder(tokenizer.value), np.array([end_id], dtype="<u2").tobytes()
        ids = [encoder.encode(text.as_py()) + end for text in texts]
        points = np.array([project(np.frombuffer(x, dtype="<u2")) for x in ids]).reshape(-1, DIMENSIONS)
        return pa.StructArray.from_arrays([pa.array(hilbert_keys(points)), pa.array(ids, pa.binary())], ["place", "ids"])

    return docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.place", "e.ids")


class _Packer:
    """Fills sequences with the documents of one range in order and cuts them where a sequence is full."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.open, self.filled = length, first_id, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.length - self.filled]
            self.open.append((doc_id, start, part, len(ids)))
            start += len(part)
            self.filled += len(part)
            if self.filled == self.length:
                yield from self.close(self.length)

    def close(self, length: int) -> Iterator[tuple]:
        """Emit the first ``length`` open ids as one sequence and keep the rest open."""
        offset, rest = 0, []
        for doc_id, start, part, total in self.open:
            now, later = part[: length - offset], part[length - offset :]
            if len(now):
                yield doc_id, start, len(now), now.astype("<u4").tobytes(), total, self.sequence, offset
                offset += len(now)
            if len(later):
                rest.append((doc_id, start + len(now), later, total))
        self.open, self.filled, self.sequence = rest, self.filled - length, self.sequence + 1

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            yield from self.close(1 << (self.filled.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer: Broadcast, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents with their place in training sequences of at most ``length`` ids.

    Each document is encoded once, closed by ``end_id`` and written with its
    place on a Hilbert curve through random projections of its token counts.
    Ranges of the curve are then sorted and packed independently; equal texts
    share a place and are told apart by a hash of ``doc_id``, so copies spread
    over ranges too.  Every sequence is full except a few at the end of a
    range, whose lengths are powers of two.  ``ids`` are little-endian 32-bit
    numbers.  Null and empty texts consist of ``end_id`` alone; repeated rows
    are packed one by one; other columns aren't read.
    """
    encoded = stored(encode_documents(docs, tokenizer, end_id), "encoded-documents")
    order = ["place", F.xxhash64("doc_id")]
    ranges = encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        names = [part.split()[0] for part in PIECES.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                rows.extend(packer.add(doc_id.as_py(), np.frombuffer(ids.as_py(), dtype="<u2")))
                if len(rows) >= 4096:
                    yield table(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield table(rows)
        give_back()

    return ranges.mapInArrow(pack, PIECES)
