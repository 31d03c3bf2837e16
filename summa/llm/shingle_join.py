"""Near-duplicate documents by an exact similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from summa.llm.hashing import mix, shingle_set, word_hashes
from summa.llm.memory import give_back
from summa.operators.graph import connected_components
from summa.session import StoredTable, stored

#: Percent of the union that two documents must share.
PERCENT = 80

#: Number of global orders of the shingles; a pair must pass the prefix filter under each.
ORDERS = 3

#: Shingles are counted in blocks of about this many per task.
BLOCK = 1 << 21

#: So many texts are unpacked at a time.
SLICE = 1000

SHINGLE_SETS = "doc_id long, n long, fingerprint long, sketch binary, shingle long, times long"

#: The most frequent shingles, at most so many, come last in every order.
COMMON = 1 << 17


def _fingerprint(shingles: np.ndarray) -> int:
    """A sum over the set, so equal sets have equal fingerprints."""
    return int(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles have each value of their first hash bits; about one or two each."""
    bits = max(0, (len(shingles) - 1).bit_length() - 1)
    values = (shingles >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(shingles), np.int64)
    return np.bincount(values, minlength=1 << bits).astype(np.uint8).tobytes()


def _may_be_similar(first: bytes, second: bytes) -> bool:
    """Whether two sets can share enough, given that they share at most the smaller count of each value."""
    a, b = sorted((np.frombuffer(x, np.uint8).astype(np.int64) for x in (first, second)), key=len)
    b = b.reshape(len(a), -1).sum(axis=1)
    shared = int(np.minimum(a, b).sum())
    return 100 * shared >= PERCENT * (int(a.sum() + b.sum()) - shared)


@F.arrow_udf(BooleanType())
def _likely(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array([_may_be_similar(a.as_py(), b.as_py()) for a, b in zip(first, second)], pa.bool_())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, fingerprint and sketch of each document, and the shingles that a block of documents repeats."""
    block: list[np.ndarray] = []
    names = ["doc_id", "n", "fingerprint", "sketch", "shingle", "times"]

    def repeated() -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(block), return_counts=True)
        values, times = values[times > 1].view(np.int64), times[times > 1]
        empty = pa.nulls(len(values), pa.int64())
        sketches = pa.nulls(len(values), pa.binary())
        columns = [empty, empty, empty, sketches, pa.array(values), pa.array(times, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in (part.slice(at, SLICE) for part in batches for at in range(0, len(part), SLICE)):
        ids, sets = batch["doc_id"], [shingle_set(words) for words in word_hashes(batch["text"].to_pylist())]
        n, prints = pa.array([len(x) for x in sets], pa.int64()), pa.array([_fingerprint(x) for x in sets], pa.int64())
        empty = pa.nulls(len(ids), pa.int64())
        sketches = pa.array([_sketch(x) for x in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), n, prints, sketches, empty, empty], names)
        block += sets
        if sum(map(len, block)) > BLOCK:
            yield repeated()
            block = []
            give_back()
    if block:
        yield repeated()
    block = []
    give_back()


def _in_order(shingles: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """Keys by which one of the global orders sorts a set: hashed differently for each, common shingles last."""
    keys = mix(shingles + np.uint64(order + 1)) >> np.uint64(1)
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    last = common[at] == shingles if len(common) else np.zeros(len(shingles), dtype=bool)
    return np.sort(keys | (last.astype(np.uint64) << np.uint64(63)))


def _prefix_length(n: int) -> int:
    """A similar set must hold one of so many first elements, whatever its own size."""
    return n - -(-PERCENT * n // 100) + 1


def _prefixes(common: Broadcast):
    @F.arrow_udf("array<long>")
    def prefixes(texts: pa.Array) -> pa.Array:
        firsts = []
        for at in range(0, len(texts), SLICE):
            for shingles in map(shingle_set, word_hashes(texts.slice(at, SLICE).to_pylist())):
                firsts.append(_in_order(shingles, common.value, 0)[: _prefix_length(len(shingles))].view(np.int64))
        give_back()
        return pa.array(firsts, pa.list_(pa.int64()))

    return prefixes


def _similar(common: Broadcast):
    @F.arrow_udf("boolean")
    def similar(first: pa.Array, second: pa.Array) -> pa.Array:
        """The prefix filter under every further order, then the exact comparison of both sets."""
        linked = []
        for a, b in zip(word_hashes(first.to_pylist()), word_hashes(second.to_pylist())):
            a, b = shingle_set(a), shingle_set(b)
            passed = all(
                len(np.intersect1d(
                    _in_order(a, common.value, k)[: _prefix_length(len(a))],
                    _in_order(b, common.value, k)[: _prefix_length(len(b))], assume_unique=True,
                ))
                for k in range(1, ORDERS)
            )
            shared = len(np.intersect1d(a, b, assume_unique=True)) if passed else 0
            linked.append(bool(passed and 100 * shared >= PERCENT * (len(a) + len(b) - shared)))
        give_back()
        return pa.array(linked)

    return similar


def _may_link(n_a: Column, at_a: Column, n_b: Column, at_b: Column) -> Column:
    """Whether sets that first meet at these positions can still share enough elements."""
    return (100 + PERCENT) * F.least(n_a - at_a, n_b - at_b) >= PERCENT * (n_a + n_b)


def _links(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, common: Broadcast) -> DataFrame:
    """The distinct pairs ``(a, b)`` whose texts are similar.

    Sketches, far shorter than the texts, rule out most pairs.  Only texts of
    the others are moved, and what was written for that is deleted at once.
    """
    found = StoredTable(pairs.toDF("a", "b").distinct(), "pairs")
    both = found.rows.join(sketches.toDF("a", "first"), "a").join(sketches.toDF("b", "second"), "b")
    likely = StoredTable(both.where(_likely("first", "second")).select("a", "b").distinct(), "likely-pairs")
    ends = StoredTable(likely.rows.select("a").union(likely.rows.select("b")).distinct().toDF("doc_id"), "paired-documents")
    texts = StoredTable(docs.join(ends.rows, "doc_id", "left_semi"), "paired-texts")
    both = likely.rows.join(texts.rows.toDF("a", "text_a"), "a").join(texts.rows.toDF("b", "text_b"), "b")
    similar = both.select("a", "b", _similar(common)("text_a", "text_b").alias("similar"))
    links = stored(similar.where("similar").select("a", "b"), "links")
    for table in (found, likely, ends, texts):
        table.drop()
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents connected by a Jaccard similarity of 0.8 or more.

    Shingles are five consecutive words.  Documents with equal sets are
    represented by the smallest id.  The others are found by prefix filters:
    whatever order all shingles are put in, similar sets share one of their
    first fifth.  Here there are several orders by hash, each with the
    corpus's most frequent shingles last; the first is an index, and a pair
    found there must share a prefix under all others before its sets are
    compared.  Before that, counts of shingles by their first hash bits show
    which pairs can't share enough, so that few texts have to be moved.  Which shingles count as frequent changes the time, never the
    result.

    Documents that share an indexed shingle are first compared with the
    smallest of them only.  That settles large groups of near copies with one
    comparison each.  Shingles whose documents are then all connected can add
    nothing; for the rest, every pair from different components is compared.

    Null texts and texts without words have ``n_shingles`` 0 and link with
    nothing.  A ``doc_id`` is expected to name one text; rows that repeat it
    get equal results.  Rows with a null id get the component of documents
    with an equal set, if any.  An empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` aren't read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    described = stored(
        docs.mapInArrow(_describe, SHINGLE_SETS), "shingle-sets"
    )
    sets = described.where("n is not null").select("doc_id", "n", "fingerprint")
    sketches = described.where("n > 0 and doc_id is not null").select("doc_id", "sketch")
    frequent = described.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    most = frequent.orderBy(F.desc("times"), "shingle").limit(COMMON).select("shingle").toPandas()["shingle"]
    common = spark.sparkContext.broadcast(np.sort(most.to_numpy(np.int64).view(np.uint64)))

    classes = sets.where("n > 0 and doc_id is not null").groupBy("fingerprint", "n").agg(F.min("doc_id").alias("first"))
    classes = stored(classes, "equal-sets")
    firsts = classes.select(F.col("first").alias("doc_id"), "n").distinct()
    prefixes = docs.select("doc_id", _prefixes(common)("text").alias("prefix")).join(firsts, "doc_id")
    # The outer form keeps Spark from filtering by the prefixes first, which would compute them twice.
    elements = prefixes.select("doc_id", "n", F.posexplode_outer("prefix").alias("at", "element"))
    holders = Window.partitionBy("element").orderBy("doc_id")
    first_holder = lambda name: F.first(name).over(holders)
    shared = elements.select(
        "element", "doc_id", "n", "at", first_holder("doc_id").alias("hub"), first_holder("n").alias("hub_n"),
        first_holder("at").alias("hub_at"), F.lead("doc_id").over(holders).alias("next"),
    ).where("doc_id <> hub or next <> doc_id")
    shared = stored(shared, "shared-elements")

    to_hub = shared.where("hub < doc_id").where(_may_link(F.col("n"), F.col("at"), F.col("hub_n"), F.col("hub_at")))
    links = _links(to_hub.select("hub", "doc_id"), docs, sketches, common)
    groups = connected_components(links.toDF("src", "dst")).toDF("doc_id", "component")

    members = shared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = stored(members.select("element", "doc_id", "n", "at", "component"), "members")
    open_elements = members.groupBy("element").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("element")
    rest = members.join(open_elements, "element", "left_semi")
    a, b = (rest.select("element", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n", "at", "component"))) for side in "ab")
    pairs = a.join(b, "element").where("doc_id_a < doc_id_b and component_a <> component_b").where(
        _may_link(F.col("n_a"), F.col("at_a"), F.col("n_b"), F.col("at_b"))
    )
    links = links.union(_links(pairs.select("doc_id_a", "doc_id_b"), docs, sketches, common))

    groups = stored(connected_components(links.toDF("src", "dst")), "components")
    classes = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", "n", F.coalesce("component", "first").alias("component")
    )
    joined = sets.join(classes, ["fingerprint", "n"], "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose near duplicates include a smaller ``doc_id``, with all columns."""
    copies = near_duplicates(docs).where("component_id < doc_id").select(F.col("doc_id").alias("copy")).distinct()
    names = docs.columns
    rows = docs.toDF(*(f"_{i}" for i in range(len(names))))
    same = F.col(f"_{names.index('doc_id')}") == F.col("copy")
    return rows.join(stored(copies, "copies"), same, "left_anti").toDF(*names)
