"""How document filters overlap: what each one removes, in every order in which they could be applied.

Documents are counted once by the filters they fail.  The counts of a part of
the corpus make a decision diagram with one level per filter.  Swapping
neighbouring levels leads from one order to the next, and the path along
which every filter passes shows what each step removes and keeps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summa.llm.memory import give_back
from summa.llm.words import word_pieces
from summa.session import stored

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOL = re.compile(rb"[#$%&*|]")


class Node:
    """A level of a diagram: the documents that pass its filter, those that fail, and the counts of both."""

    __slots__ = ("passed", "failed", "counts")

    def __init__(self, passed: Node | None, failed: Node | None, counts: tuple[int, ...]):
        self.passed, self.failed, self.counts = passed, failed, counts


class Diagram:
    """Counts by failure mask; equal parts of the diagram are kept once."""

    def __init__(self, masks: dict[int, tuple[int, ...]], filters: int, width: int):
        self.order = list(range(filters))
        self._nodes: dict[tuple, Node] = {}
        level = [self._leaf(masks.get(mask, (0,) * width)) for mask in range(1 << filters)]
        # The first filter is the lowest bit of a mask, so the last levels are joined first.
        while len(level) > 1:
            half = len(level) // 2
            level = [self._node(level[i], level[i + half]) for i in range(half)]
        self.root = level[0]

    def _leaf(self, counts: tuple[int, ...]) -> Node:
        return self._nodes.setdefault(counts, Node(None, None, counts))

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self._nodes:
            self._nodes[key] = Node(passed, failed, tuple(map(sum, zip(passed.counts, failed.counts))))
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the one below; all other levels stay."""

        def rebuilt(node: Node, depth: int) -> Node:
            if node not in done:
                if depth:
                    done[node] = self._node(rebuilt(node.passed, depth - 1), rebuilt(node.failed, depth - 1))
                else:
                    a, b = node.passed, node.failed
                    done[node] = self._node(self._node(a.passed, b.passed), self._node(a.failed, b.failed))
            return done[node]

        done: dict[Node, Node] = {}
        self.root = rebuilt(self.root, level)
        order = self.order
        order[level], order[level + 1] = order[level + 1], order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """``(filter, removed, kept)`` along the path on which every filter passes."""
        node = self.root
        for number in self.order:
            yield number, node.failed.counts, node.passed.counts
            node = node.passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places at which swapping neighbours leads through all orders of ``n`` things, each once."""
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), True
    while True:
        # The last thing walks through all places; at either end the others move on by one order.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        place = next(inner, None)
        if place is None:
            return
        yield place + 1 if down else place
        down = not down


def audit_part(masks: dict[int, tuple[int, ...]], names: list[str], width: int) -> list[tuple]:
    """``(order, step, removed, kept, failing, alone, total)`` for each step of every order.

    ``removed`` and ``kept`` are counts as in ``masks``.  ``failing`` documents
    fail the step's filter, ``alone`` fail no other one, and ``total`` is the
    sum of what the filter removes in all orders.
    """
    diagram = Diagram(masks, len(names), width)
    swaps, paths = neighbour_swaps(len(names)), []
    while True:
        paths.append(("".join(names[i] for i in diagram.order), list(diagram.steps())))
        place = next(swaps, None)
        if place is None:
            break
        diagram.swap(place)
    # A filter removes all that fail it where it comes first, and only what no other one removes where it comes last.
    failing = {path[0][0]: path[0][1][0] for _, path in paths}
    alone = {path[-1][0]: path[-1][1][0] for _, path in paths}
    total = dict.fromkeys(failing, 0)
    for _, path in paths:
        for number, removed, _ in path:
            total[number] += removed[0]
    return [
        (order, step, removed, kept, failing[number], alone[number], total[number])
        for order, path in paths
        for step, (number, removed, kept) in enumerate(path, 1)
    ]


def audit_filters(docs: DataFrame, filters: list[str], part: str = "part", marks: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes at each step of every order of ``filters``, per value of ``part``.

    ``filters`` names boolean columns that are true where a document fails;
    their names are joined to ``filter_order``.  One row per part, order and
    step: ``kept`` documents after the step, ``removed`` by it, ``redundant``
    (failing, but removed earlier), ``unique_fails`` (failing this filter
    only), ``<mark>_lost`` for each boolean column in ``marks`` (removed
    documents that carry it) and ``shapley``, what the filter removes summed
    over all orders.  Rows grow with the factorial of the number of filters.

    Documents are counted by part and failures before they are gathered, so a
    part takes one short row however many documents it has.  A null failure
    counts as passed and a null mark as not carried; repeated rows count one
    by one; an empty table gives an empty result.
    """
    mask = sum((F.coalesce(F.col(name).cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = [F.count(F.lit(1))] + [F.count_if(F.coalesce(F.col(m).cast("boolean"), F.lit(False))) for m in marks]
    masks = docs.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(F.array(*counts).alias("counts"))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "counts")).alias("masks"))
    lost = [f"{m}_lost" for m in marks]
    fields = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = {m["mask"]: tuple(m["counts"]) for m in row["masks"]}
                rows = [
                    (order, step, kept[0], removed[0], failing - removed[0], alone, *removed[1:], total)
                    for order, step, removed, kept, failing, alone, total in audit_part(found, filters, 1 + len(marks))
                ]
                columns = [pa.array(values) for values in zip(*rows)]
                columns[1] = columns[1].cast(pa.int32())
                label = pa.array([row["part"]] * factorial(len(filters)) * len(filters), batch.schema.field(0).type)
                yield pa.RecordBatch.from_arrays([label, *columns], ["part", *fields])

    kind = docs.schema[part].dataType.simpleString()
    types = ["string", "int"] + ["bigint"] * (len(fields) - 2)
    return parts.mapInArrow(audit, f"part {kind}, " + ", ".join(f"{f} {t}" for f, t in zip(fields, types)))


def text_failures(
    docs: DataFrame, min_words: int = 100, min_distinct_percent: int = 80, max_upper_percent: int = 10
) -> DataFrame:
    """``(doc_id, lang, A, B, C, D, E)``: which of five filters each document's whole text fails.

    A: too few words.  B: too few distinct words.  C: too many capitals A-Z.
    D: holds one of ``#$%&*|``.  E: the same text stands under a smaller
    ``doc_id``.  A null text is an empty one.  A null id counts as larger than
    all others, and repeated rows don't fail E because of each other.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(2).cast(pa.binary()):
                text = value.as_py() or b""
                n, distinct = 0, set()
                for words in word_pieces(text):
                    n += len(words)
                    distinct.update(words)
                capitals = len(text) - len(text.translate(None, _UPPER))
                characters = len(text.translate(None, _CONTINUATION))
                rows.append((
                    n < min_words,
                    100 * len(distinct) < min_distinct_percent * n,
                    100 * capitals > max_upper_percent * characters,
                    _SYMBOL.search(text) is not None,
                    hashlib.sha256(text).digest(),
                ))
            kinds = [pa.bool_()] * 4 + [pa.binary()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], [*"ilABCD", "digest"])
            give_back()

    id_type, lang_type = (docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang"))
    schema = f"i {id_type}, l {lang_type}, A boolean, B boolean, C boolean, D boolean, digest binary"
    judged = stored(docs.select("doc_id", "lang", "text").mapInArrow(judge, schema), "text-failures")
    first = judged.groupBy("digest").agg(F.min("i").alias("first")).withColumnRenamed("digest", "same")
    # Joined by id and text, so that copies of one text are spread over all tasks.
    firsts = judged.join(first, F.col("i").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("same")), "left")
    return firsts.select(F.col("i").alias("doc_id"), F.col("l").alias("lang"), *"ABCD", F.col("same").isNull().alias("E"))
