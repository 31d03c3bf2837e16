"""Mixing sources to target weights by fitting each source's word budget exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from summa.session import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Words are added up in so many ranges of the documents' seeded draws, two to this power.
DRAW_BITS = 12

#: Draws on either side of a source's cut that are left open for the exact fit; more are if the first don't allow one.
OPEN_DRAWS = (64, 1024)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``(source, rank, source_size, target)`` from ``(source, size, n)`` counts.

    Sources in code-point order (null last) take the weights in turn and share
    the total size by weight.  No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight.  With sources
    ordered by the share at which they reach that limit, running sums give
    the common share in one pass.  This works on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1)
    sources = sources.withColumn("rank", rank).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("cap", max_repeats * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    lower = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    capped, used = (F.coalesce(F.sum(c).over(lower), F.lit(0.0)) for c in ("cap", "weight"))
    share = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - used)
    sources = sources.withColumn("share", share)
    fits = F.when(F.col("share") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "rank", "share"))
    common = F.min(fits).over(everything)["share"]
    target = F.least(F.col("cap"), F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "rank", "source_size", target.alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget`` as nearly as possible.

    ``sizes`` are distinct and positive.  A subset-sum table is filled with
    one size after the other, in their order and in bundles of 1, 2, 4, ...
    documents, until the budget is reached; earlier sizes are thus preferred.
    """
    reach = min(2 * budget, int((sizes * counts).sum()))
    reached_by = np.full(reach + 1, -1, dtype=np.int32)
    reached = np.zeros(reach + 1, dtype=bool)
    reached[0] = True
    items: list[tuple[int, int]] = []
    for i, (size, left) in enumerate(zip(sizes.tolist(), counts.tolist())):
        step = 1
        while left and not reached[min(budget, reach)]:
            many = min(step, left)
            span = many * size
            if span <= reach:
                new = np.flatnonzero(reached[: reach + 1 - span] & ~reached[span:]) + span
                reached_by[new] = len(items)
                reached[new] = True
                items.append((i, many))
            left, step = left - many, step * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.abs(sums - budget).argmin()])
    taken = np.zeros(len(sizes), dtype=np.int64)
    while at:
        i, many = items[reached_by[at]]
        taken[i] += many
        at -= many * int(sizes[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """The draws that a source's last pass takes: all below ``low`` and those in ``chosen``."""
    # Rows with equal draws are copies of one row and stay together.
    units = rows.groupby("draw", sort=True).agg(size=("size", "sum"), before=("before", "min"), extra=("extra", "min"))
    draws, sizes = units.index.to_numpy(np.int64), units["size"].to_numpy(np.int64)
    extra, before = int(units["extra"].iloc[0]), int(units["before"].min())
    words = before + np.cumsum(sizes)
    cut = int(np.searchsorted(words, extra, side="right"))
    for width in OPEN_DRAWS:
        first, end = max(0, cut - width), min(len(draws), cut + width)
        rest = extra - (int(words[first - 1]) if first else before)
        lengths, seen, length = np.unique(sizes[first:end], return_index=True, return_inverse=True)
        order, taken = np.argsort(seen), np.zeros(len(lengths), dtype=np.int64)
        taken[order] = fit_budget(lengths[order], np.bincount(length)[order], rest)
        if (taken * lengths).sum() == rest:
            break
    # The documents of one length are taken in the order of their draws.
    place = pd.Series(length).groupby(length).cumcount().to_numpy()
    chosen = draws[first:end][place < taken[length]]
    return pd.DataFrame({"rank": rows["rank"].iloc[:1], "low": [int(draws[first])], "chosen": [chosen]})


def _draw(seed: int) -> Column:
    """A seeded random number for each document, from its id or, without one, from its text."""
    return F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def _plan(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``(source, source_size, target, passes, low, chosen)``: one short row per source."""
    sizes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("passes", passes).withColumn(
        "extra", F.rint(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    )
    wanted = targets.where("extra > 0").select(F.col("source").alias("of"), "rank", "extra")
    rows = sized.where("size > 0").join(wanted, F.col("source").eqNullSafe(F.col("of"))).select(
        "rank", "extra", "size", "draw", F.shiftright("draw", 64 - DRAW_BITS).alias("range")
    )
    ranges = rows.groupBy("rank", "extra", "range").agg(F.sum("size").alias("words"), F.count_distinct("draw").alias("n"))
    earlier = Window.partitionBy("rank").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    ranges = ranges.withColumn("draws", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # The first range that exceeds the budget; without one the budget takes the whole source.
    exceeds = F.when(F.col("before") + F.col("words") > F.col("extra"), F.struct("range", "draws", "n"))
    every = Window.partitionBy("rank")
    cut = F.coalesce(F.min(exceeds).over(every), F.max(F.struct("range", "draws", "n")).over(every))
    ranges = ranges.withColumn("cut", cut)
    near = (F.col("draws") + F.col("n") >= F.col("cut.draws") - max(OPEN_DRAWS)) & (
        F.col("draws") <= F.col("cut.draws") + F.col("cut.n") + max(OPEN_DRAWS)
    )
    opened = rows.join(ranges.where(near).select("rank", "range", "before"), ["rank", "range"])
    cuts = opened.select("rank", "extra", "before", "draw", "size").groupBy("rank").applyInPandas(
        _fit_source, "rank int, low long, chosen array<long>"
    )
    return stored(targets.join(cuts, "rank", "left").drop("rank", "extra"), "mix-plan")


def _copies() -> Column:
    once_more = (F.col("draw") < F.col("low")) | F.array_contains("chosen", F.col("draw"))
    return F.col("passes") + F.coalesce(once_more, F.lit(False)).cast("int")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``(doc_id, source, size, draw)`` of every document, written once so that texts are split once."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", words.alias("size"), _draw(seed).alias("draw")), "document-sizes")


def mix_sources(
    docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``: how often the mix takes each document.

    Size is the number of words.  A source is taken whole as often as its
    target allows, and once more in part.  Documents join that part in the
    order of a seeded draw, up to a cut that sums over ranges of draws locate.
    Near the cut documents are counted by exact length, and a subset-sum table
    picks how many of each length bring the source to its target.  So only a
    few documents per source ever meet in a task, however large the source,
    and the plan is one short row per source by which every document can tell
    its own copies.

    Empty and null texts have size 0 and are never taken.  Rows with the same
    ``doc_id`` (without one: the same text) are taken together, each counting.
    An empty table gives an empty result.  Columns other than ``doc_id``,
    ``source`` and ``text`` aren't read.
    """
    sized = _sized(docs, seed)
    plan = _plan(sized, weights, max_repeats).withColumnRenamed("source", "of")
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    copies = F.when(F.col("size") > 0, _copies()).otherwise(0)
    return planned.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all columns.

    Each row tells its copies where it is read, by the plan of its source;
    see :func:`mix_sources` for nulls, repeated rows and empty tables.  Rows
    that the mix doesn't take, such as empty texts, are left out.
    """
    names = docs.columns
    columns = [f"_{i}" for i in range(len(names))]
    plan = _plan(_sized(docs, seed), (1, 2, 3), 3).withColumnRenamed("source", "of").drop("source_size", "target")
    read = {name: F.col(columns[names.index(name)]).alias(name) for name in ("doc_id", "source", "text")}
    rows = docs.toDF(*columns).select(*columns, *read.values()).where(F.col("text").rlike(WORD))
    rows = rows.withColumn("draw", _draw(seed)).join(plan, F.col("source").eqNullSafe(F.col("of")))
    return rows.select(*columns, F.explode(F.array_repeat(F.lit(1), _copies())).alias("copy")).select(*columns).toDF(*names)
