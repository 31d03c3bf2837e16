"""Placing documents on shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region -> rack -> shard -> weight.
Tree = dict[int, dict[int, dict[int, float]]]

#: Rows of one shard are numbered in so many separately sorted ranges.
SLOT_RANGES = 1024


def shard_tree(shards: int) -> Tree:
    """A tree of equally weighted shards numbered from 0.

    The first sixteen fill two regions of two racks of four shards.  Each
    further shard joins as a region of its own, so that the only subtree
    whose weight changes is the new shard itself.
    """
    tree: Tree = {}
    for shard in range(shards):
        region, rack = (shard // 8, shard % 8 // 4) if shard < 16 else (shard - 14, 0)
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _draw(key: Column, level: str, weights: dict[int, float], path: tuple[int, ...]) -> Column:
    """The child with the smallest exponential draw, whose rate is its weight.

    A draw depends on the key and the child only.  Raising a child's weight
    can only make it win more often, so rows move into that child and never
    between the others.
    """
    def time(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), *map(F.lit, (*path, child))), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / weight).alias("t"), F.lit(child).alias("child"))

    times = [time(child, weight) for child, weight in sorted(weights.items()) if weight > 0]
    return (F.least(*times) if len(times) > 1 else times[0])["child"]


def _switch(value: Column, cases: dict[int, Column]) -> Column:
    chosen = F
    for case, result in cases.items():
        chosen = chosen.when(value == case, result)
    return chosen


def place(df: DataFrame, key: str, tree: Tree, into: str = "shard") -> DataFrame:
    """Add the shard that the value in ``key`` alone decides.

    Each level draws among the children of the node reached so far, weighted
    by the sum of the shards below them.  When weights change, only rows that
    enter or leave a changed subtree move.  A shard added to an existing rack
    also sends some rows to its neighbours there; one added as its own region
    takes rows only into itself.  Null keys are one key like any other.
    """
    total = lambda racks: sum(sum(shards.values()) for shards in racks.values())
    region, rack = f"{into}_region", f"{into}_rack"
    df = df.withColumn(region, _draw(F.col(key), "region", {r: total(racks) for r, racks in tree.items()}, ()))
    df = df.withColumn(rack, _switch(F.col(region), {
        r: _draw(F.col(key), "rack", {k: sum(shards.values()) for k, shards in racks.items()}, (r,))
        for r, racks in tree.items()
    }))
    df = df.withColumn(into, _switch(F.col(region), {
        r: _switch(F.col(rack), {k: _draw(F.col(key), "shard", shards, (r, k)) for k, shards in racks.items()})
        for r, racks in tree.items()
    }))
    return df.drop(region, rack)


def number_slots(placed: DataFrame, key: str, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold any share of the table, so its rows are spread over
    ranges by the hash of their key; each range is numbered by itself and
    starts where the ranges before it end.
    """
    ranges = placed.withColumn("_range", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_RANGES)))
    ahead = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(shard, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(shard).alias("_shard"), F.col("_range").alias("_of"),
        F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(shard, "_range").orderBy(key)
    numbered = ranges.withColumn("_row", F.row_number().over(within))
    joined = numbered.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_range") == F.col("_of")))
    return joined.withColumn(into, F.col("_start") + F.col("_row") - 1).drop(
        "_range", "_row", "_shard", "_of", "_start"
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1 and ``text_crc32`` its
    checksum; a null text counts as an empty one.  ``grown_shard`` is the
    place with one more shard: either ``shard`` or the new one.  Repeated
    rows are placed together and numbered one by one; an empty table gives an
    empty result; columns other than ``doc_id`` and ``text`` aren't read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = place(place(rows, "doc_id", shard_tree(shards)), "doc_id", shard_tree(shards + 1), "grown_shard")
    return number_slots(rows, "doc_id").select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
