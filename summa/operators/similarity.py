"""Set-similarity joins: exact Jaccard pairs by prefix filtering, and MinHash LSH candidates.

Both take a table of ``(id, element)`` rows (one row per distinct element of
each set) and return pairs ``id_a < id_b`` with their exact Jaccard
similarity.  Neither compares every pair of sets: candidates are pairs that
share a rare element (prefix filtering) or a MinHash band (LSH), and each
candidate is verified by joining the two element sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _verify(candidates: DataFrame, elements: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    a = elements.select(F.col("id").alias("id_a"), "element")
    b = elements.select(F.col("id").alias("id_b"), "element")
    common = candidates.join(a, "id_a").join(b, ["id_b", "element"])
    inter = common.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("inter"))
    size_a = sizes.select(F.col("id").alias("id_a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col("id").alias("id_b"), F.col("size").alias("size_b"))
    scored = inter.join(size_a, "id_a").join(size_b, "id_b")
    sim = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return scored.select("id_a", "id_b", sim.alias("similarity")).where(F.col("similarity") >= threshold)


def jaccard_pairs(elements: DataFrame, threshold: float) -> DataFrame:
    """Exact ``(id_a, id_b, similarity)`` for every pair with Jaccard similarity >= ``threshold``.

    Elements are ordered globally from rarest to most common.  Two sets
    reaching the threshold must share an element among the first
    ``|A| - ceil(threshold * |A|) + 1`` of either (prefix filtering), and
    their sizes may differ by at most the threshold ratio, so only such
    pairs are verified.
    """
    elements = elements.select("id", "element").distinct()
    sizes = elements.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    freq = elements.groupBy("element").agg(F.count(F.lit(1)).alias("freq"))
    ranked = elements.join(freq, "element").join(sizes, "id")
    order = Window.partitionBy("id").orderBy("freq", F.xxhash64("element"), "element")
    ranked = ranked.withColumn("pos", F.row_number().over(order))
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(threshold)) + 1
    prefix = ranked.where(F.col("pos") <= prefix_len).select("id", "element", "size")
    pa = prefix.select(F.col("id").alias("id_a"), "element", F.col("size").alias("size_a"))
    pb = prefix.select(F.col("id").alias("id_b"), "element", F.col("size").alias("size_b"))
    candidates = (
        pa.join(pb, "element")
        .where(F.col("id_a") < F.col("id_b"))
        .where(F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * F.lit(threshold))
        .select("id_a", "id_b")
        .distinct()
    )
    return _verify(candidates, elements, sizes, threshold)


def minhash_signatures(elements: DataFrame, num_hashes: int) -> DataFrame:
    """``(id, signature)``: ``num_hashes`` minimum hash values of each set."""
    hashed = elements.select("id", F.xxhash64("element").alias("h"))
    sets = hashed.groupBy("id").agg(F.collect_set("h").alias("hs"))
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(F.col("hs"), lambda h: F.xxhash64(h, i))),
    )
    return sets.select("id", signature.alias("signature"))


def lsh_bands(num_hashes: int, threshold: float, target_recall: float = 0.99) -> tuple[int, int]:
    """Bands and rows per band whose candidate probability at ``threshold`` reaches ``target_recall``."""
    best = None
    for rows in range(1, num_hashes + 1):
        bands = num_hashes // rows
        recall = 1 - (1 - threshold**rows) ** bands
        if recall >= target_recall:
            best = (bands, rows)
    if best is None:
        best = (num_hashes, 1)
    return best


def approximate_jaccard_pairs(
    elements: DataFrame, threshold: float, num_hashes: int = 120, target_recall: float = 0.99
) -> DataFrame:
    """``(id_a, id_b, similarity)`` for pairs found by MinHash LSH, verified exactly.

    The band layout is chosen so that a pair at the threshold becomes a
    candidate with probability ``target_recall``; candidates are verified
    against the element sets, so every returned similarity is exact and at
    least ``threshold``.  Only recall is approximate.
    """
    elements = elements.select("id", "element").distinct()
    sizes = elements.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    bands, rows = lsh_bands(num_hashes, threshold, target_recall)
    sig = minhash_signatures(elements, bands * rows)
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.struct(j.alias("band"), F.xxhash64(F.slice(F.col("signature"), j * rows + 1, rows)).alias("key")),
    )
    banded = sig.select("id", F.explode(keys).alias("b")).select("id", "b.band", "b.key")
    a = banded.select(F.col("id").alias("id_a"), "band", "key")
    b = banded.select(F.col("id").alias("id_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    return _verify(candidates, elements, sizes, threshold)


def shingles(tokens_col: str, n: int = 3):
    """Distinct word ``n``-shingles of a token array; fewer than ``n`` tokens give the whole sequence.

    The tokens come from splitting on white space, so joining a shingle's
    tokens with one space is an exact, compact key.
    """
    t = F.col(tokens_col)
    size = F.size(t)
    grams = F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(t, i, n), " "))
    return F.when(size < n, F.array(F.array_join(t, " "))).otherwise(F.array_distinct(grams))

