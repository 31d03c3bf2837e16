"""Exact search for the vectors with the highest inner products, by branch and bound in ball trees.

Vectors are dealt to shards of bounded size, and each shard is searched in a
ball tree of its own.  No vector in a ball can score higher than the ball's
centre plus its radius times the query's length, so balls are visited in the
order of that bound and left out once it falls below a query's k-th score.
Shards are searched in rounds, and each round starts from the k-th scores
that the rounds before it found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from summa.session import StoredTable, stored

#: Vectors in a shard, queries that one task asks together, and vectors in a ball that is not split further.
SHARD_ROWS, QUERY_ROWS, BALL_ROWS = 8192, 2048, 128

#: Each round searches so many times the shards searched before it.
GROWTH = 7

#: Sums of products of whole numbers below this are exact in double precision.
EXACT = 2.0**53

#: Scores are 64-bit integers; larger ones are given as this.
LONGEST = 2**63 - 1


def whole_numbers(vector: str, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    finite = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    # From 2 ** 52 on every double is whole, and a long might not hold it.
    rounded = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x))
    return F.when(finite, rounded)


def matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows of equal length, shorter ones padded with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


class BallTree:
    """``rows`` in balls: each level halves those of the level above along their widest component."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        levels = max(0, math.ceil(math.log2(max(len(rows), 1) / BALL_ROWS)))
        edges = np.array([0, len(rows)])
        self.levels = [self._balls(rows, edges)]
        for _ in range(levels):
            for first, end in zip(edges[:-1], edges[1:]):
                members = self.order[first:end]
                widest = np.ptp(rows[members], axis=0).argmax()
                self.order[first:end] = members[np.argpartition(rows[members, widest], (end - first) // 2)]
            edges = np.sort(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2]))
            self.levels.append(self._balls(rows, edges))
        self.edges = edges

    def _balls(self, rows: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centres and radii of the balls between ``edges``."""
        centres = np.stack([rows[self.order[a:b]].mean(axis=0) for a, b in zip(edges[:-1], edges[1:])])
        radii = [np.linalg.norm(rows[self.order[a:b]] - c, axis=1).max() for a, b, c in zip(edges[:-1], edges[1:], centres)]
        return centres, np.array(radii)

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The highest score each query can reach in each of the smallest balls; minus infinity below ``least``.

        Balls inside one that can't reach ``least`` are left out with it.
        """
        lengths = np.linalg.norm(queries, axis=1)
        alive = np.ones((len(queries), 1), dtype=bool)
        for level, (centres, radii) in enumerate(self.levels):
            if level:
                alive = np.repeat(alive, 2, axis=1)
            highest = np.full(alive.shape, -np.inf)
            for ball in np.flatnonzero(alive.any(axis=0)):
                asked = np.flatnonzero(alive[:, ball])
                # Rounding must never hide a vector, so the bound is widened a little.
                slack = 1e-9 * (np.linalg.norm(centres[ball]) + radii[ball])
                reach = queries[asked] @ centres[ball] + lengths[asked] * (radii[ball] + slack) + 1e-3
                highest[asked, ball] = np.where(np.isnan(reach), np.inf, reach)
            highest = np.maximum(highest, np.where(alive, -float(LONGEST), -np.inf))
            alive = alive & (highest >= least[:, None])
        return np.where(alive, highest, -np.inf)


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max() < EXACT:
        return (queries @ rows.T).astype(np.int64)
    queries, rows = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, rows))
    return np.clip(queries @ rows.T, -LONGEST, LONGEST).astype(np.int64)


def best_in_shard(
    rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of each query's ``k`` best rows that score ``least`` or more; ties go to smaller ids.

    A row whose id is the query's ``own`` doesn't count.
    """
    tree = BallTree(rows)
    highest = tree.bounds(queries, least)
    visits = np.argsort(-highest, axis=1)
    asked, found, scores = (np.zeros(0, np.int64) for _ in range(3))
    queue = np.arange(len(queries))
    for turn in range(visits.shape[1]):
        balls = visits[:, turn]
        reach = highest[queue, balls]
        live = (reach >= least) & (reach > -np.inf)
        if not live.any():
            break
        hits = [(asked, found, scores)]
        for ball in np.unique(balls[live]):
            who = np.flatnonzero(live & (balls == ball))
            members = tree.order[tree.edges[ball] : tree.edges[ball + 1]]
            products = inner_products(queries[who], rows[members])
            a, b = np.nonzero((products >= least[who, None]) & (ids[members] != own[who, None]))
            hits.append((who[a], ids[members[b]], products[a, b]))
        asked, found, scores = (np.concatenate(column) for column in zip(*hits))
        order = np.lexsort((found, -scores, asked))
        asked, found, scores = asked[order], found[order], scores[order]
        place = np.arange(len(asked)) - np.searchsorted(asked, asked)
        last = place == k - 1
        least[asked[last]] = np.nextafter(scores[last].astype(float), -np.inf)
        asked, found, scores = (column[place < k] for column in (asked, found, scores))
    return asked, found, scores


def _search(k: int, width: int):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        """The best rows of one shard for one block of queries."""
        asking = group["asking"].to_numpy()
        rows, queries = group[~asking], group[asking]
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = queries["id"].to_numpy()
        least = np.nextafter(queries["least"].fillna(-np.inf).to_numpy(float), -np.inf)
        numbers, sought = (matrix(part["numbers"].tolist(), width) for part in (rows, queries))
        # Lengths of huge vectors overflow to infinity, which only makes bounds useless, not wrong.
        with np.errstate(over="ignore", invalid="ignore"):
            asked, found, scores = best_in_shard(numbers, rows["id"].to_numpy(), sought, own, least, k)
        return pd.DataFrame({"query_id": own[asked], "vec_id": found, "score": scores})

    return search


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k`` rows of ``vectors`` that score highest.

    Both tables hold ``vec_id`` (a whole number) and ``embedding``; other
    columns aren't read.  The score is the inner product of the components
    times ``scale``, rounded down, computed exactly and given as a long (at
    its limit where it exceeds one).  A vector is never found for its own id.
    Ties go to the smaller ``vec_id``.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  Shorter vectors count as padded with zeros.
    Repeated rows of ``vectors`` count one by one; a repeated query is asked
    once, with its smallest vector.  Empty tables give an empty result.
    """
    numbers = whole_numbers("embedding", scale).alias("numbers")
    usable = "numbers is not null and id is not null"
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), numbers).where(usable)
    asked = queries.select(F.col("vec_id").cast("long").alias("id"), numbers).where(usable)
    asked = stored(asked.groupBy("id").agg(F.min("numbers").alias("numbers")), "queries")
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("numbers"))).first()
    n_queries, query_width = asked.agg(F.count(F.lit(1)), F.max(F.size("numbers"))).first()
    shards, blocks = (max(1, math.ceil(n / most)) for n, most in ((count, SHARD_ROWS), (n_queries, QUERY_ROWS)))
    search = _search(k, max(width or 0, query_width or 0, 1))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    best, searched = None, 0
    while searched < shards:
        end = min(shards, max(1, searched * (1 + GROWTH)))
        asking = asked.withColumn("least", F.lit(None).cast("double"))
        if best is not None:
            kth = best.rows.where(F.col("rank") == k)
            asking = asked.join(kth.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")), "id", "left")
        every_shard = F.explode(F.sequence(F.lit(searched).cast("long"), F.lit(end - 1).cast("long")))
        here = rows.where(F.col("shard").between(searched, end - 1))
        tasks = here.select(
            "id", "numbers", F.lit(None).cast("double").alias("least"), F.lit(False).alias("asking"), "shard", every_block.alias("block")
        ).union(asking.select("id", "numbers", "least", F.lit(True), every_shard, block))
        found = tasks.groupBy("shard", "block").applyInPandas(search, "query_id long, vec_id long, score long")
        if best is not None:
            found = found.union(best.rows.select("query_id", "vec_id", "score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        earlier, best = best, StoredTable(ranked.select("query_id", "rank", "vec_id", "score"), "best-vectors")
        if earlier is not None:
            earlier.drop()
        searched = end
    return best.rows
