"""Connected components by alternating large-star and small-star steps on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summa.session import StoredTable


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select("m", "v")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    return edges.join(smallest, "b").select("m", F.col("a").alias("v")).union(smallest.select("m", "b"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges ``(a, b)`` with ``a < b``."""
    return edges.toDF("x", "y").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node of its component.

    ``edges`` has columns ``src, dst`` of one comparable type; edges with a
    null end are ignored.  Nodes given in ``nodes`` (column ``node``) that
    have no edge form components of their own.

    A large-star step followed by a small-star step shortens every path by
    about half, so a chain of thousands of nodes settles in a few rounds and
    there is no limit on their number.  The minimum per node combines before
    the shuffle, and adaptive execution can split the join key of a node with
    very many neighbours.  Each round's edges are written to the shared
    checkpoint folder and the round before is deleted.
    """
    current = StoredTable(_ordered(edges.select("src", "dst")), "edges")
    before = None
    while True:
        state = current.rows.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        starred = StoredTable(_ordered(_small_star(_ordered(_large_star(current.rows)))), "edges")
        current.drop()
        current = starred
    leaves = current.rows.select(F.col("b").alias("node"), F.col("a").alias("component"))
    labels = leaves.union(current.rows.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
    if nodes is not None:
        alone = nodes.select("node").distinct().join(labels.select("node"), "node", "left_anti")
        labels = labels.union(alone.select("node", F.col("node").alias("component")))
    return labels
