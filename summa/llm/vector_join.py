"""Near-duplicate vectors by an exact metric range join around pivots."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summa.operators.graph import connected_components
from summa.session import stored

#: Pivots are picked from so many vectors, those with the smallest hashed ids; every vector is then indexed.
PIVOT_SAMPLE, MAX_PIVOTS = 2048, 256

#: Vectors wanted in a cell, and vectors of a block that one task compares with another.
CELL_ROWS, BLOCK_ROWS = 8192, 2048

#: Allowance for rounding in the bound that decides on replication.
SLACK = 1e-6


def unit_rows(vectors: list, dimensions: int) -> np.ndarray:
    """Vectors scaled to length 1 in double precision; shorter ones are padded with zeros."""
    rows = np.zeros((len(vectors), dimensions))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pick_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those picked."""
    chosen = [0]
    nearest = sample @ sample[0] if len(sample) else np.zeros(0)
    while len(chosen) < min(count, len(sample)) and nearest.min() < 0.999:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen] if len(sample) else sample


def cells_of(rows: np.ndarray, pivots: np.ndarray, radius: float) -> list[list[int]]:
    """For each vector its own cell, that of the nearest pivot, then the cells it must visit.

    Let ``x`` belong to pivot ``p`` and ``y`` to ``q``.  By the triangle
    inequality ``x`` can be within ``radius`` of ``y`` only if it is within
    ``radius`` of the plane between ``p`` and ``q``.  Visiting the cells with a
    smaller number is enough to bring every such pair together once.
    """
    closeness = rows @ pivots.T
    own = closeness.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    to_plane = (closeness.max(axis=1, keepdims=True) - closeness) / apart[own]
    visits = (to_plane <= radius + SLACK) & (np.arange(len(pivots)) < own[:, None])
    return [[int(o), *np.flatnonzero(v).tolist()] for o, v in zip(own, visits)]


def smallest_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` nodes the smallest node reachable over the edges ``a[i]``, ``b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]


def _compare(min_cosine: float, dimensions: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the left and the right vectors of one block pair.

        Each vector with a link gets the number of vectors linked, copies
        included, and one edge to the smallest vector it is connected with,
        so the output never exceeds the input.
        """
        rows = rows.sort_values("vec_id", ignore_index=True)
        units = unit_rows(rows["embedding"].tolist(), dimensions)
        ids, copies, side = (rows[c].to_numpy() for c in ("vec_id", "copies", "side"))
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side == 2)
        alone = bool((side == 0).any())
        if alone:
            right = left
        similar = units[left] @ units[right].T >= min_cosine
        if alone:
            np.fill_diagonal(similar, False)
        links = np.zeros(len(rows), dtype=np.int64)
        links[left] = similar @ copies[right]
        if not alone:
            links[right] = copies[left] @ similar
        a, b = np.nonzero(similar)
        first = smallest_connected(left[a], right[b], len(rows)) if len(a) else np.arange(len(rows))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "first": ids[first[linked]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: vectors connected by a cosine of ``min_cosine`` or more.

    Equal vectors are compared as one.  On the unit sphere a cosine is a
    distance, so the join is a range join in a metric space: pivots split the
    vectors into cells, vectors near a border also visit the cell behind it,
    and cells are joined independently, in blocks of bounded size.  Pivots
    come from a bounded sample and affect the time only.  Where vectors have
    no neighbourhoods, as with independent random ones in many dimensions,
    most of them lie near most borders and the work nears that of comparing
    all blocks.

    Vectors that are null, zero or hold a null or non-finite component link
    with nothing.  Shorter vectors count as padded with zeros.  Rows that
    repeat a ``vec_id`` count one by one.  An empty table gives an empty
    result; columns other than ``vec_id`` and ``embedding`` aren't read.
    """
    spark = vectors.sparkSession
    value = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select("vec_id", value.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"), F.xxhash64("embedding").alias("h"))
    distinct = rows.where("embedding is not null").groupBy("h", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")
    )
    distinct = stored(distinct, "distinct-vectors")
    count, dimensions = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("embedding").toPandas()
    wanted = max(1, min(MAX_PIVOTS, count // CELL_ROWS))
    pivots = spark.sparkContext.broadcast(pick_pivots(unit_rows(sample["embedding"].tolist(), dimensions or 1), wanted))
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))

    @F.arrow_udf("array<int>")
    def cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(cells_of(unit_rows(embeddings.to_pylist(), dimensions), pivots.value, radius), pa.list_(pa.int32()))

    # The outer form keeps Spark from filtering by the cells first, which would compute them twice.
    placed = distinct.withColumn("cells", cells("embedding")).select("*", F.posexplode_outer("cells").alias("visit", "cell"))
    placed = stored(placed.withColumn("visit", F.col("visit") > 0).drop("cells", "h"), "placed-vectors")
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.sum((~F.col("visit")).cast("int")) / BLOCK_ROWS).cast("int").alias("own"),
        F.ceil(F.sum(F.col("visit").cast("int")) / BLOCK_ROWS).cast("int").alias("guests"),
    )
    spread = placed.join(F.broadcast(blocks), "cell")
    block = F.when(F.col("visit"), F.col("own") + F.pmod(F.xxhash64("vec_id"), "guests")).otherwise(
        F.pmod(F.xxhash64("vec_id"), "own")
    ).cast("int")
    spread = spread.withColumn("block", block)
    as_left = F.expr("if(visit, array(), transform(sequence(block, own + guests - 1), x -> struct(block as i, x as j, if(x = block, 0, 1) as side)))")
    as_right = F.expr("transform(filter(sequence(0, own - 1), x -> x < block), x -> struct(x as i, block as j, 2 as side))")
    tasks = spread.select("vec_id", "copies", "embedding", "cell", F.explode(F.concat(as_left, as_right)).alias("t"))
    found = tasks.select("vec_id", "copies", "embedding", "cell", "t.*").groupBy("cell", "i", "j").applyInPandas(
        _compare(min_cosine, dimensions), "vec_id long, links long, first long"
    )
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("src"), F.col("first").alias("dst")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "h", F.col("embedding").alias("_same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    joined = rows.join(classes, (rows["h"] == classes["h"]) & (F.col("embedding") == F.col("_same")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
