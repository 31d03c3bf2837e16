"""Passages that two sequences of lines have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _run_keys(lines: Column, min_lines: int) -> Column:
    """One entry for each run of ``min_lines`` lines: place, two hashes, and hashes of the lines around it.

    Two 64-bit hashes together tell runs apart even among billions of them.
    """
    hashes = F.transform(lines, lambda line: F.xxhash64(line))

    def keys(h: Column) -> Column:
        def key(i: Column) -> Column:
            run = [F.get(h, i + k) for k in range(min_lines)]
            checks = [F.xxhash64(F.lit(1), F.get(lines, i + k)) for k in range(min_lines)]
            return F.struct(
                (i + 1).cast("bigint").alias("start"),
                F.xxhash64(*run).alias("key"),
                F.xxhash64(*checks).alias("check"),
                F.get(h, i - 1).alias("before"),
                F.get(h, i + min_lines).alias("after"),
            )

        return F.when(F.size(h) >= min_lines, F.transform(F.sequence(F.lit(0), F.size(h) - min_lines), key))

    return F.transform(F.array(hashes), keys)[0]


def common_passages(texts: DataFrame, id_col: str, lines_col: str, min_lines: int = 3) -> DataFrame:
    """``(id_a, start_a, id_b, start_b, lines)``: maximal passages that two texts share, ``id_a < id_b``.

    ``lines_col`` is an array of lines; starts count from 1.  A passage is a
    run of at least ``min_lines`` lines that stands in both texts and can't be
    extended at either end.  One that occurs several times in a text gives a
    row for each pair of places.

    Every run of ``min_lines`` lines is a seed, and seeds match by hash.  Of
    the matching seeds of a passage only the first, before which the texts
    differ, and the last, after which they differ, leave the join.  Along one
    difference of positions firsts and lasts alternate, so the length of a
    passage is the way from a first to the next last.  A passage of a
    thousand lines thus costs two rows, not a thousand.
    """
    seeds = texts.select(F.col(id_col).alias("id"), F.explode(_run_keys(F.col(lines_col), min_lines)).alias("s"))
    seeds = seeds.select("id", "s.*")
    a, b = (seeds.select([F.col(c).alias(f"{c}_{side}") for c in seeds.columns]) for side in "ab")
    first = F.col("before_a").isNull() | F.col("before_b").isNull() | (F.col("before_a") != F.col("before_b"))
    last = F.col("after_a").isNull() | F.col("after_b").isNull() | (F.col("after_a") != F.col("after_b"))
    same = (F.col("key_a") == F.col("key_b")) & (F.col("check_a") == F.col("check_b")) & (F.col("id_a") < F.col("id_b"))
    ends = a.join(b, same & (first | last)).select(
        "id_a", "start_a", "id_b", "start_b", first.alias("first"), last.alias("last")
    )
    diagonal = Window.partitionBy("id_a", "id_b", F.col("start_b") - F.col("start_a")).orderBy("start_a")
    final = F.when(F.col("last"), F.col("start_a")).otherwise(F.lead("start_a").over(diagonal))
    return ends.withColumn("final", final).where("first").select(
        "id_a", "start_a", "id_b", "start_b", (F.col("final") - F.col("start_a") + min_lines).alias("lines")
    )
