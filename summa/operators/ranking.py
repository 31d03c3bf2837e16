"""Distributed ranking helpers that never sort a whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, value_col: str, bucket_width: float = 0.001) -> DataFrame:
    """Add ``below``: the number of rows of ``df`` whose value is strictly lower.

    Equal values share a count.  Rows are first counted per distinct value,
    the distinct values are cut into value buckets, and the running totals
    are taken over buckets (a small table) and over the values inside each
    bucket, so no task ever holds all rows.  The counts are then joined back
    on the value; Spark broadcasts that side only when its measured size is
    under the broadcast threshold.
    """
    value = F.col(value_col)
    per_value = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_k"))
    per_value = per_value.withColumn("_bucket", F.floor(value.cast("double") / F.lit(bucket_width)))
    before_in_bucket = Window.partitionBy("_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.withColumn("_within", F.coalesce(F.sum("_k").over(before_in_bucket), F.lit(0)))
    buckets = per_value.groupBy("_bucket").agg(F.sum("_k").alias("_bk"))
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_offset", F.coalesce(F.sum("_bk").over(before_bucket), F.lit(0)))
    below = per_value.join(buckets, "_bucket").select(
        value_col, (F.col("_offset") + F.col("_within")).cast("bigint").alias("below")
    )
    return df.join(below, value_col, "left")
