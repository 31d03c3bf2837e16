"""Marks in force, merged from the feed batch by batch, and student averages kept with them.

Each micro-batch of the feed is reduced to its latest valid event per
``(course, student)``; that candidate wins only if it is later (by
``event_time``, then ``event_id``) than the stored winner, so redelivered
and late older events change nothing.  A winning set is upserted into the
``marks`` table and a winning retraction deletes the row there and is kept
in ``retractions`` so that an older set arriving later cannot revive the
mark.  Both are keyed tables updated bucket by bucket
(:mod:`summa.operators.merge`); progress lives in the streaming
checkpoint, and a replayed batch rewrites the same rows.

Student averages are kept in a third keyed table: after the marks are
merged, the count and sum of every student seen in the batch are
recomputed from the marks table, which is bucketed by student so that only
those students' buckets are read.  Recomputing from the merged marks (rather
than adding differences) keeps a replayed batch from counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from summa.operators.merge import bucket_column, read_buckets, read_keyed, upsert
from summa.sources.mark_events import valid_events, winning_events

PAIR = ["course", "student"]

MARKS_SCHEMA = StructType(
    [
        StructField("course", StringType()),
        StructField("student", StringType()),
        StructField("mark_text", StringType()),
        StructField("mark", FloatType()),
        StructField("event_id", LongType()),
        StructField("event_time", TimestampType()),
    ]
)
RETRACTIONS_SCHEMA = StructType(
    [
        StructField("course", StringType()),
        StructField("student", StringType()),
        StructField("event_id", LongType()),
        StructField("event_time", TimestampType()),
    ]
)
STUDENTS_SCHEMA = StructType(
    [StructField("student", StringType()), StructField("n", LongType()), StructField("total", DoubleType())]
)


def merge_feed_batch(spark: SparkSession, store_path: str, batch: DataFrame, keep_averages: bool = False) -> None:
    """Merge one batch of feed rows into the stores under ``store_path``."""
    marks_path, retractions_path, students_path = (
        f"{store_path}/marks",
        f"{store_path}/retractions",
        f"{store_path}/students",
    )
    candidates = winning_events(valid_events(batch)).withColumnRenamed("event_time", "c_time").withColumnRenamed(
        "event_id", "c_id"
    )
    marks = read_keyed(spark, marks_path, MARKS_SCHEMA, PAIR)
    retractions = read_keyed(spark, retractions_path, RETRACTIONS_SCHEMA, PAIR)
    stored = (
        marks.select(*PAIR, "event_time", "event_id")
        .unionByName(retractions.select(*PAIR, "event_time", "event_id"))
        .groupBy(*PAIR)
        .agg(F.max(F.struct("event_time", "event_id")).alias("stored"))
    )
    joined = candidates.join(stored, PAIR, "left")
    newer = F.col("stored").isNull() | (F.struct("c_time", "c_id") > F.col("stored"))
    winners = joined.where(newer).checkpoint()
    sets = winners.where(F.col("op") == "set")
    retracts = winners.where(F.col("op") == "retract")
    upsert(
        spark, marks_path, MARKS_SCHEMA, PAIR,
        sets.select(*PAIR, "mark_text", "mark", F.col("c_id").alias("event_id"), F.col("c_time").alias("event_time")),
        deletes=retracts.select(*PAIR),
        bucket_by=["student"],
    )
    upsert(
        spark, retractions_path, RETRACTIONS_SCHEMA, PAIR,
        retracts.select(*PAIR, F.col("c_id").alias("event_id"), F.col("c_time").alias("event_time")),
        deletes=sets.select(*PAIR),
    )
    if keep_averages:
        touched = candidates.select("student").distinct().withColumn("bucket", bucket_column(["student"], 64))
        their_marks = read_buckets(spark, marks_path, MARKS_SCHEMA, PAIR, touched).join(
            touched.select("student"), "student"
        )
        totals = their_marks.groupBy("student").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("mark").cast("double")).alias("total")
        )
        gone = touched.select("student").join(totals, "student", "left_anti")
        upsert(spark, students_path, STUDENTS_SCHEMA, ["student"], totals, deletes=gone)


def start_marks_merge(
    events_stream: DataFrame,
    store_path: str,
    checkpoint_path: str,
    keep_averages: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of the feed into the stores; ``available_now`` stops when caught up."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_feed_batch(batch.sparkSession, store_path, batch, keep_averages)

    writer = events_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_marks(spark: SparkSession, store_path: str) -> DataFrame:
    """``(course, student, mark_text, mark, event_id, event_time)``: the marks table."""
    return read_keyed(spark, f"{store_path}/marks", MARKS_SCHEMA, PAIR)


def read_student_averages(spark: SparkSession, store_path: str) -> DataFrame:
    """``(student, n, avg_mark)``: mean of each student's current marks as a double."""
    students = read_keyed(spark, f"{store_path}/students", STUDENTS_SCHEMA, ["student"])
    return students.select("student", "n", (F.col("total") / F.col("n")).alias("avg_mark"))
