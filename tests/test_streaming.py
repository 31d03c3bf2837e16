"""Streaming jobs over small made-up batches: restarts, redeliveries, late and older events."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from summa.streaming.marks import merge_feed_batch, read_current_marks, read_student_averages, start_marks_merge
from summa.streaming.term_counts import read_term_counts, start_term_counts

LINE_SCHEMA = "path string, byte_offset bigint, line string, read_at timestamp"
EVENT_SCHEMA = (
    "event_id bigint, course string, student string, mark_text string, op string, "
    "event_time timestamp, arrival_time timestamp, source string"
)


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_term_counts_survive_a_restart_without_recounting(spark, workdir):
    source, out, cp = (os.path.join(workdir, n) for n in ("src", "out", "cp"))
    first = [("/a/x.txt", 0, "﻿b a a", t(1)), ("/b/x.txt", 0, "a", t(1)), ("/a/_h.txt", 0, "a", t(1))]
    second = [("/a/x.txt", 0, "﻿b a a", t(9)), ("/a/y.txt", 5, "  ", t(9)), ("/a/y.txt", 9, "", t(9))]
    _append(spark, first, LINE_SCHEMA, source)
    schema = spark.read.parquet(source).schema
    start_term_counts(spark.readStream.schema(schema).parquet(source), out, cp).awaitTermination()
    _append(spark, second, LINE_SCHEMA, source)
    start_term_counts(spark.readStream.schema(schema).parquet(source), out, cp).awaitTermination()
    got = {(r.term, r.doc): r.tf for r in read_term_counts(spark, out).collect()}
    assert got == {("a", "x.txt"): 3, ("b", "x.txt"): 1, ("", "y.txt"): 1}


EVENTS_1 = [
    (1, "C1", "Ann", "8", "set", t(1), t(1, 1), "portal"),
    (2, "C1", "Bob", "7.5", "Set ", t(1), t(1, 1), None),
    (3, "C2", "Ann", "6", "set", t(2), t(2, 1), "api"),
    (4, "C2", "Ann", None, "retract", t(3), t(3, 1), "api"),
    (5, "C1", "Bob", "A", "set", t(4), t(4, 1), "api"),
]
EVENTS_2 = [
    (1, "C1", "Ann", "8", "set", t(1), t(9), "portal"),
    (6, "C2", "Ann", "9", "set", t(2, 5), t(9), "import"),
    (7, "C1", "Ann", "10", "set", t(5), t(9), "import"),
    (8, "C3", "Bob", "5", "bogus", t(6), t(9), "import"),
]


@pytest.mark.parametrize("keep_averages", [False, True])
def test_marks_merge_keeps_the_latest_valid_event(spark, workdir, keep_averages):
    source, store, cp = (os.path.join(workdir, n) for n in ("src", "store", "cp"))
    _append(spark, EVENTS_1, EVENT_SCHEMA, source)
    schema = spark.read.parquet(source).schema
    start_marks_merge(spark.readStream.schema(schema).parquet(source), store, cp, keep_averages).awaitTermination()
    _append(spark, EVENTS_2, EVENT_SCHEMA, source)
    start_marks_merge(spark.readStream.schema(schema).parquet(source), store, cp, keep_averages).awaitTermination()
    marks = {(r.course, r.student): (r.mark_text, r.event_id) for r in read_current_marks(spark, store).collect()}
    # The older set (event 6) arrives after the retraction (event 4) and must not revive the mark.
    assert marks == {("C1", "Ann"): ("10", 7), ("C1", "Bob"): ("7.5", 2)}
    if keep_averages:
        averages = {r.student: (r.n, r.avg_mark) for r in read_student_averages(spark, store).collect()}
        assert averages == {"Ann": (1, 10.0), "Bob": (1, 7.5)}


def test_merging_a_batch_twice_changes_nothing(spark, workdir):
    store = os.path.join(workdir, "store")
    batch = spark.createDataFrame(EVENTS_1 + EVENTS_2, EVENT_SCHEMA)
    merge_feed_batch(spark, store, batch, keep_averages=True)
    once = sorted(read_current_marks(spark, store).collect())
    avg_once = sorted(read_student_averages(spark, store).collect())
    merge_feed_batch(spark, store, batch, keep_averages=True)
    assert sorted(read_current_marks(spark, store).collect()) == once
    assert sorted(read_student_averages(spark, store).collect()) == avg_once
    assert read_current_marks(spark, store).where(F.col("course") == "C2").count() == 0
