"""Jobs over the feed of mark submissions: current marks, audits and reports.

The mark in force for a course and student is the one of its latest valid
event (latest ``event_time``, ties by larger ``event_id``); a winning
retraction means no mark.  Arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summa.functions.numbers import to_float
from summa.functions.text import is_hidden
from summa.functions.times import utc_day, utc_moment
from summa.operators.records import entry_problem, parse_entry, unpivot_record
from summa.operators.sinks import sink_key_value, write_table
from summa.operators.summary import render_report, student_summary
from summa.plans.grades import marks_of
from summa.sources.course_lines import read_course_lines
from summa.sources.mark_events import (
    current_marks_of,
    deduplicated_events,
    normalized_op,
    read_mark_events,
    rejection_reason,
    valid_events,
    winning_events,
)

_HOUR_MICROS = 3_600_000_000.0


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_mark_events(spark, tables_dir)


def current_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, mark_text, mark, event_id, event_time)``: the mark in force per pair."""
    return current_marks_of(_events(spark, tables_dir))


def mark_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, valid_from, valid_to, mark_text, mark, event_id)``: when each mark was in force.

    A mark holds from its event on until just before the pair's next valid
    event, set or retraction; ``valid_to`` is null while none has followed.
    A set overtaken at the same moment was never in force and gives no row.
    """
    events = valid_events(deduplicated_events(_events(spark, tables_dir)))
    order = Window.partitionBy("course", "student").orderBy("event_time", "event_id")
    periods = events.withColumn("valid_to", F.lead("event_time").over(order)).where(F.col("op") == "set")
    periods = periods.withColumnRenamed("event_time", "valid_from")
    in_force = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return periods.where(in_force).select(
        "course", "student", "valid_from", "valid_to", "mark_text", "mark", "event_id"
    )


def write_mark_validity_periods(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(mark_validity_periods(spark, tables_dir), output_path, [tables_dir])


def marks_in_force(periods: DataFrame, moment: str) -> DataFrame:
    """The rows of a table of validity periods whose mark was in force at ``moment`` (UTC)."""
    at = utc_moment(moment)
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def deduplicated_mark_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event with ``first_arrival`` and the number of ``deliveries``."""
    return deduplicated_events(_events(spark, tables_dir)).select(
        "event_id", "course", "student", "mark_text", "op", "event_time", "source", "first_arrival", "deliveries"
    )


def write_deduplicated_mark_events(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(deduplicated_mark_events(spark, tables_dir), output_path, [tables_dir])


def late_mark_events(spark: SparkSession, tables_dir: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Events first received more than ``max_delay_hours`` after the mark was given."""
    events = deduplicated_events(_events(spark, tables_dir))
    delay = (F.unix_micros("first_arrival") - F.unix_micros("event_time")) / F.lit(_HOUR_MICROS)
    return events.select(
        "event_id", "course", "student", "event_time", "first_arrival", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > max_delay_hours)


def invalid_mark_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(event_id, op, mark_text, reason)`` for events that cannot be applied."""
    events = deduplicated_events(_events(spark, tables_dir))
    return events.select("event_id", "op", "mark_text", rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def write_invalid_mark_events(spark: SparkSession, tables_dir: str, quarantine_path: str) -> None:
    write_table(invalid_mark_events(spark, tables_dir), quarantine_path, [tables_dir])


def daily_course_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, day, events, sets, retracts, students)`` per course and UTC day of ``event_time``."""
    events = deduplicated_events(_events(spark, tables_dir)).withColumn("op", normalized_op())
    events = events.where(F.col("op").isin("set", "retract"))
    return events.groupBy("course", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("op") == "set", True)).alias("sets"),
        F.count(F.when(F.col("op") == "retract", True)).alias("retracts"),
        F.count_distinct("student").alias("students"),
    )


def mark_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, sets, changes, first_mark, last_mark, first_at, last_at)`` for pairs set twice or more.

    Sets are ordered by ``event_time`` then ``event_id``; a change is a set
    whose mark differs from the previous set's.
    """
    sets = valid_events(deduplicated_events(_events(spark, tables_dir))).where(F.col("op") == "set")
    order = Window.partitionBy("course", "student").orderBy("event_time", "event_id")
    sets = sets.withColumn("_changed", (F.lag("mark").over(order) != F.col("mark")).cast("int"))
    history = sets.groupBy("course", "student").agg(
        F.count(F.lit(1)).alias("sets"),
        F.coalesce(F.sum("_changed"), F.lit(0)).cast("bigint").alias("changes"),
        F.min_by("mark", F.struct("event_time", "event_id")).alias("first_mark"),
        F.max_by("mark", F.struct("event_time", "event_id")).alias("last_mark"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )
    return history.where(F.col("sets") >= 2)


def feed_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, feed_mark, file_marks, status)`` comparing the feed with the course files.

    ``status`` is ``only_feed``, ``only_files``, ``agree`` (the feed mark
    equals one of the file marks) or ``differ``.  File marks are first
    counted per distinct value, so a pair listed many times is one row per
    mark value in the join.
    """
    feed = current_marks(spark, tables_dir).select("course", "student", F.col("mark").alias("feed_mark"))
    files = marks_of(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    file_values = files.groupBy("course", "student", "mark").agg(F.count(F.lit(1)).alias("n"))
    joined = file_values.join(feed, ["course", "student"], "full_outer")
    per_pair = joined.groupBy("course", "student").agg(
        F.max("feed_mark").alias("feed_mark"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("file_marks"),
        F.max((F.col("mark") == F.col("feed_mark")).cast("int")).alias("_agree"),
        F.max(F.col("feed_mark").isNotNull().cast("int")).alias("_in_feed"),
    )
    status = (
        F.when(F.col("file_marks") == 0, F.lit("only_feed"))
        .when(F.col("_in_feed") == 0, F.lit("only_files"))
        .when(F.col("_agree") == 1, F.lit("agree"))
        .otherwise(F.lit("differ"))
    )
    return per_pair.select("course", "student", "feed_mark", "file_marks", status.alias("status"))


def consolidated_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, mark_text, mark, source, decided_at)``: the official mark, from whichever spoke last.

    Course files speak when they were last modified, the feed when its
    latest valid event happened; at the same moment the feed decides.  Among
    file entries of one moment the larger path, offset and position decides.
    A pair whose last word is a retraction has no mark.

    Both sides become records of one shape, and the largest record of each
    pair is found by an aggregation that combines before the shuffle.
    """
    lines = read_course_lines(spark, tables_dir, ["path", "byte_offset", "line", "modified_at"])
    lines = lines.where(~is_hidden("path")).distinct()
    entries = parse_entry(unpivot_record(lines, keep=["path", "byte_offset", "modified_at"]))
    order = ["decided_at", "from_feed", "path", "byte_offset", "position"]
    files = entries.where(entry_problem("mark_text").isNull()).select(
        "course", "student", F.col("modified_at").alias("decided_at"), F.lit(False).alias("from_feed"),
        "path", "byte_offset", "position", "mark_text", to_float("mark_text").alias("mark"), F.lit("set").alias("op"),
    )
    feed = winning_events(valid_events(_events(spark, tables_dir))).select(
        "course", "student", F.col("event_time").alias("decided_at"), F.lit(True).alias("from_feed"),
        F.lit("").alias("path"), F.lit(0).alias("byte_offset"), F.lit(0).alias("position"), "mark_text", "mark", "op",
    )
    last = files.unionByName(feed).groupBy("course", "student").agg(
        F.max(F.struct(*order, "mark_text", "mark", "op")).alias("last")
    )
    source = F.when(F.col("last.from_feed"), F.lit("feed")).otherwise(F.lit("file"))
    return last.where("last.op = 'set'").select(
        "course", "student", "last.mark_text", "last.mark", source.alias("source"), "last.decided_at"
    )


def write_consolidated_marks(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(consolidated_marks(spark, tables_dir), output_path, [tables_dir])


def feed_grade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, n, avg_mark, label, courses)`` built from the marks in force, ascending by student."""
    marks = current_marks(spark, tables_dir).select("student", "course", "mark_text", "mark")
    return render_report(student_summary(marks))


def run_feed_grade_report(spark: SparkSession, tables_dir: str, output_path: str, **sink_options) -> None:
    """Write the feed grade report as ``label<TAB>courses`` lines, replacing earlier output."""
    sink_key_value(feed_grade_report(spark, tables_dir), "label", "courses", output_path, [tables_dir], order_by="student", **sink_options)
