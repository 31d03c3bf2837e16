"""The feed of mark submissions, in arrival order.

Columns: ``event_id, course, student, mark_text, op, event_time,
arrival_time, source``.  An event may be delivered more than once (same row
but ``arrival_time``).  ``op`` is ``set`` or ``retract`` after trimming and
lower-casing; a ``set`` is usable only when its trimmed mark text is a
decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.functions.numbers import is_decimal, to_float
from summa.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "course", "student", "mark_text", "op", "event_time", "arrival_time", "source"]


def read_mark_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "mark_events", columns or EVENT_COLUMNS)


def normalized_op(op: str = "op") -> Column:
    return F.lower(F.trim(F.col(op)))


def rejection_reason() -> Column:
    """Why an event cannot be applied, or null: ``bad op``, ``missing mark`` or ``bad mark``."""
    op = normalized_op()
    return (
        F.when(~op.isin("set", "retract"), F.lit("bad op"))
        .when((op == "set") & F.col("mark_text").isNull(), F.lit("missing mark"))
        .when((op == "set") & ~is_decimal("mark_text"), F.lit("bad mark"))
    )


def deduplicated_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with its first arrival and number of deliveries.

    Each field takes the value of the earliest delivery that has one, so a
    value missing in one delivery is filled from the next.
    """
    fields = ["course", "student", "mark_text", "op", "event_time", "source"]
    return events.groupBy("event_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("arrival_time"))).alias(c) for c in fields],
        F.min("arrival_time").alias("first_arrival"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Events that can be applied, with ``op`` normalized and ``mark`` as a 32-bit float."""
    return events.where(rejection_reason().isNull()).select(
        "event_id", "course", "student", "mark_text", normalized_op().alias("op"), "event_time",
        *[c for c in ("arrival_time",) if c in events.columns],
        F.when(normalized_op() == "set", to_float("mark_text")).alias("mark"),
    )


def winning_events(valid: DataFrame) -> DataFrame:
    """The latest valid event per ``(course, student)``: latest ``event_time``, ties by larger ``event_id``.

    Chosen with a ``max`` over ``(event_time, event_id, ...)`` structs, an
    aggregation that combines partially before the shuffle, so a pair with
    many events is reduced on the map side.  Redeliveries are identical in
    every field compared, so they need no deduplication first.
    """
    latest = valid.groupBy("course", "student").agg(
        F.max(F.struct("event_time", "event_id", "op", "mark_text", "mark")).alias("w")
    )
    return latest.select("course", "student", "w.*")


def current_marks_of(events: DataFrame) -> DataFrame:
    """``(course, student, mark_text, mark, event_id, event_time)`` for pairs whose winning event is a set."""
    winners = winning_events(valid_events(events)).where(F.col("op") == "set")
    return winners.select("course", "student", "mark_text", "mark", "event_id", "event_time")
