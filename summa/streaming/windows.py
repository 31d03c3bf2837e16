"""Event-time windowed counts and averages on streams.

``hourly_search_counts`` has no watermark and no state: it logs the rows of
each batch, however late, and counts distinct searches when it is read, so
redeliveries and files that arrive out of order change nothing.  The watermarked
variants close a window once the event-time watermark passes its end and
drop rows that arrive later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from summa.functions.times import utc_day, utc_hour
from summa.operators.merge import write_batch
from summa.sources.mark_events import valid_events


def start_hourly_search_counts(
    log_stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Log each batch's ``(window_start, query_id, session_id)`` rows, late ones included."""

    def write_rows(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_hour("issued_at").alias("window_start"), "query_id", "session_id")
        write_batch(rows, output_path, batch_id)

    writer = log_stream.writeStream.foreachBatch(write_rows).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_search_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """``(window_start, searches, sessions)`` from the logged rows."""
    rows = spark.read.parquet(output_path)
    return rows.groupBy("window_start").agg(
        F.count_distinct("query_id").alias("searches"), F.count_distinct("session_id").alias("sessions")
    )


def start_hourly_search_counts_watermarked(
    log_stream: DataFrame, output_path: str, checkpoint_path: str, delay: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Append each closed hour ``(window_start, window_end, searches, sessions)`` once its watermark passes.

    Redeliveries carry the same ``issued_at`` and are dropped under the same
    watermark.  Sessions are counted with a HyperLogLog estimate, the
    distinct count that streaming aggregation supports.
    """
    log = log_stream.withWatermark("issued_at", delay).dropDuplicates(["query_id", "issued_at"])
    counts = log.groupBy(F.window("issued_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("searches"), F.approx_count_distinct("session_id", 0.01).alias("sessions")
    )
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "searches", "sessions")
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_path).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_course_averages_watermarked(
    events_stream: DataFrame, output_path: str, checkpoint_path: str, delay: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """Append ``(course, day, sets, avg_mark)`` per course and day of ``event_time`` once the day closes.

    Only valid sets count; events later than the one-day watermark are
    dropped.  Redeliveries carry the same ``event_time`` and are removed by
    deduplication under the same watermark.
    """
    events = events_stream.withWatermark("event_time", delay).dropDuplicates(["event_id", "event_time"])
    sets = valid_events(events).where(F.col("op") == "set")
    daily = sets.groupBy("course", F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("sets"), F.avg(F.col("mark").cast("double")).alias("avg_mark")
    )
    rows = daily.select("course", utc_day("w.start").alias("day"), "sets", "avg_mark")
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_path).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
