"""Per-term, per-document counts maintained while text files keep arriving.

The stream carries rows of the line capture (``path, byte_offset, line,
read_at``).  A line seen before, even much later, is dropped by streaming
deduplication on ``(path, byte_offset)``, whose state lives in the query's
checkpoint; each micro-batch's counts are then written as one partition of
a log table, replaced when a batch is replayed after a failure, so a stop
and restart neither loses nor recounts lines.  The counts are the sums
over the log (:func:`read_term_counts`); :func:`compact_term_counts`
rewrites the log as one batch when it has grown long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from summa.functions.text import base_name, is_hidden, strip_bom
from summa.operators.merge import write_batch
from summa.operators.tokens import tokenize


def term_tokens(lines: DataFrame) -> DataFrame:
    """``(term, doc)`` token rows of new, visible lines (works on a streaming frame)."""
    visible = lines.select("path", "byte_offset", "line").where(~is_hidden("path"))
    fresh = visible.dropDuplicates(["path", "byte_offset"])
    docs = fresh.select(base_name("path").alias("doc"), strip_bom("line", "byte_offset").alias("line"))
    return tokenize(docs, keep=["doc"])


def start_term_counts(
    lines_stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the counting stream; ``available_now`` processes what is there and then stops."""

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))
        write_batch(counts, output_path, batch_id)

    writer = term_tokens(lines_stream).writeStream.foreachBatch(write_counts).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_term_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """``(term, doc, tf)``: the counts so far."""
    log = spark.read.parquet(output_path)
    return log.groupBy("term", "doc").agg(F.sum("tf").cast("bigint").alias("tf"))


def compact_term_counts(spark: SparkSession, output_path: str, compacted_path: str) -> None:
    """Write the summed counts to ``compacted_path`` as a single table."""
    read_term_counts(spark, output_path).write.mode("overwrite").parquet(compacted_path)
