"""The raw line capture of text files: one row per line as a line reader returned it.

Columns: ``path, byte_offset, line, modified_at, read_at``.  A file read
twice holds every row twice, so a line is identified by ``(path,
byte_offset)``.  Files whose base name starts with ``_`` or ``.`` are
hidden and skipped, and the document of a line is its file's base name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.functions.text import base_name, is_hidden, strip_bom
from summa.session import stored
from summa.sources.tables import read_table


def read_text_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", columns)


def visible_lines(text_lines: DataFrame) -> DataFrame:
    """Rows of files that are not hidden (no deduplication yet)."""
    return text_lines.where(~is_hidden("path"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with one row for each ``path`` and ``byte_offset``.

    Few lines have copies.  These are found by a hash of their place, and only
    they are shuffled with their text.
    """
    place = F.xxhash64("path", "byte_offset")
    copied = lines.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("place")
    copied = stored(copied, "copied-lines")
    single = lines.join(copied, place == F.col("place"), "left_anti")
    return single.unionByName(lines.join(copied, place == F.col("place"), "left_semi").dropDuplicates(["path", "byte_offset"]))


def document_lines(text_lines: DataFrame) -> DataFrame:
    """One row per distinct visible line: ``path, byte_offset, doc, line``.

    A leading U+FEFF is dropped from the first line of each file.
    """
    lines = distinct_lines(visible_lines(text_lines.select("path", "byte_offset", "line")))
    return lines.select(
        "path",
        "byte_offset",
        base_name("path").alias("doc"),
        strip_bom("line", "byte_offset").alias("line"),
    )


def clean_text_lines(text_lines: DataFrame) -> DataFrame:
    """Clean table of readable lines keyed by ``(path, byte_offset)``.

    Keeps ``modified_at`` and the earliest ``read_at`` among the copies of a
    line, so a file read twice keeps the time it was first read.
    """
    lines = visible_lines(text_lines.select("path", "byte_offset", "line", "modified_at", "read_at"))
    grouped = lines.groupBy("path", "byte_offset").agg(
        F.any_value("line").alias("line"),
        F.any_value("modified_at").alias("modified_at"),
        F.min("read_at").alias("read_at"),
    )
    return grouped.select(
        "path",
        "byte_offset",
        base_name("path").alias("doc"),
        strip_bom("line", "byte_offset").alias("line"),
        "modified_at",
        "read_at",
    )
