"""The raw line capture of course-mark files.

Columns: ``path, byte_offset, line, modified_at``.  A line is a distinct
``(path, byte_offset)``; files whose base name starts with ``_`` or ``.``
are hidden and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from summa.functions.text import is_hidden
from summa.sources.tables import read_table


def read_course_lines(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None, final: bool = False
) -> DataFrame:
    """The lines as captured, or those of the checked ``final`` files."""
    return read_table(spark, tables_dir, "final_course_lines" if final else "course_lines", columns)


def record_lines(course_lines: DataFrame) -> DataFrame:
    """``(path, byte_offset, line)``: one row per distinct visible record line.

    Rows sharing ``(path, byte_offset)`` are whole copies, so a hash
    ``distinct`` over the three columns collapses them.
    """
    return course_lines.select("path", "byte_offset", "line").where(~is_hidden("path")).distinct()
