"""Parsing of ragged course records such as ``CS350,Peter(10),Lily(8)``.

The format is not CSV: no quoting, no header, no fixed width.  A line splits
on ``,`` (trailing empty pieces dropped); the first piece is the course and
every later piece is an entry ``name(mark)``.  An entry splits on runs of
``(`` or ``)``: the first piece is the student exactly as typed (spaces
kept) and the second is the mark text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summa.functions.numbers import is_decimal, is_float_literal, to_float, trim_control
from summa.functions.text import split_on_commas, split_on_parentheses

MISSING_MARK = "missing mark"
BAD_MARK = "bad mark"


def unpivot_record(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per entry, paired with the record's course: ``(*keep, course, position, entry)``.

    ``position`` is 1 for the first entry after the course.  The course is
    projected in a step before the explode, so the generated rows do not
    carry the whole field array.
    """
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    fields = lines.select(*keep, split_on_commas(line_col).alias("_fields"))
    fields = fields.select(
        *keep,
        F.get(F.col("_fields"), 0).alias("course"),
        F.slice(F.col("_fields"), 2, F.greatest(F.size("_fields") - 1, F.lit(0))).alias("_entries"),
    )
    return fields.select(*keep, "course", F.posexplode("_entries").alias("position", "entry")).withColumn(
        "position", F.col("position") + 1
    )


def _pieces(entry: Column) -> Column:
    return split_on_parentheses(entry)


def parse_entry(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Split each entry into ``student`` and ``mark_text`` (null when the entry has no mark piece)."""
    pieces = _pieces(F.col(entry_col))
    return entries.withColumn("student", F.get(pieces, 0)).withColumn("mark_text", F.get(pieces, 1))


def entry_problem(mark_text: Column | str = "mark_text") -> Column:
    """Reason an entry cannot be used, or null: a missing mark piece or a mark that is not a decimal number."""
    mark_text = F.col(mark_text) if isinstance(mark_text, str) else mark_text
    return F.when(mark_text.isNull(), F.lit(MISSING_MARK)).when(~is_decimal(mark_text), F.lit(BAD_MARK))


def cast_mark_strict(entries: DataFrame, where: Column | None = None) -> DataFrame:
    """Add ``mark`` as a 32-bit float and fail the job on the first unusable entry.

    An entry fails when it has no mark piece or its trimmed mark text is not a
    floating-point literal (sign, digits, fraction, exponent, NaN, Infinity).
    The error names the entry and, when given, its location ``where``.  The
    check is a filter, so every action over the result evaluates it (even a
    count that needs no mark), and it raises whatever the ANSI setting is.
    """
    entry_text = F.coalesce(F.col("entry"), F.lit(""))
    location = F.lit("") if where is None else F.concat(F.lit(" at "), where)
    missing = F.col("mark_text").isNull()
    bad = ~is_float_literal("mark_text")
    message = F.concat(
        F.lit("malformed course entry '"),
        entry_text,
        F.lit("'"),
        location,
        F.lit(": "),
        F.when(missing, F.lit(MISSING_MARK)).otherwise(F.lit(BAD_MARK)),
    )
    checked = entries.where(F.when(missing | bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.withColumn("mark", to_float("mark_text"))


def cast_mark(entries: DataFrame) -> DataFrame:
    """Add ``mark`` as a 32-bit float of the trimmed mark text (null when it does not parse)."""
    return entries.withColumn("mark", to_float(trim_control("mark_text")))
