"""Single pipeline steps run over the stored tables, one query per step.

The two end-to-end jobs (the inverted index and the grade report) are
chains of small DataFrame steps.  Each function here runs the chain up to
one step over the ``text_lines``, ``course_lines`` or ``doc_versions``
table and returns that step's output, so every step can be checked and
timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.functions import format as render
from summa.operators.index import collect_postings as collect_postings_of
from summa.operators.index import render_index, sort_by_key as sort_by_key_of
from summa.operators.index import term_frequency as term_frequency_of
from summa.operators.records import parse_entry as parse_entry_of
from summa.operators.records import unpivot_record as unpivot_record_of
from summa.operators.summary import average_by_key as average_by_key_of
from summa.operators.summary import collect_by_key as collect_by_key_of
from summa.operators.tokens import fold_lines, tokenize as tokenize_of
from summa.plans.grades import marks_of
from summa.sources.course_lines import read_course_lines, record_lines
from summa.sources.doc_versions import current_rows, live_documents, read_doc_versions
from summa.sources.files import split_lines as split_lines_of
from summa.sources.text_lines import document_lines, read_text_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"])).select("doc", "line")


def _marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks_of(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, line)``: lines of the current body of every live stored document."""
    docs = live_documents(current_rows(read_doc_versions(spark, tables_dir)))
    return split_lines_of(docs.select(F.col("doc_id").alias("doc"), F.col("body").alias("text")))


def fold_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, line)`` with every line lower-cased."""
    return fold_lines(_lines(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, term)``: one row per token."""
    return tokenize_of(_lines(spark, tables_dir), keep=["doc"])


def collect_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, postings array<struct<doc, tf>>)``."""
    return collect_postings_of(term_frequency_of(tokenize(spark, tables_dir)))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term)``: every distinct term in binary (UTF-8 byte) order."""
    return sort_by_key_of(tokenize(spark, tables_dir).select("term").distinct(), "term")


def format_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, postings)`` with postings rendered as ``{doc:tf},{doc:tf}``."""
    return render_index(collect_postings(spark, tables_dir))


def unpivot_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, entry)``: each entry of a record paired with its course."""
    lines = record_lines(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    return unpivot_record_of(lines, keep=[]).select("course", "entry")


def parse_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, mark_text)`` for every entry; ``mark_text`` is null when the entry has none."""
    return parse_entry_of(unpivot_record(spark, tables_dir)).select("course", "student", "mark_text")


def cast_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, mark)`` for every well-formed entry, the mark as a 32-bit float."""
    return _marks(spark, tables_dir).select("course", "student", "mark")


def average_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, n, total, avg_mark)`` over well-formed entries."""
    return average_by_key_of(_marks(spark, tables_dir))


def collect_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, courses array<struct<course, mark_text>>)`` sorted, duplicates kept."""
    return collect_by_key_of(_marks(spark, tables_dir))


def format_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, courses)`` rendered as ``course(mark),course(mark)``."""
    return collect_by_key(spark, tables_dir).select("student", render.format_courses("courses").alias("courses"))


def format_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, label)`` with label ``student(avg)``."""
    return average_by_key(spark, tables_dir).select("student", render.format_average("student", "avg_mark").alias("label"))
