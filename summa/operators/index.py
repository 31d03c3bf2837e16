"""Aggregations that build inverted indexes from token rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summa.functions.format import format_postings
from summa.operators.tokens import fold_lines, tokenize
from summa.session import stored


def term_frequency(tokens: DataFrame, term_col: str = "term", doc_col: str = "doc") -> DataFrame:
    """Occurrences of each term in each document: ``(term, doc, tf)``.

    ``count`` aggregates partially on the map side, so only one row per
    term and document of each task is shuffled.
    """
    return tokens.groupBy(term_col, doc_col).agg(F.count(F.lit(1)).alias("tf"))


def collect_postings(freq: DataFrame, term_col: str = "term", doc_col: str = "doc", tf_col: str = "tf") -> DataFrame:
    """One row per term with its postings sorted by document: ``(term, postings)``.

    The postings are ``array<struct<doc, tf>>``; documents compare by their
    binary (UTF-8 byte) order.  Always count first with
    :func:`term_frequency`, so that the list holds one entry per document.
    """
    posting = F.struct(F.col(doc_col).alias(doc_col), F.col(tf_col).alias(tf_col))
    return freq.groupBy(term_col).agg(F.array_sort(F.collect_list(posting)).alias("postings"))


def segment_postings(freq: DataFrame, size: int = 128) -> DataFrame:
    """``(term, block, first_doc, last_doc, max_tf, postings)``: postings in blocks of ``size``.

    ``freq`` holds one row per ``term`` and ``doc`` with its count ``tf``.  A
    term's postings, ordered by document, fill block after block; only its
    last block may hold fewer.

    A block's number needs a posting's place within its term, and a common
    term has a posting in nearly every document.  So the rows are first dealt
    into ranges by term and document.  A posting's place is its place in its
    range plus the term's postings in the ranges before, and no task holds
    more than a range or a block.
    """
    ranges = stored(
        freq.select("term", "doc", "tf").repartitionByRange("term", "doc").withColumn("range", F.spark_partition_id()),
        "posting-ranges",
    )
    earlier = Window.partitionBy("term").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range", "term").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("range", "term", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range", "term").orderBy("doc")) - 1
    placed = ranges.withColumn("place", place).join(starts, ["range", "term"])
    block = F.floor((F.col("before") + F.col("place")) / size) + 1
    blocks = placed.groupBy("term", block.cast("int").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("doc", "tf"))).alias("postings")
    )
    return blocks.select(
        "term", "block", F.get("postings", F.lit(0))["doc"].alias("first_doc"),
        F.element_at("postings", -1)["doc"].alias("last_doc"), F.array_max("postings.tf").alias("max_tf"), "postings",
    )


def postings_between(blocks: DataFrame, term: str, first_doc: str, last_doc: str) -> DataFrame:
    """``(doc, tf)`` of one term for documents from ``first_doc`` to ``last_doc``; other blocks are skipped."""
    wanted = (F.col("term") == term) & (F.col("first_doc") <= last_doc) & (F.col("last_doc") >= first_doc)
    return blocks.where(wanted).select(F.inline("postings")).where(F.col("doc").between(first_doc, last_doc))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global order by the key columns' binary order (range-partitioned sort)."""
    return df.orderBy(*keys)


def render_index(index: DataFrame, term_col: str = "term", doc_field: str = "doc") -> DataFrame:
    """``(term, postings string)`` with postings rendered as ``{doc:tf},...``."""
    return index.select(term_col, format_postings("postings", doc_field=doc_field).alias("postings"))


def index_lines(lines: DataFrame, doc_col: str = "doc", line_col: str = "line", case_sensitive: bool = True) -> DataFrame:
    """Rendered inverted index of ``(doc, line)`` rows, ascending by term.

    With ``case_sensitive=False`` each line is lower-cased before it is split;
    the document names keep their case.
    """
    lines = lines.select(F.col(doc_col).alias("doc"), F.col(line_col).alias("line"))
    if not case_sensitive:
        lines = fold_lines(lines)
    freq = term_frequency(tokenize(lines, keep=["doc"]))
    return sort_by_key(render_index(collect_postings(freq)), "term")


def document_frequency(freq: DataFrame, term_col: str = "term") -> DataFrame:
    """``(term, df, cf)``: documents holding each term and its total occurrences."""
    return freq.groupBy(term_col).agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def with_document_frequency(freq: DataFrame) -> DataFrame:
    """Add ``df``, the number of rows of each term, to a long-form index with one row per term and document.

    The frequencies are written first, so Spark knows how small they are and
    need not shuffle the index to join them.
    """
    return freq.join(stored(freq.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "document-frequency"), "term")
