"""The change log of stored documents: one row per stored version.

Columns: ``doc_id, version, title, body, lang, updated_at, deleted``.  Rows
equal in ``(doc_id, version)`` are copies.  A document's current row is its
highest version; a current row with ``deleted`` removes the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.functions.text import body_lines
from summa.functions.times import utc_moment
from summa.sources.tables import read_table

VERSION_COLUMNS = ["doc_id", "version", "title", "body", "lang", "updated_at", "deleted"]


def read_doc_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_versions", VERSION_COLUMNS)


def current_rows(versions: DataFrame, as_of=None) -> DataFrame:
    """Each document's highest version (among rows with ``updated_at <= as_of`` when given).

    Adds ``versions``, the number of distinct versions considered.  The
    newest row is picked with a ``max`` over ``(version, ...)`` structs, an
    aggregation that combines partially before the shuffle, so a document
    with very many versions never gathers them in one task.
    """
    if as_of is not None:
        versions = versions.where(F.col("updated_at") <= utc_moment(as_of))
    rest = [c for c in VERSION_COLUMNS if c not in ("doc_id", "version")]
    per_version = versions.groupBy("doc_id", "version").agg(*[F.any_value(c).alias(c) for c in rest])
    latest = per_version.groupBy("doc_id").agg(
        F.max(F.struct("version", *rest)).alias("_row"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select("doc_id", "_row.*", "versions")


def live_documents(current: DataFrame) -> DataFrame:
    """Current rows that are not deleted and have a non-empty body."""
    return current.where(~F.col("deleted") & F.col("body").isNotNull() & (F.col("body") != ""))


def line_count(body: str = "body"):
    """Number of lines of a body; 0 for a null or empty body."""
    b = F.col(body)
    return F.when(b.isNull() | (b == ""), F.lit(0)).otherwise(F.size(body_lines(b))).cast("bigint")


def normalized_lang(lang: str = "lang"):
    """Language label trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(F.col(lang)))
