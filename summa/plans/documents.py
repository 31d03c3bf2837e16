"""Snapshots, indexes, duplicates and similarity over the document change log.

The current version of a document is its highest stored version; a deleted
current version removes the document.  Bodies lose one leading U+FEFF and
one final line terminator and split into lines at CRLF, lone CR or LF; a
line splits into terms on U+0020 as in the text-file index.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summa.functions.text import body_lines, fold_case, normalize_line_ends, white_space_tokens
from summa.functions.times import utc_day, utc_moment
from summa.operators.graph import connected_components
from summa.operators.index import term_frequency as term_frequency_of
from summa.operators.index import with_document_frequency
from summa.operators.passages import common_passages
from summa.operators.similarity import approximate_jaccard_pairs, jaccard_pairs, shingles
from summa.operators.sinks import write_table
from summa.operators.tokens import tokenize
from summa.session import checkpoint_dir
from summa.session import stored as saved
from summa.sources.doc_versions import (
    current_rows,
    line_count,
    live_documents,
    normalized_lang,
    read_doc_versions,
)

DEFAULT_AS_OF = "2026-03-15 00:00:00"
DEFAULT_T1 = "2026-03-01 00:00:00"
DEFAULT_T2 = "2026-05-01 00:00:00"
DEFAULT_CUTOFF = "2026-04-01 00:00:00"


def _live(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return live_documents(current_rows(read_doc_versions(spark, tables_dir), as_of))


def document_terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, term)``: one row per token of each document's body."""
    lines = docs.select("doc_id", F.explode(body_lines("body")).alias("line"))
    return tokenize(lines, keep=["doc_id"])


def long_index(docs: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)`` for the given documents."""
    return term_frequency_of(document_terms(docs), doc_col="doc_id")


def postings_of(freq: DataFrame) -> DataFrame:
    """``(term, postings array<struct<doc_id, tf>>)`` ordered by ``doc_id``."""
    posting = F.struct(F.col("doc_id"), F.col("tf"))
    return freq.groupBy("term").agg(F.array_sort(F.collect_list(posting)).alias("postings"))


# ---------------------------------------------------------------- snapshots


def current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, version, title, lang, updated_at, versions, lines)`` for every live document."""
    current = current_rows(read_doc_versions(spark, tables_dir)).where(~F.col("deleted"))
    return current.select(
        "doc_id", "version", "title", normalized_lang().alias("lang"), "updated_at", "versions",
        line_count().alias("lines"),
    )


def write_current_documents(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(current_documents(spark, tables_dir), output_path, [tables_dir])


def document_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, versions, created, changed, deleted, docs)`` per UTC day of ``updated_at``."""
    rows = read_doc_versions(spark, tables_dir).dropDuplicates(["doc_id", "version"])
    day = utc_day("updated_at").alias("day")
    return rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("version") == 1, True)).alias("created"),
        F.count(F.when((F.col("version") > 1) & ~F.col("deleted"), True)).alias("changed"),
        F.count(F.when(F.col("deleted"), True)).alias("deleted"),
        F.count_distinct("doc_id").alias("docs"),
    )


def version_line_counts(versions: DataFrame) -> DataFrame:
    """``(doc_id, version, line, n)``: how often each stored version holds a line, named by a 64-bit hash.

    Within one document 64 bits tell all lines apart.  A deleted version and
    one without a body have no lines.
    """
    bodies = versions.groupBy("doc_id", "version").agg(
        F.any_value(F.when(~F.col("deleted") & (F.col("body") != ""), F.col("body"))).alias("body")
    )
    lines = bodies.where("body is not null").select("doc_id", "version", F.explode(body_lines("body")).alias("line"))
    return lines.groupBy("doc_id", "version", F.xxhash64("line").alias("line")).agg(F.count(F.lit(1)).alias("n"))


def document_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, version, previous_version, added, removed, kept)``: lines changed by each stored version.

    Lines are compared as bags with those of the next lower stored version,
    so moving a line changes nothing.  A deleted version and one without a
    body have no lines.

    Each version counts its distinct lines once.  A count is sent to its own
    version as what is there now and to the next version as what was there
    before, so neighbouring versions meet in an aggregation, not in a join of
    their lines.
    """
    order = Window.partitionBy("doc_id").orderBy("version")
    steps = read_doc_versions(spark, tables_dir).select("doc_id", "version").distinct().select(
        "doc_id", "version", F.lag("version").over(order).alias("previous_version"), F.lead("version").over(order).alias("next")
    )
    counts = version_line_counts(read_doc_versions(spark, tables_dir))
    none, n = F.lit(0).cast("bigint"), F.col("n")
    to = lambda version, now, before: F.struct(F.col(version).alias("version"), now.alias("now"), before.alias("before"))
    sent = counts.join(steps, ["doc_id", "version"]).select(
        "doc_id", "line", F.inline(F.array(to("version", n, none), to("next", none, n)))
    )
    met = sent.where("version is not null").groupBy("doc_id", "version", "line").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    kept = F.least("now", "before")
    changes = met.groupBy("doc_id", "version").agg(
        F.sum(F.col("now") - kept).alias("added"), F.sum(F.col("before") - kept).alias("removed"), F.sum(kept).alias("kept")
    )
    return steps.join(changes, ["doc_id", "version"], "left").select(
        "doc_id", "version", "previous_version",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
    )


def document_line_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, line_no, line, since_version, since)``: which version brought each current line in, and when.

    The k-th line of a text dates from the lowest version since which every
    stored version has held that text at least k times.  Moving a line
    changes nothing, and a line that was removed and restored dates from its
    return.

    Versions are numbered back from the current one.  As long as a text's
    numbers have no gap, the smallest count so far says how many of its
    lines go back that far, so each version where it falls dates a range of
    k, and lines meet these ranges instead of all versions.
    """
    versions = read_doc_versions(spark, tables_dir)
    back = Window.partitionBy("doc_id").orderBy(F.col("version").desc())
    steps = versions.groupBy("doc_id", "version").agg(F.any_value("updated_at").alias("since"))
    steps = steps.withColumn("age", F.row_number().over(back))
    text = Window.partitionBy("doc_id", "line").orderBy("age")
    held = version_line_counts(versions).join(steps, ["doc_id", "version"])
    held = held.withColumn("place", F.row_number().over(text)).withColumn("most", F.min("n").over(text))
    held = held.where("place = age").withColumn("older", F.lead("most", 1, 0).over(text)).where("older < most")
    ranges = held.select("doc_id", F.col("line").alias("text"), "older", "most", F.col("version").alias("since_version"), "since")
    lines = _live(spark, tables_dir).select("doc_id", F.posexplode(body_lines("body")).alias("line_no", "line"))
    lines = lines.withColumn("text", F.xxhash64("line"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("line_no"))
    dated = lines.withColumn("k", nth).join(ranges, ["doc_id", "text"]).where("k > older and k <= most")
    return dated.select("doc_id", (F.col("line_no") + 1).cast("bigint").alias("line_no"), "line", "since_version", "since")


def write_document_line_origins(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(document_line_origins(spark, tables_dir), output_path, [tables_dir])


# ---------------------------------------------------------------- indexes


def document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, postings)`` over the current version of each live document."""
    return postings_of(long_index(_live(spark, tables_dir)))


def write_document_index(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(document_index(spark, tables_dir), output_path, [tables_dir])


def document_index_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The document index as it stood at ``as_of``, rebuilt from the change log."""
    return postings_of(long_index(_live(spark, tables_dir, as_of)))


def document_index_diff(
    spark: SparkSession, tables_dir: str, t1: str = DEFAULT_T1, t2: str = DEFAULT_T2
) -> DataFrame:
    """``(term, doc_id, tf_before, tf_after, change)`` for postings that differ between ``t1`` and ``t2``."""
    before = long_index(_live(spark, tables_dir, t1)).withColumnRenamed("tf", "tf_before")
    after = long_index(_live(spark, tables_dir, t2)).withColumnRenamed("tf", "tf_after")
    both = before.join(after, ["term", "doc_id"], "full_outer").select(
        "term", "doc_id",
        F.coalesce("tf_before", F.lit(0)).alias("tf_before"),
        F.coalesce("tf_after", F.lit(0)).alias("tf_after"),
    )
    change = (
        F.when(F.col("tf_before") == 0, F.lit("added"))
        .when(F.col("tf_after") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return both.where(F.col("tf_before") != F.col("tf_after")).withColumn("change", change)


def language_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(lang, docs, tokens, distinct_terms, avg_tokens)`` per normalized language label."""
    docs = _live(spark, tables_dir).select("doc_id", normalized_lang().alias("lang"), "body")
    terms = tokenize(docs.select("lang", F.explode(body_lines("body")).alias("line")), keep=["lang"])
    per_term = terms.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    per_lang = per_term.groupBy("lang").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_terms"))
    doc_counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    joined = doc_counts.join(per_lang, doc_counts.lang.eqNullSafe(per_lang.lang), "left").select(
        doc_counts.lang, "docs",
        F.coalesce(per_lang.tokens, F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(per_lang.distinct_terms, F.lit(0)).cast("bigint").alias("distinct_terms"),
    )
    return joined.withColumn("avg_tokens", F.col("tokens") / F.col("docs"))


# ---------------------------------------------------------------- incremental index


POSTINGS = "term string, doc_id long, tf long, bucket int"
DOCUMENTS = "doc_id long, version long"


def _bucketed(freq: DataFrame, buckets: int) -> DataFrame:
    return freq.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int"))


def store_document_index(versions: DataFrame, index_path: str, buckets: int = 64) -> None:
    """Store the index of the current documents among ``versions``.

    Two tables are written under ``index_path``: ``postings``, the long-form
    index partitioned by a hash bucket of the term, and ``documents``, the
    versions merged so far of every document seen (deleted ones included),
    which later merges compare against.
    """
    current = current_rows(versions)
    postings = _bucketed(long_index(live_documents(current)), buckets).hint("rebalance", "bucket")
    postings.write.mode("overwrite").partitionBy("bucket").parquet(f"{index_path}/postings")
    current.select("doc_id", "version").write.mode("overwrite").parquet(f"{index_path}/documents")


def merge_document_changes(spark: SparkSession, index_path: str, changes: DataFrame, buckets: int = 64) -> None:
    """Merge a change set of document versions into a stored index, in place.

    A document whose newest version in ``changes`` is higher than the stored
    one has its postings replaced by that version's (or removed when it is
    deleted or empty); older or already merged versions change nothing, so
    merging the same change set twice gives the same table.  Only the term
    buckets touched by the change are rewritten (dynamic partition
    overwrite); each rewritten bucket keeps a marker row, so a bucket whose
    terms all lose their postings is emptied too.  The merged versions are
    appended to ``documents`` last: a merge that was interrupted before that
    is simply done again.
    """
    checkpoint_dir(spark)
    postings_path, documents_path = f"{index_path}/postings", f"{index_path}/documents"
    stored = spark.read.schema(POSTINGS).parquet(postings_path).where(F.col("term").isNotNull())
    seen = spark.read.schema(DOCUMENTS).parquet(documents_path).groupBy("doc_id").agg(F.max("version").alias("stored_version"))
    latest = current_rows(changes)
    newer = (
        latest.join(seen, "doc_id", "left")
        .where(F.col("stored_version").isNull() | (F.col("version") > F.col("stored_version")))
        .drop("stored_version")
        .checkpoint()
    )
    changed_ids = newer.select("doc_id")
    new_rows = _bucketed(long_index(live_documents(newer)), buckets)
    touched = saved(
        stored.join(changed_ids, "doc_id", "left_semi").select("bucket").union(new_rows.select("bucket")).distinct(),
        "touched-buckets",
    )
    numbers = [row.bucket for row in touched.collect()]
    kept = stored.where(F.col("bucket").isin(numbers)).join(changed_ids, "doc_id", "left_anti")
    markers = touched.select(
        F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("doc_id"),
        F.lit(None).cast("bigint").alias("tf"), "bucket",
    )
    columns = ["term", "doc_id", "tf", "bucket"]
    merged = kept.select(*columns).unionByName(new_rows.select(*columns)).unionByName(markers).checkpoint()
    (
        merged.hint("rebalance", "bucket").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(postings_path)
    )
    newer.select("doc_id", "version").write.mode("append").parquet(documents_path)


def read_stored_index(spark: SparkSession, index_path: str) -> DataFrame:
    """``(term, postings)`` from a stored long-form index."""
    rows = spark.read.schema(POSTINGS).parquet(f"{index_path}/postings").where(F.col("term").isNotNull())
    return postings_of(rows.select("term", "doc_id", "tf"))


def document_index_refresh(
    spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, index_path: str | None = None
) -> DataFrame:
    """Build the index from versions stored before ``cutoff``, merge the later ones, return the stored result.

    The stored table lives at ``index_path``, by default a fresh folder
    under the session's shared checkpoint folder.
    """
    if index_path is None:
        index_path = f"{checkpoint_dir(spark).rstrip('/')}/document-index-{uuid.uuid4().hex}"
    versions = read_doc_versions(spark, tables_dir)
    cut = utc_moment(cutoff)
    store_document_index(versions.where(F.col("updated_at") < cut), index_path)
    merge_document_changes(spark, index_path, versions.where(F.col("updated_at") >= cut))
    return read_stored_index(spark, index_path)


# ---------------------------------------------------------------- duplicates and similarity


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, group_id, size)`` for live documents sharing their line-end-normalized text.

    Documents are grouped on a SHA-256 digest and the length of the
    normalized text, so the shuffle carries 40 bytes per document instead
    of its body.
    """
    docs = _live(spark, tables_dir).select("doc_id", normalize_line_ends("body").alias("text"))
    keyed = docs.select("doc_id", F.sha2("text", 256).alias("digest"), F.length("text").alias("chars"))
    groups = keyed.groupBy("digest", "chars").agg(
        F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    return keyed.join(groups, ["digest", "chars"]).select("doc_id", "group_id", "size")


def _shingled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, tokens)`` of each live document's lower-cased body."""
    return _live(spark, tables_dir).select("doc_id", white_space_tokens(fold_case("body")).alias("tokens"))


def document_shingles(docs: DataFrame) -> DataFrame:
    """``(id, element)``: distinct word 3-shingles of documents given as ``(doc_id, tokens)``."""
    return docs.select(F.col("doc_id").alias("id"), F.explode(shingles("tokens")).alias("element"))


def _representatives(docs: DataFrame) -> DataFrame:
    """``(doc_id, first)``: the smallest document with the same tokens."""
    keyed = saved(docs.select("doc_id", F.sha2(F.array_join("tokens", " "), 256).alias("digest")), "text-digests")
    return keyed.join(keyed.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest").select("doc_id", "first")


def _distinct_pairs(docs: DataFrame, members: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs that ``find`` returns when only one document of each text is compared."""
    firsts = members.where("doc_id = first").select("doc_id")
    return find(document_shingles(docs.join(firsts, "doc_id", "left_semi")))


def _all_pairs(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(doc_a, doc_b, similarity)``: distinct texts are compared, then each pair of texts stands for its documents."""
    members = saved(_representatives(docs), "text-members")
    same = members.where("doc_id <> first").select("first").distinct()
    pairs = _distinct_pairs(docs, members, find).union(same.select("first", "first", F.lit(1.0)))
    a, b = members.toDF("doc_a", "id_a"), members.toDF("doc_b", "id_b")
    both = pairs.toDF("id_a", "id_b", "similarity").join(a, "id_a").join(b, "id_b").where("id_a <> id_b or doc_a < doc_b")
    return both.select(F.least("doc_a", "doc_b").alias("doc_a"), F.greatest("doc_a", "doc_b").alias("doc_b"), "similarity")


def near_duplicate_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """``(doc_a, doc_b, similarity)`` for every document pair with shingle Jaccard >= ``threshold``."""
    return _all_pairs(_shingled_documents(spark, tables_dir), lambda elements: jaccard_pairs(elements, threshold))


def near_duplicate_pairs_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate pairs found by MinHash LSH; each returned similarity is exact, recall is about 99 %."""
    return _all_pairs(
        _shingled_documents(spark, tables_dir), lambda elements: approximate_jaccard_pairs(elements, threshold)
    )


def near_duplicate_clusters(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, cluster_id, size, keep)``: connected components of the near-duplicate graph.

    Only components of two or more documents are listed; ``keep`` marks the
    smallest ``doc_id`` of each, which is also the cluster id.  Copies are
    linked to the smallest document with their text and not compared.
    """
    docs = _shingled_documents(spark, tables_dir)
    members = saved(_representatives(docs), "text-members")
    pairs = _distinct_pairs(docs, members, lambda elements: jaccard_pairs(elements, threshold))
    comps = connected_components(members.union(pairs.select("id_a", "id_b")).toDF("src", "dst"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster_id"), "size",
        (F.col("node") == F.col("component")).alias("keep"),
    )


def tf_idf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, term, w)``: unit-length tf-idf weights of live documents (empty term excluded)."""
    freq = saved(long_index(_live(spark, tables_dir)).where(F.col("term") != ""), "document-terms")
    n_docs = freq.select(F.count_distinct("doc_id")).first()[0]
    weight = F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))
    weighted = with_document_frequency(freq).select("doc_id", "term", weight.alias("w"))
    weighted = weighted.where(F.col("w") != 0)
    norms = weighted.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "doc_id").select("doc_id", "term", (F.col("w") / F.col("norm")).alias("w"))


def similar_documents_top5(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``(doc_id, rank, other_id, similarity)``: each document's ``k`` most cosine-similar documents.

    Dot products are summed per document pair over the terms they share
    (terms in every document have idf 0 and are dropped first), once for each
    pair, and similarities equal up to rounding error tie; the
    ``row_number`` filter keeps only ``k`` rows per document before the final
    shuffle.
    """
    vec = tf_idf_vectors(spark, tables_dir)
    a = vec.select(F.col("doc_id").alias("doc_a"), "term", F.col("w").alias("wa"))
    b = vec.select(F.col("doc_id").alias("doc_b"), "term", F.col("w").alias("wb"))
    dots = a.join(b, "term").where(F.col("doc_a") < F.col("doc_b"))
    sims = dots.groupBy("doc_a", "doc_b").agg(F.sum(F.col("wa") * F.col("wb")).alias("similarity"))
    sims = sims.where(F.col("similarity") > 0)
    ends = F.array(F.struct("doc_a", "doc_b"), F.struct(F.col("doc_b").alias("doc_a"), F.col("doc_a").alias("doc_b")))
    sims = sims.select("similarity", F.explode(ends).alias("p")).select("p.doc_a", "p.doc_b", "similarity")
    w = Window.partitionBy("doc_a").orderBy(F.round("similarity", 9).desc(), F.col("doc_b"))
    ranked = sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("doc_a").alias("doc_id"), F.col("rank").cast("int").alias("rank"), F.col("doc_b").alias("other_id"),
        "similarity",
    )


# ---------------------------------------------------------------- copied text


def copied_passages(spark: SparkSession, tables_dir: str, min_lines: int = 3) -> DataFrame:
    """``(doc_a, start_a, doc_b, start_b, lines)``: passages that two current documents have in common.

    Blank lines don't count: they are neither numbered nor compared.  All
    other lines must be equal to the letter.
    """
    lines = F.filter(body_lines("body"), lambda line: ~line.rlike(r"(?U)^\s*$"))
    found = common_passages(_live(spark, tables_dir).select("doc_id", lines.alias("lines")), "doc_id", "lines", min_lines)
    return found.withColumnsRenamed({"id_a": "doc_a", "id_b": "doc_b"})


def write_copied_passages(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    write_table(copied_passages(spark, tables_dir), output_path, [tables_dir])
