"""Inverted indexes and term statistics over a capture of text files.

Every job here reads the ``text_lines`` table (see
:mod:`summa.sources.text_lines`) or a tree of text files, and shares the
same rules: a line is a distinct ``(path, byte_offset)``, hidden files are
skipped, the document is the file's base name, one leading U+FEFF is dropped
from a file's first line, and a line splits into terms on U+0020 only, with
case, tabs and punctuation kept in the term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from summa.functions.text import base_name, fold_case, is_hidden, split_on_spaces, strip_bom
from summa.operators.cooccurrence import estimated_meetings
from summa.operators.index import document_frequency as document_frequency_of
from summa.operators.index import index_lines, segment_postings, with_document_frequency
from summa.operators.index import term_frequency as term_frequency_of
from summa.operators.sinks import sink_key_value, write_table
from summa.operators.tokens import fold_lines, term_positions, tokenize
from summa.session import stored
from summa.sources.files import scan_file_name
from summa.sources.text_lines import clean_text_lines as clean_lines_of
from summa.sources.text_lines import document_lines, read_text_lines, visible_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"]))


def _freq(spark: SparkSession, tables_dir: str, folded: bool = False) -> DataFrame:
    lines = _lines(spark, tables_dir).select("doc", "line")
    if folded:
        lines = fold_lines(lines)
    return term_frequency_of(tokenize(lines, keep=["doc"]))


# ---------------------------------------------------------------- indexes


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive index: ``(term, postings)`` with postings ``{doc:tf},...`` by doc, rows by term."""
    return index_lines(_lines(spark, tables_dir))


def inverted_index_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same index with each line lower-cased before splitting; document names keep their case."""
    return index_lines(_lines(spark, tables_dir), case_sensitive=False)


def inverted_index_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index whose documents are full paths, so equal base names in different folders stay apart."""
    lines = _lines(spark, tables_dir).select(F.col("path").alias("doc"), "line")
    return index_lines(lines)


def run_inverted_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    case_sensitive: bool = True,
    recursive: bool = True,
    sep: str = "\t",
    num_files: int | None = None,
    compression: str | None = None,
) -> None:
    """Index a tree of text files and write ``term<TAB>postings`` lines in term order.

    Earlier output at ``output_path`` is replaced; an output path that
    overlaps the input is refused before anything is deleted.
    """
    index = index_lines(scan_file_name(spark, input_path, recursive=recursive), case_sensitive=case_sensitive)
    options = {"sep": sep, "num_files": num_files, "compression": compression}
    sink_key_value(index, "term", "postings", output_path, [input_path], **options)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the index: ``(term, doc, tf)``, one row per term and document."""
    return _freq(spark, tables_dir)


def write_term_frequency(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Store the long-form index as a Parquet table (for corpora too large for one row per term)."""
    write_table(term_frequency(spark, tables_dir), output_path, [tables_dir])


def segmented_postings(spark: SparkSession, tables_dir: str, size: int = 128) -> DataFrame:
    """The case-sensitive index in blocks of at most ``size`` postings: see :func:`segment_postings`."""
    return segment_postings(_freq(spark, tables_dir), size)


def write_segmented_postings(spark: SparkSession, tables_dir: str, output_path: str, size: int = 128) -> None:
    """Store the blocks as a Parquet table in term order, so that a lookup reads only files that hold its term."""
    write_table(segmented_postings(spark, tables_dir, size).orderBy("term", "block"), output_path, [tables_dir])


def positional_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, path, byte_offset, positions)``: 0-based token positions of a term in one line.

    A line's tokens are sorted and cut where the term changes, so no token is
    shuffled or kept for an aggregation.
    """
    lines = _lines(spark, tables_dir).select("path", "byte_offset", F.explode(term_positions("line")).alias("t"))
    return lines.select("t.term", "path", "byte_offset", "t.positions")


# ---------------------------------------------------------------- statistics


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, df, cf)``: documents holding each term and its total occurrences."""
    return document_frequency_of(_freq(spark, tables_dir))


def documents_with_tokens(spark: SparkSession, tables_dir: str) -> int:
    """Number of documents holding at least one token.

    A line yields a token unless it is made only of spaces, so this needs
    neither deduplication nor splitting: one small job over two columns.
    """
    lines = visible_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    lines = lines.withColumn("line", strip_bom("line", "byte_offset"))
    has_token = (F.col("line") == "") | (F.rtrim(F.col("line"), F.lit(" ")) != "")
    return lines.where(has_token).select(F.count_distinct(base_name("path"))).first()[0]


def tf_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, doc, tf, idf, weight)`` with ``idf = ln(N / df)`` and ``weight = tf * idf``.

    N, the number of documents with at least one token, is one scalar
    computed by a small job.  The long-form index is written once; document
    frequencies are aggregated from it and joined back.
    """
    freq = stored(_freq(spark, tables_dir), "term-frequency")
    n_docs = documents_with_tokens(spark, tables_dir)
    with_idf = with_document_frequency(freq).withColumn("idf", F.log(F.lit(float(n_docs)) / F.col("df")))
    return with_idf.select("term", "doc", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def top_terms_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(doc, rank, term, tf)``: each document's ``k`` most frequent non-empty terms.

    Ties go to the smaller term.  The filter on ``row_number`` lets Spark
    keep only the first ``k`` rows per document before the shuffle.
    """
    freq = _freq(spark, tables_dir).where(F.col("term") != "")
    w = Window.partitionBy("doc").orderBy(F.col("tf").desc(), F.col("term"))
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("doc", F.col("rank").cast("int").alias("rank"), "term", "tf")


def top_terms_corpus(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, term, cf, df)``: the ``k`` most frequent non-empty terms of the corpus."""
    stats = document_frequency_of(_freq(spark, tables_dir)).where(F.col("term") != "")
    top = stats.orderBy(F.col("cf").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("cf").desc(), F.col("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "cf", "df")


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, files, lines, bytes, tokens, empty_tokens, distinct_terms)`` per document."""
    lines = _lines(spark, tables_dir)
    split = lines.select("doc", "path", F.octet_length("line").alias("bytes"), split_on_spaces("line").alias("t"))
    per_line = split.select(
        "doc",
        "path",
        "bytes",
        F.size("t").alias("tokens"),
        F.size(F.filter("t", lambda t: t == "")).alias("empty_tokens"),
    )
    by_path = per_line.groupBy("doc", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        F.sum("empty_tokens").alias("empty_tokens"),
    )
    profile = by_path.groupBy("doc").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        F.sum("empty_tokens").alias("empty_tokens"),
    )
    distinct_terms = term_frequency_of(tokenize(lines.select("doc", "line"), keep=["doc"])).groupBy("doc").agg(
        F.count(F.lit(1)).alias("distinct_terms")
    )
    return profile.join(distinct_terms, "doc", "left").select(
        "doc",
        "files",
        "lines",
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("empty_tokens", F.lit(0)).cast("bigint").alias("empty_tokens"),
        F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
    )


def base_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, files, lines, first_path, last_path)`` for base names held by several files."""
    rows = read_text_lines(spark, tables_dir, ["path", "byte_offset"]).where(~is_hidden("path"))
    per_path = rows.groupBy("path").agg(F.count_distinct("byte_offset").alias("lines"))
    by_name = per_path.groupBy(base_name("path").alias("doc")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
    )
    return by_name.where(F.col("files") >= 2)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, docs, occurrences)`` for non-blank line texts found in two or more documents."""
    lines = _lines(spark, tables_dir).where(~F.col("line").rlike(r"^(?U)\s*$"))
    per_doc = lines.groupBy("line", "doc").agg(F.count(F.lit(1)).alias("n"))
    by_line = per_doc.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("occurrences"))
    return by_line.where(F.col("docs") >= 2)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, n, docs)``: adjacent non-empty term pairs within a line.

    The term array is projected once and the pairs are read from it by
    position, then counted per document before the final count per pair.
    """
    terms = _lines(spark, tables_dir).select("doc", split_on_spaces("line").alias("t"))
    t = F.col("t")
    pairs = F.arrays_zip(F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))), F.slice(t, 2, F.size(t)))
    bigrams = terms.select("doc", F.explode(pairs).alias("p")).select(
        "doc", F.col("p.0").alias("first"), F.col("p.1").alias("second")
    )
    bigrams = bigrams.where((F.col("first") != "") & (F.col("second") != ""))
    per_doc = bigrams.groupBy("first", "second", "doc").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("first", "second").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))


def _line_terms(lines: DataFrame) -> DataFrame:
    """``(path, byte_offset, doc, term)``: each distinct folded term of each line, the empty term left out."""
    terms = F.array_distinct(F.filter(split_on_spaces(fold_case("line")), lambda t: t != ""))
    return lines.select("path", "byte_offset", "doc", F.explode(terms).alias("term"))


def term_cooccurrence_approx(spark: SparkSession, tables_dir: str, min_lines: int = 5, sample: int = 8192) -> DataFrame:
    """``(term_a, term_b, lines_estimate)``: like :func:`term_cooccurrence`, for corpora with very long lines.

    Pairs whose rarer term is in at most ``sample`` lines are counted exactly,
    others estimated from about that many lines.
    """
    terms = _line_terms(_lines(spark, tables_dir))
    found = estimated_meetings(terms, ["path", "byte_offset"], "term", min_lines, sample)
    return found.toDF("term_a", "term_b", "lines_estimate")


def term_cooccurrence(spark: SparkSession, tables_dir: str, min_lines: int = 5) -> DataFrame:
    """``(term_a, term_b, lines, docs)``: folded term pairs sharing at least ``min_lines`` lines.

    A pair can only reach ``min_lines`` lines if both of its terms do, so
    terms in fewer lines are dropped (exactly) before pairs are formed.
    Kept terms and documents are numbered, which makes pairs far cheaper to
    shuffle and group than strings.  Pairs are generated for each term of a
    line separately, so one long line spreads over many tasks.  The pairs
    that reach the threshold are mapped back to their terms at the end.
    """
    lines = _lines(spark, tables_dir)
    line_terms = _line_terms(lines)
    frequent = line_terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_lines)
    frequent = stored(frequent.select("term", F.monotonically_increasing_id().alias("k")), "frequent-terms")
    docs = lines.select("doc").distinct().select("doc", F.monotonically_increasing_id().alias("d"))
    kept = line_terms.join(frequent, "term").groupBy("path", "byte_offset", "doc").agg(
        F.array_sort(F.collect_list("k")).alias("ks")
    )
    sets = kept.where(F.size("ks") >= 2).join(stored(docs, "numbered-documents"), "doc").select("d", "ks")
    later = F.transform("ks", lambda k, i: F.struct(k.alias("a"), F.slice("ks", i + 2, F.size("ks")).alias("bs")))
    firsts = sets.select("d", F.explode(later).alias("f")).select("d", "f.a", "f.bs").repartition("a", "d")
    pair_rows = firsts.select("d", "a", F.explode("bs").alias("b"))
    per_doc = pair_rows.groupBy("a", "b", "d").agg(F.count(F.lit(1)).alias("n"))
    totals = per_doc.groupBy("a", "b").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("docs"))
    totals = totals.where(F.col("lines") >= min_lines)
    totals = totals.join(frequent.toDF("x", "a"), "a").join(frequent.toDF("y", "b"), "b")
    return totals.select(
        F.least("x", "y").alias("term_a"), F.greatest("x", "y").alias("term_b"), "lines", "docs"
    )


def clean_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, byte_offset, doc, line, modified_at, read_at)``: one row per distinct readable line."""
    return clean_lines_of(read_text_lines(spark, tables_dir))


def write_clean_text_lines(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Store the clean lines as a Parquet table."""
    write_table(clean_text_lines(spark, tables_dir), output_path, [tables_dir])


# ---------------------------------------------------------------- sketches


def approx_document_frequency(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """``(term, df_estimate)`` from a per-term HyperLogLog sketch of document names.

    Each sketch has a fixed upper size (``2**lg_config_k`` registers) and
    stays an exact list while a term is in few documents, so rare terms are
    counted exactly and common ones within about 0.8 %.  Sketches merge
    map-side, so tokens are not shuffled one by one.
    """
    tokens = tokenize(_lines(spark, tables_dir).select("doc", "line"), keep=["doc"])
    sketches = tokens.groupBy("term").agg(F.hll_sketch_agg("doc", lg_config_k).alias("sketch"))
    return sketches.select("term", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("df_estimate"))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100, max_items_tracked: int = 100000) -> DataFrame:
    """``(term, cf_estimate)``: heavy-hitter terms from one frequent-items sketch pass.

    The sketch tracks at most ``max_items_tracked`` items per task and merges
    across tasks; its count error is a small fraction of all tokens.  The
    empty term is excluded.
    """
    tokens = tokenize(_lines(spark, tables_dir).select("line"), keep=[]).where(F.col("term") != "")
    top = tokens.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("cf_estimate")
    )
