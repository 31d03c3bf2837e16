"""Answering and analysing logged searches against the case-folded text-file index.

Searches are counted once per ``query_id``.  Query terms are the typed text
with one pair of enclosing double quotes removed, lower-cased, split on
U+0020 with empty pieces dropped and duplicates removed; punctuation stays.
Documents and terms are those of the folded inverted index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summa.functions.text import base_name, fold_case, phrase_terms, query_words, split_on_spaces, strip_bom
from summa.functions.times import utc_day
from summa.operators.index import term_frequency as term_frequency_of
from summa.operators.index import document_frequency, with_document_frequency
from summa.operators.lookup import FEW, answered, best_documents, documents_with_all, word_counts
from summa.operators.patterns import matching_terms
from summa.operators.proximity import closest_places
from summa.operators.snippets import best_passages
from summa.operators.tokens import tokenize
from summa.plans.text_index import documents_with_tokens
from summa.session import stored
from summa.sources.search_log import distinct_searches, read_search_log, search_terms
from summa.sources.text_lines import document_lines, read_text_lines, visible_lines

#: Words by which a phrase is looked up, and numbers that tell where none starts; both at most.
HEAD, SLOTS = 8, 1 << 23


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_searches(read_search_log(spark, tables_dir))


def _folded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = document_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    return lines.withColumn("line", fold_case("line"))


def folded_frequency(spark: SparkSession, tables_dir: str, terms: DataFrame | None = None) -> DataFrame:
    """``(term, doc, tf)`` of the case-folded index, or of the given ``terms`` in it.

    Tokens of other terms are dropped before anything is counted.
    """
    tokens = tokenize(_folded_lines(spark, tables_dir).select("doc", "line"), keep=["doc"])
    if terms is not None:
        tokens = tokens.join(terms.select("term").distinct(), "term", "left_semi")
    return term_frequency_of(tokens)


def _asked(searches: DataFrame) -> DataFrame:
    """``(terms, id)``: each distinct set of terms once, with the numbers of its searches."""
    searches = searches.where(F.size("terms") > 0).select(F.array_sort("terms").alias("terms"), "query_id")
    return stored(searches.groupBy("terms").agg(F.collect_list("query_id").alias("id")), "asked-terms")


def _asked_frequency(spark: SparkSession, tables_dir: str, asked: DataFrame) -> DataFrame:
    return stored(folded_frequency(spark, tables_dir, asked.select(F.explode("terms").alias("term"))), "searched-terms")


def _document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, byte_offset, doc, words)``: the lower-cased words of every visible line.

    Lines read twice are in it twice, which doesn't change what a document holds.
    """
    lines = visible_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    words = split_on_spaces(fold_case(strip_bom("line", "byte_offset")))
    return lines.select("path", "byte_offset", base_name("path").alias("doc"), words.alias("words"))


def _answered(asked: DataFrame, words: DataFrame) -> DataFrame:
    """``(query_id)`` of the searches whose terms are all in one document.

    The ``FEW`` documents with the most lines answer most searches, so only
    the others are looked up in all documents.
    """
    sizes = words.groupBy("doc").agg(F.count(F.lit(1)).alias("n"))
    largest = F.broadcast(sizes.orderBy(F.col("n").desc(), "doc").limit(FEW).select("doc"))
    held = words.join(largest, "doc", "left_semi").select("doc", F.explode("words").alias("word"))
    held = held.groupBy("doc").agg(F.collect_set("word").alias("words"))
    first = stored(answered(asked, word_counts(held), FEW), "answered-searches")
    others = stored(asked.join(first.toDF("found"), F.get("id", F.lit(0)) == F.col("found"), "left_anti"), "open-searches")
    return first.union(answered(others, word_counts(words), sizes.count())).toDF("query_id")


def search_all_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query_id, doc, matched_tf)`` for documents containing every term of a search.

    Searches with the same term set are answered once, in groups of
    documents: see :func:`documents_with_all`.
    """
    asked = _asked(_searches(spark, tables_dir))
    return documents_with_all(asked, _asked_frequency(spark, tables_dir, asked)).toDF("query_id", "doc", "matched_tf")


def term_weights(spark: SparkSession, tables_dir: str, terms: DataFrame | None = None) -> DataFrame:
    """``(term, doc, w)`` with ``w = tf * ln(N / df)`` over the folded index.

    With ``terms`` given, only those terms are weighted; a term keeps all
    its postings, so its document frequency is unchanged.

    The counts are written once; document frequencies are aggregated from
    them and joined back, so the postings of a common term stay spread over
    tasks.
    """
    freq = stored(folded_frequency(spark, tables_dir, terms), "weighted-terms")
    n_docs = documents_with_tokens(spark, tables_dir)
    return with_document_frequency(freq).select(
        "term", "doc", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("w")
    )


def _ranked_sets(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    """``(terms, searches, rank, doc, score)``: the ``k`` best documents of each distinct set of terms, with its searches.

    Sets are keyed by a 64-bit hash and scored in groups of documents: see
    :func:`best_documents`.
    """
    asked = _asked(_searches(spark, tables_dir)).select(F.xxhash64("terms").alias("id"), "terms", F.col("id").alias("searches"))
    weights = term_weights(spark, tables_dir, asked.select(F.explode("terms").alias("term")))
    ranked = best_documents(asked.select("id", "terms"), weights.withColumnRenamed("w", "weight"), k)
    return asked.join(ranked, "id").select("terms", "searches", F.col("rank").cast("int").alias("rank"), "doc", "score")


def search_ranked_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc, score)``: the ``k`` best documents by summed tf-idf of the query terms.

    Searches with the same term set are scored once.
    """
    return _ranked_sets(spark, tables_dir, k).select(F.explode("searches").alias("query_id"), "rank", "doc", "score")


def zero_result_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query_id, query_text, issued_at, missing)`` for searches no document fully answers.

    ``missing`` counts the search's terms found in no document at all.
    """
    searches = _searches(spark, tables_dir).where(F.size("terms") > 0)
    words = _document_words(spark, tables_dir)
    unanswered = stored(searches.join(_answered(_asked(searches), words), "query_id", "left_anti"), "unanswered-searches")
    vocabulary = words.select(F.explode("words").alias("term")).distinct().withColumn("known", F.lit(1))
    terms = search_terms(unanswered).join(vocabulary, "term", "left")
    missing = terms.groupBy("query_id").agg(F.count(F.when(F.col("known").isNull(), True)).cast("int").alias("missing"))
    return unanswered.join(missing, "query_id").select("query_id", "query_text", "issued_at", "missing")


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query_id, doc, matches)``: occurrences of quoted phrases as consecutive tokens of one line.

    Each distinct phrase is looked up once, by its first ``HEAD`` words.  Runs
    of words that start no phrase are dropped where the line is read, by a
    table of at most ``SLOTS`` numbers, and the others are counted before they
    are shuffled.  Only longer phrases need another look at the line.
    """
    searches = _searches(spark, tables_dir).select("query_id", phrase_terms("query_text").alias("phrase"))
    searches = searches.where(F.size("phrase") > 0)
    phrases = stored(searches.select("phrase", F.slice("phrase", 1, HEAD).alias("head")).distinct(), "asked-phrases")
    sizes = [row.n for row in phrases.select(F.size("head").alias("n")).distinct().collect()] or [1]
    lines = _folded_lines(spark, tables_dir).select("path", "byte_offset", "doc", split_on_spaces("line").alias("words"))

    def runs(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i, n).alias("head")))

    slot = F.pmod(F.xxhash64("head"), F.lit(SLOTS))
    heads = lines.select("path", "byte_offset", "doc", F.inline(F.flatten(F.array_compact(F.array(*[runs(n) for n in sizes])))))
    heads = heads.withColumn("slot", slot).join(F.broadcast(phrases.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    matches = heads.groupBy(F.col("head").alias("phrase"), "doc").agg(F.count(F.lit(1)).alias("matches"))
    longer = phrases.where(F.size("phrase") > HEAD)
    if not longer.isEmpty():
        starts = heads.join(longer, "head").select("phrase", "path", "byte_offset", "start")
        found = starts.join(lines, ["path", "byte_offset"]).where(F.slice("words", F.col("start"), F.size("phrase")) == F.col("phrase"))
        matches = matches.unionByName(found.groupBy("phrase", "doc").agg(F.count(F.lit(1)).alias("matches")))
    return searches.join(matches, "phrase").select("query_id", "doc", "matches")


def proximity_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query_id, doc, width, path, byte_offset, position)``: where the terms of a search stand closest together.

    Only searches with two or more terms count, and a window never spans
    lines.  Each distinct term set is looked up once, in groups of files: see
    :func:`closest_places`.  Equally small windows tie by path, offset and
    position.
    """
    asked = _asked(_searches(spark, tables_dir).where(F.size("terms") > 1))
    return closest_places(asked, _document_words(spark, tables_dir)).withColumnRenamed("id", "query_id")


def search_patterns(terms: DataFrame, least: int = 5) -> DataFrame:
    """``(pattern)``: for each ``term`` of ``least`` or more characters its end, its beginning and both around a ``*``."""
    n, term = F.length("term"), F.col("term")
    star = F.lit("*")
    patterns = F.array(
        F.concat(star, F.substring(term, F.lit(3), n)),
        F.concat(F.substring(term, F.lit(1), n - 2), star),
        F.concat(F.substring(term, F.lit(1), F.lit(2)), star, F.substring(term, n - 1, F.lit(2))),
    )
    return terms.where((n >= least) & ~term.contains("*")).select(F.explode(patterns).alias("pattern")).distinct()


def wildcard_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pattern, term, df, cf)``: indexed terms that fit patterns made from the searched terms."""
    asked = search_terms(_searches(spark, tables_dir)).select("term").distinct()
    vocabulary = document_frequency(folded_frequency(spark, tables_dir)).where("term <> ''")
    return matching_terms(search_patterns(asked), stored(vocabulary, "vocabulary"))


def query_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, searches, sessions, df)`` per distinct query term."""
    searches = _searches(spark, tables_dir)
    terms = searches.where(F.size("terms") > 0).select("query_id", "session_id", F.explode("terms").alias("term"))
    usage = terms.groupBy("term").agg(
        F.count_distinct("query_id").alias("searches"), F.count_distinct("session_id").alias("sessions")
    )
    dfs = folded_frequency(spark, tables_dir, terms).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return usage.join(dfs, "term", "left").select(
        "term", "searches", "sessions", F.coalesce("df", F.lit(0)).cast("bigint").alias("df")
    )


def _segment(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a term cut into ``parts`` nearly equal segments."""
    start, end = F.floor(i * length / parts), F.floor((i + 1) * length / parts)
    return start.cast("int"), (end - start).cast("int")


def term_segments(terms: DataFrame, max_edits: int) -> DataFrame:
    """``terms`` once for each of its ``max_edits + 1`` segments, with ``length``, ``i`` and ``segment``."""
    rows = terms.select("*", F.length("term").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("i"))
    start, size = _segment(F.col("length"), F.col("i"), max_edits + 1)
    return rows.withColumn("segment", F.substring("term", start + 1, size))


def segment_matches(vocabulary: DataFrame, max_edits: int) -> DataFrame:
    """``vocabulary`` (column ``suggestion``) with every ``length, i, segment`` a similar term may have.

    Fewer edits than segments leave one segment unchanged, moved by no more
    places than there are edits.  The number of rows per term is fixed,
    however long the term is.
    """
    n, around = F.length("suggestion"), F.sequence(F.lit(-max_edits), F.lit(max_edits))
    rows = vocabulary.select("*", F.explode(F.transform(around, lambda d: n + d)).alias("length")).where("length > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("i"))
    start, size = _segment(F.col("length"), F.col("i"), max_edits + 1)
    rows = rows.select("*", start.alias("_start"), size.alias("_size"))
    places = F.filter(F.transform(around, lambda d: F.col("_start") + d), lambda p: (p >= 0) & (p + F.col("_size") <= n))
    segments = F.array_distinct(F.transform(places, lambda p: F.substring("suggestion", p + 1, F.col("_size"))))
    return rows.select(*vocabulary.columns, "length", "i", F.explode(segments).alias("segment"))


def spelling_suggestions(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """``(term, suggestion, distance, cf)``: the closest indexed term for each query term with no match.

    Candidates share a segment (of d + 1 segments of a term, d edits leave
    one unchanged), so no query term is compared with the whole vocabulary;
    each candidate is then measured exactly.  Ties go to the larger
    ``cf``, then the smaller term.
    """
    vocab = folded_frequency(spark, tables_dir).where(F.col("term") != "").groupBy("term").agg(F.sum("tf").alias("cf"))
    vocab = stored(vocab, "vocabulary")
    asked = search_terms(_searches(spark, tables_dir)).select("term").distinct()
    unknown = asked.join(vocab, "term", "left_anti")
    similar = segment_matches(vocab.select(F.col("term").alias("suggestion"), "cf"), max_distance)
    candidates = term_segments(unknown.select("term"), max_distance).join(similar, ["length", "i", "segment"])
    candidates = candidates.select("term", "suggestion", "cf").distinct()
    measured = candidates.withColumn("distance", F.levenshtein("term", "suggestion", max_distance)).where(
        (F.col("distance") >= 0) & (F.col("distance") <= max_distance)
    )
    best = measured.groupBy("term").agg(
        F.min(F.struct("distance", (-F.col("cf")).alias("neg_cf"), "suggestion", "cf")).alias("b")
    )
    return best.select("term", "b.suggestion", F.col("b.distance").cast("int").alias("distance"), "b.cf")


def daily_search_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, client, searches, sessions, empty)`` per UTC day of issue and client."""
    searches = _searches(spark, tables_dir)
    empty = F.col("query_text").isNull() | (F.trim("query_text") == "")
    return searches.groupBy(utc_day("issued_at").alias("day"), "client").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.when(empty, True)).alias("empty"),
    )


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(session_id, searches, first_at, last_at, distinct_terms, clients)`` per search session."""
    searches = _searches(spark, tables_dir).where(F.col("session_id").isNotNull())
    base = searches.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.min("issued_at").alias("first_at"),
        F.max("issued_at").alias("last_at"),
        F.count_distinct("client").alias("clients"),
    )
    terms = searches.select("session_id", F.explode("terms").alias("term")).distinct()
    per_session = terms.groupBy("session_id").agg(F.count(F.lit(1)).alias("distinct_terms"))
    return base.join(per_session, "session_id", "left").select(
        "session_id", "searches", "first_at", "last_at",
        F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"), "clients",
    )


def approx_daily_distinct_terms(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """``(day, distinct_terms, searches)``: HyperLogLog estimate of distinct query terms per day."""
    searches = _searches(spark, tables_dir).withColumn("day", utc_day("issued_at"))
    counts = searches.groupBy("day").agg(F.count(F.lit(1)).alias("searches"))
    terms = searches.select("day", F.explode("terms").alias("term"))
    sketches = terms.groupBy("day").agg(F.hll_sketch_agg("term", lg_config_k).alias("s"))
    estimates = sketches.select("day", F.round(F.hll_sketch_estimate("s")).cast("bigint").alias("distinct_terms"))
    return counts.join(estimates, "day", "left").select(
        "day", F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"), "searches"
    )


def search_completions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(prefix, rank, text, searches)``: for every beginning of a search the ``k`` most frequent ones that start so.

    Texts are lower-cased with single spaces; order and repeated words
    count.  Equally frequent texts are ranked by their bytes.  Searches are
    counted before their beginnings are formed, and each task keeps only the
    ``k`` best of a beginning before the shuffle, so short beginnings that
    most searches share stay small.
    """
    texts = _searches(spark, tables_dir).select(F.array_join(query_words("query_text"), " ").alias("text"))
    counts = texts.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("searches"))
    lengths = counts.select("text", "searches", F.explode(F.sequence(F.lit(1), F.char_length("text"))).alias("length"))
    begun = lengths.select(F.substring("text", F.lit(1), F.col("length")).alias("prefix"), "text", "searches")
    order = Window.partitionBy("prefix").orderBy(F.col("searches").desc(), "text")
    ranked = begun.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("prefix", F.col("rank").cast("int").alias("rank"), "text", "searches")


def search_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(failed_text, corrected_text, searches, sessions)``: what users searched for after finding nothing.

    A search fails if no document holds all its terms.  Its correction is
    the next search of the session that succeeds, whatever lies between;
    without one it counts nowhere.  Texts are the distinct lower-cased terms
    in the order typed.
    """
    searches = _searches(spark, tables_dir).where(F.col("session_id").isNotNull() & (F.size("terms") > 0))
    found = _answered(_asked(searches), _document_words(spark, tables_dir)).withColumn("found", F.lit(True))
    texts = searches.select("query_id", "session_id", "issued_at", F.array_join("terms", " ").alias("text"))
    texts = texts.join(found, "query_id", "left")
    # Read backwards, the correction is the last success so far.
    later = Window.partitionBy("session_id").orderBy(F.col("issued_at").desc(), F.col("query_id").desc())
    success = F.last(F.when(F.col("found"), F.col("text")), ignorenulls=True)
    corrected = success.over(later.rowsBetween(Window.unboundedPreceding, -1))
    failed = texts.withColumn("corrected_text", corrected).where("found is null and corrected_text is not null")
    return failed.groupBy(F.col("text").alias("failed_text"), "corrected_text").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions")
    )


def search_snippets(spark: SparkSession, tables_dir: str, length: int = 20) -> DataFrame:
    """``(query_id, rank, doc, path, byte_offset, matched, snippet)``: the ten best documents with a passage of each.

    A passage is ``length`` consecutive words of a line, or the whole line
    if it is shorter.  Shown is the one with the most distinct terms of the
    search; ties go to the smaller path, offset and first word.

    Each distinct term set is looked up once in each of its documents: see
    :func:`best_passages`.
    """
    ranked = _ranked_sets(spark, tables_dir, 10).select("terms", F.col("searches").alias("id"), "rank", "doc")
    lines = visible_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    line = strip_bom("line", "byte_offset")
    lines = lines.select(base_name("path").alias("doc"), "path", "byte_offset", line.alias("line"), split_on_spaces(fold_case(line)).alias("words"))
    return best_passages(stored(ranked, "ranked-documents"), lines, length).withColumnRenamed("id", "query_id")
