"""Quality rules for documents, and a verdict on each host from the failures of its documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summa.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = lambda s: F.filter(
            s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])
        )
        starts = _let(ordered, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["at"])))
        new = lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(_let(starts, new), F.lit(0).cast("long"), lambda total, x: total + x)

    def hashes(h: Column) -> Column:
        window = lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))
        return F.slice(F.transform(h, window), 1, F.size(h) - (WINDOW - 1))

    repeats = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long"))
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(_let(_let(hashed, hashes), repeats))


def text_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and the counts the rules use, taken from the whole ``text``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``.  A null or empty text has all counts 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_WHITE_SPACE))
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeat_words(words).alias("n_repeat_words"),
    )
    return docs.select(
        *keep,
        _let(F.array_remove(F.split(text, WHITE_SPACE, -1), ""), counts).alias("_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
    ).select(*keep, "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def any_rule_failed() -> Column:
    """A base rule, or too many symbols, odd word lengths or repeated lines."""
    return (
        base_failed()
        | (10 * F.col("n_symbols") > F.col("n_words"))
        | (F.col("word_chars") > 15 * F.col("n_words"))
        | (F.col("word_chars") < 2 * F.col("n_words"))
        | (10 * F.col("n_dup_lines") > F.col("n_words"))
    )


def host_verdicts(features: DataFrame, host: str, max_rate: float = 0.5) -> DataFrame:
    """``(host, documents, failures, rate, rejected)`` for every host, a null host included.

    The prior is a beta distribution with the mean and spread of the rates of
    all hosts (method of moments, sampling noise taken off).  A host's
    ``rate`` is its posterior mean, so a host with few documents stays near
    the mean of all.  It is rejected when even two posterior deviations below
    that rate over ``max_rate`` of its documents fail.
    """
    hosts = stored(
        features.groupBy(F.col(host).alias("host")).agg(
            F.count(F.lit(1)).alias("documents"), F.sum(any_rule_failed().cast("long")).alias("failures")
        ),
        "hosts",
    )
    n, f = F.col("documents"), F.col("failures")
    total = hosts.agg(
        F.sum(n).alias("n"), F.sum(f).alias("f"), F.sum(f * f / n).alias("squares"), F.count(F.lit(1)).alias("hosts")
    ).first()
    documents = float(total["n"] or 1)
    mean = min(max(float(total["f"] or 0) / documents, 0.5 / (documents + 1)), 1 - 0.5 / (documents + 1))
    noise = mean * (1 - mean) * total["hosts"] / documents
    spread = float(total["squares"] or 0) / documents - mean * mean - noise
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    rate = (f + mean * strength) / (n + strength)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (n + strength + 1))
    return hosts.withColumn("rate", rate).withColumn("rejected", F.col("rate") - 2 * deviation > max_rate)


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """``doc_id``, ``host``, the counts, ``base_failed``, ``host_rate`` and ``kept`` for every row of ``docs``.

    A document is kept unless a base rule fails or its host is rejected.  The
    counts are taken once and written to the shared folder; only they, not
    the texts, are grouped by host and joined with the verdicts.  Null and
    empty texts fail; repeated rows are judged alike; other columns aren't read.
    """
    features = stored(text_features(docs.select("doc_id", F.col(host).alias("host"), "text"), ["doc_id", "host"]), "text-features")
    verdicts = stored(host_verdicts(features, "host", max_rate), "host-verdicts").select(
        F.col("host").alias("_host"), F.col("rate").alias("host_rate"), "rejected"
    )
    judged = features.withColumn("base_failed", base_failed()).join(
        verdicts, F.col("host").eqNullSafe(F.col("_host")), "left"
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("rejected")).drop("_host", "rejected")


def keep_good_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    The base rules are applied where each text is read, so no text is
    shuffled; only the few rejected hosts are joined.
    """
    names = docs.columns
    columns = [f"_{i}" for i in range(len(names))]
    text, origin = columns[names.index("text")], columns[names.index(host)]
    rows = docs.toDF(*columns)
    features = stored(
        text_features(rows.withColumnRenamed(text, "text").withColumnRenamed(origin, "host"), ["host"]), "text-features"
    )
    bad = stored(host_verdicts(features, "host", max_rate).where("rejected").select("host"), "rejected-hosts")
    passed = text_features(rows.withColumn("text", F.col(text)), columns).where(~base_failed()).select(*columns)
    return passed.join(bad, F.col(origin).eqNullSafe(F.col("host")), "left_anti").toDF(*names)
