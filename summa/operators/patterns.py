"""Finding the terms that fit patterns with ``*``, through an index of their character sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that stand before and after a term in the index, so that its ends can be looked up.
START, END = "\x02", "\x03"

GRAM = 3


def _grams(text: Column) -> Column:
    """The distinct sequences of up to ``GRAM`` characters in ``text``."""
    starts = F.sequence(F.lit(1), F.length(text))
    sizes = F.array(*[F.lit(n) for n in range(1, GRAM + 1)])
    grams = F.flatten(F.transform(starts, lambda i: F.transform(sizes, lambda n: F.substring(text, i, n))))
    return F.array_remove(F.array_distinct(grams), "")


def fits(term: str, pattern: str) -> Column:
    """Whether the whole term fits the pattern: ``*`` stands for any characters, all others for themselves."""
    literal = F.regexp_replace(F.col(pattern), r"([\\%_])", r"\\$1")
    return F.like(F.col(term), F.replace(literal, F.lit("*"), F.lit("%")))


def matching_terms(patterns: DataFrame, terms: DataFrame) -> DataFrame:
    """``(pattern, ...)``: each distinct ``pattern`` with the rows of ``terms`` whose ``term`` fits it.

    What stands between the stars of a pattern must stand in the term too.  So
    a pattern is looked up by one short character sequence, the one that the
    fewest terms hold, and only those terms are compared with it.
    """
    patterns = patterns.select("pattern").where("pattern is not null").distinct()
    pieces = F.split(F.concat(F.lit(START), "pattern", F.lit(END)), r"\*")
    longest = lambda piece: F.filter(_grams(piece), lambda g: F.length(g) == F.least(F.length(piece), F.lit(GRAM)))
    wanted = patterns.select("pattern", F.explode(F.flatten(F.transform(pieces, longest))).alias("gram"))
    held = terms.select("term", F.explode(_grams(F.concat(F.lit(START), "term", F.lit(END)))).alias("gram"))
    held = held.join(wanted.select("gram").distinct(), "gram", "left_semi")
    counts = held.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # A pattern with a sequence that no term holds fits nothing.
    rarest = wanted.join(counts, "gram", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("rarest")
    ).where("rarest.n > 0")
    found = rarest.select("pattern", "rarest.gram").join(held, "gram").where(fits("term", "pattern"))
    return found.select("pattern", "term").join(terms, "term").select("pattern", *terms.columns)
