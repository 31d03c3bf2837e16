"""Row generators that turn lines into terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summa.functions.text import fold_case, split_on_spaces


def fold_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-case the line column (full Unicode mapping); other columns are untouched."""
    return df.withColumn(line_col, fold_case(line_col))


def tokenize(df: DataFrame, line_col: str = "line", term_col: str = "term", keep: list[str] | None = None) -> DataFrame:
    """One row per piece of the line between single spaces.

    ``keep`` lists the columns carried to every token row (default: all
    columns but the line).  Trailing empty pieces are dropped, an empty line
    gives one empty term and a line of only spaces gives none.
    """
    keep = [c for c in df.columns if c != line_col] if keep is None else keep
    return df.select(*keep, F.explode(split_on_spaces(line_col)).alias(term_col))


def term_positions(line: Column | str) -> Column:
    """``array<struct<term, positions>>``: each distinct term of a line with its 0-based positions in order."""
    tokens = F.transform(split_on_spaces(line), lambda term, i: F.struct(term.alias("term"), i.alias("position")))

    def cut(tokens: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(tokens)), lambda i: i < F.size(tokens))
        changes = lambda i: ~F.get(tokens, i)["term"].eqNullSafe(F.get(tokens, i - 1)["term"])
        return once(F.filter(places, changes), lambda starts: F.transform(starts, lambda start, n: F.struct(
            F.get(tokens, start)["term"].alias("term"),
            F.slice(tokens, start + 1, F.coalesce(F.get(starts, n + 1), F.size(tokens)) - start)["position"].alias("positions"),
        )))

    # Within a list of one element, a value that is used often is computed once.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    return once(F.array_sort(tokens), cut)
