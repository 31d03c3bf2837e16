"""Additive effects of two keys, such as students and courses, fitted by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summa.session import StoredTable, stored


def additive_effects(values: DataFrame, row: str, column: str, value: str, tolerance: float = 1e-7) -> DataFrame:
    """``(row, n, mean, fitted)``: for each value of ``row`` its mean, corrected for the columns it met.

    With ``m`` the mean of all values, row effects ``r`` and column effects
    ``c`` minimize the squares of ``value - m - r - c`` plus those of all
    effects, and ``fitted`` is ``m + r``.  The minimum is unique.  Null keys
    and values are left out; an empty table gives an empty result.

    Row effects follow from column effects by averaging, which leaves one
    equation per column.  They are solved by conjugate gradients, each scaled
    by its column's count: a step sends the direction along the (row, column)
    counts to the rows and back.  Steps go on until what the equations are
    off by, measured in the same scale, has fallen to ``tolerance`` of its
    start.  How many that takes depends on how columns share rows, not on the
    number of values.  The state between steps is one row per column.
    """
    values = values.select(F.col(row).alias("r"), F.col(column).alias("c"), F.col(value).cast("double").alias("v"))
    cells = stored(
        values.where("r is not null and c is not null and v is not null")
        .groupBy("r", "c").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total")),
        "effect-cells",
    )
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    cells = cells.withColumn("off", F.col("total") - F.lit(mean) * F.col("n"))

    def through_rows(cells: DataFrame, weight) -> DataFrame:
        """For each column the sum over its rows of the average that ``weight`` has there."""
        rows = cells.groupBy("r").agg((F.sum(weight) / (F.sum("n") + 1)).alias("share"))
        return cells.join(rows, "r").groupBy("c").agg(F.sum(F.col("n") * F.col("share")).alias("passed"))

    columns = cells.groupBy("c").agg(F.sum("off").alias("off"), (F.sum("n") + 1).cast("double").alias("scale"))
    rest = F.col("off") - F.col("passed")
    state = StoredTable(
        columns.join(through_rows(cells, F.col("off")), "c").select(
            "c", "scale", F.lit(0.0).alias("x"), rest.alias("rest"), (rest / F.col("scale")).alias("step")
        ),
        "effects",
    )
    size = F.sum(F.col("rest") * F.col("rest") / F.col("scale"))
    start = left = state.rows.agg(size).first()[0] or 0.0
    while left > tolerance**2 * start:
        sent = cells.join(state.rows.select("c", "step"), "c")
        image = F.col("scale") * F.col("step") - F.col("passed")
        after = state.rows.join(through_rows(sent, F.col("n") * F.col("step")), "c").withColumn("image", image)
        moved = StoredTable(after.drop("passed"), "effects")
        length = left / moved.rows.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        closer = moved.rows.select(
            "c", "scale", (F.col("x") + length * F.col("step")).alias("x"),
            (F.col("rest") - length * F.col("image")).alias("rest"), "step",
        )
        before, left = left, closer.agg(size).first()[0]
        turned = F.col("rest") / F.col("scale") + F.lit(left / before) * F.col("step")
        state.drop()
        state = StoredTable(closer.withColumn("step", turned), "effects")
        moved.drop()
    effects = cells.join(state.rows.select("c", "x"), "c").groupBy("r").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("off") - F.col("n") * F.col("x")).alias("own")
    )
    return effects.select(
        F.col("r").alias(row), "n", (F.col("total") / F.col("n")).alias("mean"),
        (F.lit(mean) + F.col("own") / (F.col("n") + 1)).alias("fitted"),
    )


def expected_values(values: DataFrame, row: str, column: str, value: str) -> tuple[DataFrame, float]:
    """``values`` with ``expected``, the sum of mean and both effects, and the typical deviation from it.

    The effects are those of :func:`additive_effects`.  A column's effect
    follows from the row effects by averaging what they leave over.  The
    typical deviation is the root of the mean square over all values.  Rows
    with a null key or value are left out; without values it is 0.
    """
    values = values.where(F.col(row).isNotNull() & F.col(column).isNotNull() & F.col(value).isNotNull())
    rows = additive_effects(values, row, column, value).select(row, F.col("fitted").alias("_row"))
    placed = values.join(rows, row)
    rest = F.sum(F.col(value).cast("double") - F.col("_row")) / (F.count(F.lit(1)) + 1)
    columns = placed.groupBy(column).agg(rest.alias("_column"))
    expected = placed.join(columns, column).withColumn("expected", F.col("_row") + F.col("_column"))
    expected = stored(expected.drop("_row", "_column"), "expected-values")
    off = F.col(value).cast("double") - F.col("expected")
    return expected, expected.agg(F.sqrt(F.avg(off * off))).first()[0] or 0.0
