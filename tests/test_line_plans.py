"""Lines are deduplicated and indexed without moving their text; the lines are made up for the test."""

import pytest
from pyspark.sql import functions as F

from summa.operators.tokens import term_positions
from summa.plans.text_index import positional_index

LINES = [("/a/x.txt", 0, "﻿b a  b"), ("/a/x.txt", 0, "﻿b a  b"), ("/a/x.txt", 9, "   "), ("/b/x.txt", 0, ""), ("/b/_y.txt", 0, "a")]


@pytest.fixture()
def folder(spark, workdir):
    spark.createDataFrame(LINES, "path string, byte_offset long, line string").write.parquet(f"{workdir}/text_lines.parquet")
    return workdir


def test_positions_of_each_distinct_line(spark, folder):
    rows = {(r.term, r.path, r.byte_offset, tuple(r.positions)) for r in positional_index(spark, folder).collect()}
    assert rows == {("b", "/a/x.txt", 0, (0, 3)), ("a", "/a/x.txt", 0, (1,)), ("", "/a/x.txt", 0, (2,)), ("", "/b/x.txt", 0, (0,))}


def test_tokens_are_not_aggregated(spark, folder):
    plan = positional_index(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan
    # Only lines with copies are exchanged by their place; the others are joined with the short list of copies.
    assert plan.count("Exchange hashpartitioning(path") == 1


def test_positions_of_a_line_with_many_terms(spark):
    line = " ".join(f"w{i % 500}" for i in range(5000))
    found = spark.range(1).select(F.explode(term_positions(F.lit(line))).alias("t")).select("t.*").collect()
    assert {r.term: r.positions for r in found} == {f"w{i}": list(range(i, 5000, 500)) for i in range(500)}
