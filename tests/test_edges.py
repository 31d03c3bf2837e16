"""Edge cases of line reading, splitting, file names, course records, output and overwriting."""

import datetime as dt
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from summa.functions.numbers import format_float
from summa.functions.text import split_on_commas, split_on_parentheses, split_on_spaces
from summa.plans.feed import current_marks, mark_validity_periods, marks_in_force
from summa.plans.grades import run_grade_report
from summa.plans.text_index import run_inverted_index
from summa.sources.mark_events import deduplicated_events
from tests.conftest import read_output, write_files
from tests.test_golden import INDEX_INPUT

TREE = {
    "a.txt": "a  b \n\n   \n x\ty\nEnd. end",
    "sub/a.txt": "a\r\nb\rb\n",
    "sp ace+%.txt": "é a",
    "_skip.txt": "a",
    "empty.txt": "",
}

TREE_INDEX = [
    ("", "{a.txt:3}"),
    ("End.", "{a.txt:1}"),
    ("a", "{a.txt:2},{sp ace+%.txt:1}"),
    ("b", "{a.txt:3}"),
    ("end", "{a.txt:1}"),
    ("x\ty", "{a.txt:1}"),
    ("é", "{sp ace+%.txt:1}"),
]

ODD_RECORDS = {"courses": "C1,Ann(8),Ann Lee(7.50), Ann(6),Bob(9)x,,\nC2,Ann(8),Ann(9),Bob((7\nC3\n\n,,\n"}

ODD_REPORT = [
    (" Ann(6.0)", "C1(6)"),
    ("Ann(8.333333)", "C1(8),C2(8),C2(9)"),
    ("Ann Lee(7.5)", "C1(7.50)"),
    ("Bob(8.0)", "C1(9),C2(7)"),
]


def java_split(s: str, sep: str) -> list[str]:
    """Java's one-argument split for a literal one-character separator."""
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_tree_index(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), TREE)
    out = os.path.join(workdir, "out")
    run_inverted_index(spark, src, out)
    assert read_output(out) == TREE_INDEX


def test_folded_index_has_fifteen_terms(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), INDEX_INPUT)
    out = os.path.join(workdir, "out")
    run_inverted_index(spark, src, out, case_sensitive=False)
    rows = dict(read_output(out))
    assert len(rows) == 15
    assert rows["yellow"] == "{file1.txt:1},{file2.txt:1}"
    assert {"hadoop", "oh", "peter"} <= set(rows)


def test_odd_course_records(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), ODD_RECORDS)
    out = os.path.join(workdir, "out")
    run_grade_report(spark, src, out)
    assert read_output(out) == ODD_REPORT


@pytest.mark.parametrize("line", ["C1,Bob", "C1,Bob()", "C1,,Bob(8)", "C1,Bob(A)"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_entry_fails_naming_it(spark, workdir, line, ansi):
    src = write_files(os.path.join(workdir, "in"), {"courses": f"C0,Ann(7)\n{line}\n"})
    out = os.path.join(workdir, "out")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception) as err:
            run_grade_report(spark, src, out)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert "malformed course entry" in str(err.value)
    assert not os.path.exists(out) or not [n for n in os.listdir(out) if n.startswith("part-")]


@pytest.mark.parametrize(
    "text, expected",
    [("C1,(8)", [("(8.0)", "C1(8)")]), ("C(2),Bob(8)", [("Bob(8.0)", "C(2)(8)")])],
)
def test_unusual_names(spark, workdir, text, expected):
    src = write_files(os.path.join(workdir, "in"), {"courses": text})
    out = os.path.join(workdir, "out")
    run_grade_report(spark, src, out)
    assert read_output(out) == expected


def test_rerun_replaces_output(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), INDEX_INPUT)
    out = os.path.join(workdir, "out")
    run_inverted_index(spark, src, out)
    run_inverted_index(spark, src, out, case_sensitive=False)
    assert len(read_output(out)) == 15


SPLIT_CASES = ["a  b", "a b  ", "", "   ", " a", "a", "  a  b  ", "\ta b\t", "é ß"]


def test_space_split_matches_java(spark):
    df = spark.createDataFrame([(s,) for s in SPLIT_CASES], "s string")
    got = [r.t for r in df.select(split_on_spaces("s").alias("t")).collect()]
    assert got == [java_split(s, " ") for s in SPLIT_CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab ,()", max_size=12), min_size=1, max_size=20))
def test_splits_match_java_on_random_text(spark, texts):
    import re

    df = spark.createDataFrame([(s,) for s in texts], "s string")
    rows = df.select(split_on_spaces("s").alias("sp"), split_on_commas("s").alias("co"),
                     split_on_parentheses("s").alias("pa")).collect()
    for s, r in zip(texts, rows):
        assert r.sp == java_split(s, " ")
        assert r.co == java_split(s, ",")
        pieces = [""] if s == "" else re.split(r"[()]+", s)
        while pieces and pieces[-1] == "" and s != "":
            pieces.pop()
        assert r.pa == pieces


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32).filter(lambda v: v == 0 or abs(v) >= 1e-6),
        min_size=1,
        max_size=30,
    )
)
def test_floats_print_in_shortest_round_trip_form(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x float")
    got = [r.s for r in df.select(format_float("x").alias("s")).collect()]
    for v, s in zip(values, got):
        expected = np.format_float_positional(np.float32(v), unique=True, trim="0")
        assert s == expected, (v, s, expected)


def test_ordering_is_by_utf8_bytes_and_student_before_label(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), {"c": "C1,Ann Lee(8),Ann(8),Zed(1),Émile(2),a(3)"})
    out = os.path.join(workdir, "out")
    run_grade_report(spark, src, out)
    assert [k for k, _ in read_output(out)] == ["Ann(8.0)", "Ann Lee(8.0)", "Zed(1.0)", "a(3.0)", "Émile(2.0)"]


def test_bad_mark_error_is_not_silenced_by_ansi_off(spark):
    from summa.operators.records import cast_mark_strict

    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("Bob(A)", "A")], "entry string, mark_text string")
        with pytest.raises(PySparkException):
            cast_mark_strict(df).select(F.sum("mark")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_field_comes_from_its_earliest_delivery(spark):
    # Deliveries made up for the test: each field differs or is missing in some of them.
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    rows = [(1, "C1", "Ann", None, "set", at(1), at(5), None), (1, "C1", "Bob", "7", "Set ", at(1), at(6), "api"),
            (1, "C2", None, "8", "set", at(1), at(9), "portal")]
    schema = "event_id long, course string, student string, mark_text string, op string, event_time timestamp, arrival_time timestamp, source string"
    event = deduplicated_events(spark.createDataFrame(rows, schema).repartition(3)).first()
    assert (event.course, event.student, event.mark_text, event.op, event.source) == ("C1", "Ann", "7", "set", "api")
    assert (event.first_arrival, event.deliveries) == (at(5), 3)


def test_marks_can_be_looked_up_at_any_moment(spark, odd_tables):
    periods = mark_validity_periods(spark, odd_tables)
    now = sorted(tuple(r) for r in marks_in_force(periods, "2999-01-01 00:00:00").select("course", "student", "event_id").collect())
    assert now == sorted(tuple(r) for r in current_marks(spark, odd_tables).select("course", "student", "event_id").collect())
    early = marks_in_force(periods, "2026-03-01 12:00:00")
    assert 0 < early.count() == early.select("course", "student").distinct().count()
