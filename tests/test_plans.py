"""Plan shapes: no Python evaluation, pushed-down scans, and no needless joins or shuffles."""

import pytest

from summa.operators.index import with_document_frequency
from summa.plans import documents, feed, grades, search, text_index
from summa.session import stored


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        text_index.inverted_index,
        text_index.inverted_index_folded,
        grades.grade_report_quarantined,
        grades.course_statistics,
        feed.current_marks,
        documents.document_index,
        search.search_all_terms,
    ],
)
def test_no_python_evaluation(spark, tables, query):
    text = plan(query(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_grade_report_is_one_aggregation_without_a_join(spark, tables):
    text = plan(grades.grade_report_quarantined(spark, tables))
    assert "Join" not in text


def test_index_scan_reads_only_the_needed_columns(spark, tables):
    text = plan(text_index.inverted_index(spark, tables))
    assert "ReadSchema: struct<path:string,byte_offset:bigint,line:string>" in text


def test_positional_index_shuffles_only_for_deduplication(spark, tables):
    df = text_index.positional_index(spark, tables)
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 1


def test_top_terms_per_document_limits_before_the_shuffle(spark, tables):
    text = plan(text_index.top_terms_per_document(spark, tables))
    assert "WindowGroupLimit" in text


def test_document_frequencies_join_without_a_shuffle_of_the_index(spark):
    rows = [(f"t{i % 7}", f"d{i}", 1) for i in range(50)]
    index = stored(spark.createDataFrame(rows, "term string, doc string, tf long"), "test-index")
    joined = with_document_frequency(index)
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {r.term: r.df for r in joined.collect()} == {f"t{i}": 7 + (i == 0) for i in range(7)}


def test_proximity_search_joins_no_searches_with_lines(spark, tables):
    text = search.proximity_search(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" in text and "Join Inner" not in text
