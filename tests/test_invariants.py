"""Laws the index and report jobs keep whatever the data and the partitioning."""

from pyspark.sql import functions as F

from summa.functions.text import split_on_spaces
from summa.operators.index import collect_postings, index_lines, term_frequency
from summa.operators.tokens import tokenize
from summa.plans import grades, text_index


def _lines(spark, tables):
    return text_index._lines(spark, tables)


def test_tf_sums_to_the_token_count(spark, odd_tables):
    lines = _lines(spark, odd_tables)
    tokens = lines.select(F.sum(F.size(split_on_spaces("line")))).first()[0]
    assert text_index.term_frequency(spark, odd_tables).select(F.sum("tf")).first()[0] == tokens


def test_no_posting_list_repeats_a_document(spark, odd_tables):
    freq = term_frequency(tokenize(_lines(spark, odd_tables).select("doc", "line"), keep=["doc"]))
    postings = collect_postings(freq)
    bad = postings.where(F.size("postings") != F.size(F.array_distinct(F.transform("postings", lambda p: p["doc"]))))
    assert bad.count() == 0


def test_folded_index_equals_index_of_folded_text(spark, odd_tables):
    lines = _lines(spark, odd_tables).select("doc", "line")
    folded = index_lines(lines, case_sensitive=False)
    of_folded = index_lines(lines.withColumn("line", F.lower("line")))
    assert folded.exceptAll(of_folded).count() == 0 and of_folded.exceptAll(folded).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = text_index.inverted_index(spark, odd_tables).collect()
        report_one = grades.grade_report_quarantined(spark, odd_tables).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = text_index.inverted_index(spark, odd_tables).collect()
        report_seven = grades.grade_report_quarantined(spark, odd_tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
    assert report_one == report_seven


def test_report_and_quarantine_account_for_every_entry(spark, odd_tables):
    entries = grades.course_entries(grades.read_course_lines(spark, odd_tables)).count()
    reported = grades.grade_report_quarantined(spark, odd_tables).select(F.sum("n")).first()[0]
    quarantined = grades.course_entry_errors(spark, odd_tables).count()
    assert reported + quarantined == entries
