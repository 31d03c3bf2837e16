"""Sink options and table writers, checked by reading the written files back."""

import gzip
import os

from pyspark.sql import functions as F
from summa.plans import grades, text_index


def test_term_frequency_table_round_trip(spark, tables, workdir):
    out = os.path.join(workdir, "tf")
    text_index.write_term_frequency(spark, tables, out)
    stored = spark.read.parquet(out)
    fresh = text_index.term_frequency(spark, tables)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_quarantine_and_report_are_both_written(spark, tables, workdir):
    out, quarantine = os.path.join(workdir, "report"), os.path.join(workdir, "quarantine")
    grades.run_grade_report_quarantined(spark, tables, out, quarantine)
    assert spark.read.parquet(quarantine).count() == grades.course_entry_errors(spark, tables).count()
    lines = spark.read.text(out)
    assert lines.count() == grades.grade_report_quarantined(spark, tables).count()
    assert lines.where(~F.col("value").contains("\t")).count() == 0
