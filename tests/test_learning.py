"""Held-out quality of the learned models."""

import math

from pyspark.sql import functions as F

from summa.plans import grades, learning


def test_language_classifier_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = learning.language_classifier(spark, tables).collect()
    labelled = [r for r in rows if r.label is not None]
    assert labelled
    assert all(r.predicted in learning.LANGUAGES for r in rows)
    assert sum(r.label == r.predicted for r in labelled) >= 0.95 * len(labelled)


def test_mark_prediction_beats_the_mean(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = learning.mark_prediction(spark, tables).collect()
    marks = grades.course_marks(spark, tables)
    held = F.col("path").endswith("0") | F.col("path").endswith("5")
    train_mean = marks.where(~held).select(F.avg(F.col("mark").cast("double"))).first()[0]
    rmse = math.sqrt(sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows))
    baseline = math.sqrt(sum((r.actual - train_mean) ** 2 for r in rows) / len(rows))
    assert all(0.0 <= r.predicted <= 10.0 for r in rows)
    assert rmse <= 0.9 * baseline, (rmse, baseline)
