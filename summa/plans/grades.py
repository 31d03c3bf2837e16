"""Grade reports and mark statistics from raw course-record files.

Each record line reads ``COURSE,Name(mark),Name(mark),...``.  The strict
report (:func:`grade_report`) fails the whole job on the first malformed
entry, naming it; every other job here works on the well-formed entries
only and can list the malformed ones separately (:func:`course_entry_errors`).

A well-formed entry has a mark piece whose trimmed text is a decimal number
(optional sign, digits, optional fraction); marks are 32-bit floats and
student names are kept exactly as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summa.functions.text import collapse_white_space, fold_case
from summa.functions.numbers import to_float
from summa.operators.effects import additive_effects, expected_values
from summa.operators.graph import connected_components
from summa.operators.ranking import count_below
from summa.operators.records import cast_mark_strict, entry_problem, parse_entry, unpivot_record
from summa.operators.sinks import sink_key_value, write_table
from summa.operators.summary import render_report, student_summary
from summa.session import stored
from summa.sources.course_lines import read_course_lines, record_lines


def course_entries(course_lines: DataFrame) -> DataFrame:
    """``(path, byte_offset, course, position, entry, student, mark_text, problem)`` for every entry."""
    entries = parse_entry(unpivot_record(record_lines(course_lines), keep=["path", "byte_offset"]))
    return entries.withColumn("problem", entry_problem("mark_text"))


def marks_of(course_lines: DataFrame) -> DataFrame:
    """``(path, byte_offset, course, student, mark_text, mark)``: one row per well-formed entry."""
    entries = course_entries(course_lines).where(F.col("problem").isNull())
    return entries.select("path", "byte_offset", "course", "student", "mark_text", to_float("mark_text").alias("mark"))


def _marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks_of(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))


# ---------------------------------------------------------------- reports


def strict_report(lines: DataFrame, location) -> DataFrame:
    """Grade report of every entry of ``lines``; evaluating it raises on the first malformed entry.

    ``lines`` holds distinct record lines with a ``line`` column; ``location``
    is a column naming a line's place, quoted in the error.
    """
    keep = [c for c in lines.columns if c != "line"]
    entries = parse_entry(unpivot_record(lines.withColumn("_where", location), keep=keep + ["_where"]))
    where = F.concat(F.col("_where"), F.lit(" entry "), F.col("position").cast("string"))
    marks = cast_mark_strict(entries, where=where)
    return render_report(student_summary(marks.select("student", "course", "mark_text", "mark")))


def grade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, n, avg_mark, label, courses)`` over all entries of the final course files, ascending by student.

    ``label`` is ``student(avg)`` and ``courses`` the ``course(mark)`` items
    sorted by course then mark text, duplicates kept.  Any malformed entry
    makes the job fail when the result is evaluated, naming the entry and
    its location.
    """
    lines = record_lines(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"], final=True))
    location = F.concat(F.col("path"), F.lit(" at byte "), F.col("byte_offset").cast("string"))
    return strict_report(lines, location)


def run_grade_report(spark: SparkSession, input_path: str, output_path: str, **sink_options) -> None:
    """Read course-record files and write ``label<TAB>courses`` lines in student order.

    Only ``output_path`` is replaced, and it may not overlap the input.  A
    malformed entry fails the job, naming the entry and its file, and no
    line is committed.
    """
    lines = spark.read.text(input_path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    report = strict_report(lines, F.col("path"))
    sink_key_value(report, "label", "courses", output_path, [input_path], order_by="student", **sink_options)


def grade_report_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grade report over well-formed entries only (malformed ones are in :func:`course_entry_errors`)."""
    marks = _marks(spark, tables_dir)
    return render_report(student_summary(marks.select("student", "course", "mark_text", "mark")))


def run_grade_report_quarantined(
    spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str, **sink_options
) -> None:
    """Write the report as ``label<TAB>courses`` lines and the malformed entries as a quarantine table."""
    write_table(course_entry_errors(spark, tables_dir), quarantine_path, [tables_dir])
    report = grade_report_quarantined(spark, tables_dir)
    inputs = [tables_dir, quarantine_path]
    sink_key_value(report, "label", "courses", output_path, inputs, order_by="student", **sink_options)


def course_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, byte_offset, course, student, mark_text, mark)``: typed rows of well-formed entries."""
    return _marks(spark, tables_dir)


def write_course_marks(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Store the typed marks as a Parquet table."""
    write_table(course_marks(spark, tables_dir), output_path, [tables_dir])


def course_entry_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, byte_offset, position, entry, reason)`` for every malformed entry."""
    entries = course_entries(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    return entries.where(F.col("problem").isNotNull()).select(
        "path", "byte_offset", F.col("position").cast("int").alias("position"), "entry",
        F.col("problem").alias("reason"),
    )


# ---------------------------------------------------------------- statistics


def student_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, n, courses, total, avg_mark, min_mark, max_mark)`` per distinct student.

    Marks are first combined per student and course, so the distinct course
    count needs no separate pass.
    """
    marks = _marks(spark, tables_dir)
    per_course = marks.groupBy("student", "course").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("mark").cast("double")).alias("total"),
        F.min("mark").alias("min_mark"),
        F.max("mark").alias("max_mark"),
    )
    per_student = per_course.groupBy("student").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("courses"),
        F.sum("total").alias("total"),
        F.min("min_mark").alias("min_mark"),
        F.max("max_mark").alias("max_mark"),
    )
    return per_student.select(
        "student", "n", "courses", "total", (F.col("total") / F.col("n")).cast("float").alias("avg_mark"),
        "min_mark", "max_mark",
    )


def course_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, n, students, lines, avg_mark, stddev, min_mark, max_mark)`` per course string."""
    marks = _marks(spark, tables_dir)
    mark = F.col("mark").cast("double")
    return marks.groupBy("course").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("student").alias("students"),
        F.count_distinct("path", "byte_offset").alias("lines"),
        F.avg(mark).alias("avg_mark"),
        F.stddev_pop(mark).alias("stddev"),
        F.min("mark").alias("min_mark"),
        F.max("mark").alias("max_mark"),
    )


def course_mark_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, bucket, n, share)``: marks per whole-mark bucket and the bucket's share of the course."""
    marks = _marks(spark, tables_dir)
    buckets = marks.groupBy("course", F.floor("mark").cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    course_total = F.sum("n").over(Window.partitionBy("course"))
    return buckets.select("course", "bucket", "n", (F.col("n") / course_total).alias("share"))


def course_median_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, n, median)``: exact median; the mean of the two middle marks when n is even.

    Spark's exact ``percentile`` keeps one counter per distinct mark value,
    so even a very large course needs little memory.
    """
    marks = _marks(spark, tables_dir)
    return marks.groupBy("course").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("mark").cast("double"), 0.5).alias("median")
    )


def course_median_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """``(course, n, median)``: a mark whose rank is within ``n / accuracy`` of the middle rank."""
    marks = _marks(spark, tables_dir)
    return marks.groupBy("course").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("mark", 0.5, accuracy).alias("median")
    )


def student_rank_in_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, mark, rank, students)``: rank by each student's best mark in the course.

    Rank is 1 plus the number of students of the course with a strictly
    higher mark.  It is computed from the per-course histogram of best
    marks (one row per course and distinct mark), so a very large course is
    never sorted student by student.
    """
    best = _marks(spark, tables_dir).groupBy("course", "student").agg(F.max("mark").alias("mark"))
    hist = best.groupBy("course", "mark").agg(F.count(F.lit(1)).alias("k"))
    higher = Window.partitionBy("course").orderBy(F.col("mark").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        "course",
        "mark",
        (F.coalesce(F.sum("k").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("k").over(Window.partitionBy("course")).alias("students"),
    )
    return best.join(hist, ["course", "mark"]).select("course", "student", "mark", "rank", "students")


def top_students(spark: SparkSession, tables_dir: str, k: int = 100, min_marks: int = 5) -> DataFrame:
    """``(rank, student, n, avg_mark)``: best averages among students with at least ``min_marks`` marks."""
    avgs = student_averages(spark, tables_dir).where(F.col("n") >= min_marks)
    order = [F.col("avg_mark").desc(), F.col("n").desc(), F.col("student")]
    top = avgs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "student", "n", "avg_mark")


def student_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, avg_mark, below, percentile)`` with ``percentile = below / (S - 1)``."""
    avgs = student_averages(spark, tables_dir).select("student", "avg_mark")
    n_students = avgs.count()
    ranked = count_below(avgs, "avg_mark")
    denominator = float(max(n_students - 1, 1))
    percentile = F.when(F.lit(n_students) <= 1, F.lit(0.0)).otherwise(F.col("below") / F.lit(denominator))
    return ranked.select("student", "avg_mark", "below", percentile.alias("percentile"))


def student_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(normal, student, marks)`` for raw names whose normal form another raw name shares.

    The normal form trims, collapses inner white space to one space and
    lower-cases, so ``" Ann  Lee"`` and ``"ann lee"`` meet.
    """
    per_name = _marks(spark, tables_dir).groupBy("student").agg(F.count(F.lit(1)).alias("marks"))
    per_name = per_name.withColumn("normal", fold_case(collapse_white_space("student")))
    shared = per_name.groupBy("normal").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return per_name.join(shared.select("normal"), "normal").select("normal", "student", "marks")


def repeated_course_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(course, student, entries, distinct_marks, lines)`` for students listed twice or more in a course."""
    marks = _marks(spark, tables_dir)
    grouped = marks.groupBy("course", "student").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("mark").alias("distinct_marks"),
        F.count_distinct("path", "byte_offset").alias("lines"),
    )
    return grouped.where(F.col("entries") >= 2)


def duplicate_course_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, copies, files, course)`` for record texts stored at two or more places."""
    lines = record_lines(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    lines = lines.where(~F.col("line").rlike(r"^(?U)[\s,]*$"))
    per_file = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_file.groupBy("line").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
    return grouped.where(F.col("copies") >= 2).select(
        "line", "copies", "files", F.substring_index("line", ",", 1).alias("course")
    )


def course_overlap(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    """``(course_a, course_b, shared, jaccard)`` for course pairs sharing at least ``min_shared`` students.

    Pairs come from a self-join of the distinct (student, course) rows on
    the student; a student enrolled in very many courses is a skewed join
    key, which adaptive execution splits across tasks.  Courses are numbered
    while pairs are counted, and pairs that reach the threshold get their
    names back.
    """
    enrolled = _marks(spark, tables_dir).select("student", "course").distinct()
    courses = enrolled.groupBy("course").agg(F.count(F.lit(1)).alias("size"))
    courses = stored(courses.withColumn("c", F.monotonically_increasing_id()), "numbered-courses")
    keyed = stored(enrolled.join(courses, "course").select("student", "c"), "enrolments")
    pairs = keyed.toDF("student", "a").join(keyed.toDF("student", "b"), "student").where(F.col("a") < F.col("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= min_shared)
    joined = shared.join(courses.toDF("x", "size_a", "a"), "a").join(courses.toDF("y", "size_b", "b"), "b")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return joined.select(
        F.least("x", "y").alias("course_a"), F.greatest("x", "y").alias("course_b"), "shared",
        (F.col("shared") / union).alias("jaccard"),
    )


def student_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, cohort, size)``: students connected through shared courses, transitively.

    The graph is kept bipartite (students and courses as nodes), so a course
    with many students adds one edge per student instead of one per pair.
    The cohort is the smallest student name of the component.
    """
    enrolled = _marks(spark, tables_dir).select("student", "course").distinct()
    edges = enrolled.select(
        F.concat(F.lit("s"), F.col("student")).alias("src"), F.concat(F.lit("c"), F.col("course")).alias("dst")
    )
    students = connected_components(edges).where(F.col("node").startswith("s")).select(
        F.expr("substring(node, 2)").alias("student"), "component"
    )
    names = students.groupBy("component").agg(F.min("student").alias("cohort"))
    cohorts = students.join(names, "component").select("student", "cohort")
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    return cohorts.join(sizes, "cohort").select("student", "cohort", "size")


def adjusted_student_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, n, avg_mark, adjusted)``: plain averages beside averages corrected for the courses taken.

    A student who took courses that mark harder than others has a higher
    ``adjusted`` than ``avg_mark``.  Students with few marks stay near the
    mean of all.
    """
    fitted = additive_effects(_marks(spark, tables_dir), "student", "course", "mark")
    return fitted.select("student", "n", F.col("mean").alias("avg_mark"), F.col("fitted").alias("adjusted"))


def doubtful_marks(spark: SparkSession, tables_dir: str, limit: float = 4.0) -> DataFrame:
    """``(path, byte_offset, course, student, mark_text, mark, expected)``: marks that were probably mistyped.

    A mark is expected to follow the student's other marks and how hard the
    course marks.  Listed are entries that are off by at least ``limit``
    times the typical deviation of all marks, up or down.
    """
    marks, typical = expected_values(_marks(spark, tables_dir), "student", "course", "mark")
    off = F.abs(F.col("mark").cast("double") - F.col("expected"))
    return marks.where((off >= limit * typical) & (off > 0)).select(
        "path", "byte_offset", "course", "student", "mark_text", "mark", "expected"
    )


def student_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, term, n, avg_mark, previous_term, previous_avg)``: each student's average from term to term.

    A term is the folder that directly holds a course file, and empty where
    there is none.  The previous term is the last one in which the student
    has a mark; the first has none.
    """
    term = F.regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("term")
    terms = _marks(spark, tables_dir).groupBy("student", term).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("mark").cast("double")).alias("avg_mark")
    )
    order = Window.partitionBy("student").orderBy("term")
    return terms.select(
        "student", "term", "n", "avg_mark",
        F.lag("term").over(order).alias("previous_term"), F.lag("avg_mark").over(order).alias("previous_avg"),
    )
