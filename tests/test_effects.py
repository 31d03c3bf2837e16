"""Additive effects against a dense least-squares solution."""

import random

import numpy as np
import pytest

from summa.operators.effects import additive_effects, expected_values
from summa.plans.grades import adjusted_student_averages, course_marks

SCHEMA = "student string, course string, mark double, n int"


def _dense(rows):
    """Solves all normal equations at once."""
    students, courses = (sorted({r[i] for r in rows}) for i in (0, 1))
    mean = np.mean([r[2] for r in rows])
    size = len(students) + len(courses)
    design, target = np.zeros((len(rows), size)), np.array([r[2] - mean for r in rows])
    for i, (student, course, *_) in enumerate(rows):
        design[i, students.index(student)] = design[i, len(students) + courses.index(course)] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(size), design.T @ target)
    return {s: mean + effects[i] for i, s in enumerate(students)}


def _made_up_marks(seed):
    """Marks where some courses are hard, one student is everywhere and two groups never meet."""
    rng = random.Random(seed)
    rows = [(f"s{rng.randrange(60)}", f"c{rng.randrange(25)}", rng.uniform(2, 10)) for _ in range(400)]
    rows += [("s0", f"c{c}", 9.0) for c in range(25)] * 2
    return rows + [(f"t{rng.randrange(5)}", f"d{rng.randrange(3)}", float(rng.randrange(3))) for _ in range(30)]


def test_effects_equal_a_dense_solution(spark):
    rows = _made_up_marks(3)
    table = [(*r, 1) for r in rows] + [(None, "c1", 3.0, 1), ("s1", None, 3.0, 1), ("s1", "c1", None, 1)]
    found = additive_effects(spark.createDataFrame(table, SCHEMA).repartition(3), "student", "course", "mark").collect()
    expected = _dense(rows)
    assert {r.student for r in found} == set(expected)
    for r in found:
        marks = [mark for student, _, mark in rows if student == r.student]
        assert r.n == len(marks) and r["mean"] == pytest.approx(np.mean(marks))
        assert r.fitted == pytest.approx(expected[r.student], rel=1e-5)


def test_raising_every_value_raises_every_result(spark):
    rows = _made_up_marks(5)
    fit = lambda rise: {
        r.student: r.fitted
        for r in additive_effects(
            spark.createDataFrame([(s, c, m + rise, 1) for s, c, m in rows], SCHEMA), "student", "course", "mark"
        ).collect()
    }
    low, high = fit(0.0), fit(1.0)
    assert all(high[s] == pytest.approx(low[s] + 1, abs=1e-5) for s in low)


def test_equal_marks_and_no_marks(spark):
    rows = spark.createDataFrame([("a", "x", 5.0, 1), ("b", "x", 5.0, 1)], SCHEMA)
    found = additive_effects(rows, "student", "course", "mark").collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, 5.0, 5.0), ("b", 1, 5.0, 5.0)]
    assert additive_effects(rows.where("false"), "student", "course", "mark").count() == 0


def test_student_averages_are_adjusted_for_their_courses(spark, odd_tables):
    rows = [(r.student, r.course, r.mark) for r in course_marks(spark, odd_tables).collect()]
    expected = _dense(rows)
    found = adjusted_student_averages(spark, odd_tables).collect()
    assert len(found) == len(expected) and sum(r.n for r in found) == len(rows)
    assert all(r.adjusted == pytest.approx(expected[r.student], rel=1e-3) for r in found)


def test_expected_values_equal_a_dense_solution(spark):
    rows = _made_up_marks(5) + [("s1", "c1", 400.0)]
    found, typical = expected_values(
        spark.createDataFrame([(*r, 1) for r in rows] + [(None, "c1", 3.0, 1)], SCHEMA), "student", "course", "mark"
    )
    by_student, by_course = _dense(rows), _dense([(c, s, m) for s, c, m in rows])
    mean = np.mean([r[2] for r in rows])
    found = found.collect()
    assert sorted((r.student, r.course, r.mark) for r in found) == sorted(rows)
    for r in found:
        assert r.expected == pytest.approx(by_student[r.student] + by_course[r.course] - mean, rel=1e-4)
    assert typical == pytest.approx(np.sqrt(np.mean([(r.mark - r.expected) ** 2 for r in found])))
    assert [r.mark for r in found if abs(r.mark - r.expected) >= 4 * typical] == [400.0]
