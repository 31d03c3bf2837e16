"""Two sample runs with known outputs, from files to files.

Keys and row order must match exactly; list values are compared as
multisets because the known outputs list them in arrival order.
"""

import os

import pytest

from summa.plans.grades import run_grade_report
from summa.plans.text_index import run_inverted_index
from tests.conftest import read_output, write_files

INDEX_INPUT = {
    "file0.txt": "Hadoop is an elephant\r\nHadoop is scalable\r\nPeter is learning Hadoop",
    "file1.txt": "Hadoop is as Yellow as can be",
    "file2.txt": "Oh what a yellow fellow is Hadoop",
}

INDEX_OUTPUT = [
    ("Hadoop", "{file1.txt:1},{file2.txt:1},{file0.txt:3}"),
    ("Oh", "{file2.txt:1}"),
    ("Peter", "{file0.txt:1}"),
    ("Yellow", "{file1.txt:1}"),
    ("a", "{file2.txt:1}"),
    ("an", "{file0.txt:1}"),
    ("as", "{file1.txt:2}"),
    ("be", "{file1.txt:1}"),
    ("can", "{file1.txt:1}"),
    ("elephant", "{file0.txt:1}"),
    ("fellow", "{file2.txt:1}"),
    ("is", "{file2.txt:1},{file0.txt:3},{file1.txt:1}"),
    ("learning", "{file0.txt:1}"),
    ("scalable", "{file0.txt:1}"),
    ("what", "{file2.txt:1}"),
    ("yellow", "{file2.txt:1}"),
]

GRADE_INPUT = {
    "courses0": "CS204,Peter(10),Lily(8),David(9),Tom(7),Jim(8)\nCS350,Peter(10),Lily(8),Tom(7),Carl(8)\n"
    "CS360,Lily(8),David(7),Tom(7),Jim(8),Don(8),Ron(8),Pat(8)",
    "courses1": "CS480,Peter(10),Lily(8),David(8),Tom(7),Jim(8),Bin(7)\nCS470,Tammy(8),Lily(8),Tom(7),Carl(6),"
    "Sally(8),Rose(8)\nCS570,Rose(8),Susan(8),Tom(7),Don(8),Ron(8),Bin(8),Pat(8)",
}

GRADE_OUTPUT = [
    ("Bin(7.5)", "CS570(8),CS480(7)"),
    ("Carl(7.0)", "CS470(6),CS350(8)"),
    ("David(8.0)", "CS204(9),CS360(7),CS480(8)"),
    ("Don(8.0)", "CS570(8),CS360(8)"),
    ("Jim(8.0)", "CS204(8),CS360(8),CS480(8)"),
    ("Lily(8.0)", "CS480(8),CS470(8),CS204(8),CS360(8),CS350(8)"),
    ("Pat(8.0)", "CS360(8),CS570(8)"),
    ("Peter(10.0)", "CS480(10),CS204(10),CS350(10)"),
    ("Ron(8.0)", "CS360(8),CS570(8)"),
    ("Rose(8.0)", "CS470(8),CS570(8)"),
    ("Sally(8.0)", "CS470(8)"),
    ("Susan(8.0)", "CS570(8)"),
    ("Tammy(8.0)", "CS470(8)"),
    ("Tom(7.0)", "CS470(7),CS480(7),CS570(7),CS204(7),CS360(7),CS350(7)"),
]


def as_multisets(rows):
    return [(k, sorted(v.split(","))) for k, v in rows]


def test_index_sample(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), INDEX_INPUT)
    out = os.path.join(workdir, "out")
    run_inverted_index(spark, src, out)
    assert as_multisets(read_output(out)) == as_multisets(INDEX_OUTPUT)


def test_index_sample_lists_are_sorted_by_document(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), INDEX_INPUT)
    out = os.path.join(workdir, "out")
    run_inverted_index(spark, src, out)
    rows = dict(read_output(out))
    assert rows["is"] == "{file0.txt:3},{file1.txt:1},{file2.txt:1}"


def test_grade_sample(spark, workdir):
    src = write_files(os.path.join(workdir, "in"), GRADE_INPUT)
    out = os.path.join(workdir, "out")
    run_grade_report(spark, src, out)
    assert as_multisets(read_output(out)) == as_multisets(GRADE_OUTPUT)


@pytest.mark.parametrize("num_files", [None, 1])
def test_output_is_in_key_order_whatever_the_file_count(spark, workdir, num_files):
    src = write_files(os.path.join(workdir, "in"), INDEX_INPUT)
    out = os.path.join(workdir, "out")
    run_inverted_index(spark, src, out, num_files=num_files)
    keys = [k for k, _ in read_output(out)]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
    if num_files == 1:
        assert len([n for n in os.listdir(out) if n.startswith("part-")]) == 1
