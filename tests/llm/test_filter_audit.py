"""The filter audit against filters applied one after the other in every order."""

import random
import re
from itertools import permutations

from summa.llm.filter_audit import audit_filters, text_failures
from tests.llm.rows import documents, prose

SCHEMA = "doc_id long, text string, lang string, digest string"


def _failures(rows):
    """Each row's failed filters, straight from their descriptions."""
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        yield "".join(
            name
            for name, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""),
                "D": re.search(r"[#$%&*|]", text or ""),
                "E": any((t or "") == (text or "") and j is not None and (i is None or j < i) for j, t, *_ in rows),
            }.items()
            if failed
        )


def _audit(rows, marks):
    """Removes documents filter by filter; ``rows`` are ``(part, failures, good)``."""
    found = {}
    for part in {p for p, *_ in rows}:
        here = [(f, good) for p, f, good in rows if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                failing = sum(name in f for f, _ in here)
                lost = [sum(bool(good) for _, good in gone)] if marks else []
                found[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f == name for f, _ in here), *lost]
        for key, row in found.items():
            if key[0] == part:
                row.append(total[key[1][key[2] - 1]])
    return sorted((*key, *row) for key, row in found.items())


def _rows():
    rows = [(i, text, source) for i, text, source, _ in documents()]
    rng = random.Random(4)
    texts = [prose(rng, 150) + " $5", "A B C " * 60, prose(rng, 400), "WORD# " * 3]
    rows += [(1000 + i, text, rng.choice(["a", "b", None])) for i, text in enumerate(texts * 4)]
    return [*rows, (None, texts[0], "a"), (None, "only here", "a"), (None, "only here", "b")]


def test_failures_match_their_descriptions(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA).repartition(3)
    found = text_failures(docs).collect()
    key = lambda r: (str(r[0]), str(r[1]), r[2])
    expected = [(r[0], r[2], failed) for r, failed in zip(rows, _failures(rows))]
    assert sorted(((r.doc_id, r.lang, "".join(n for n in "ABCDE" if r[n])) for r in found), key=key) == sorted(expected, key=key)


def test_audit_equals_filters_applied_in_every_order(spark):
    rows = [(r[2] or "", failed, i % 3 == 0) for i, (r, failed) in enumerate(zip(_rows(), _failures(_rows())))]
    table = [(p, *(n in f for n in "ABCDE"), good, 1) for p, f, good in rows]
    docs = spark.createDataFrame(table, "part string, A boolean, B boolean, C boolean, D boolean, E boolean, good boolean, mask int")
    assert sorted(tuple(r) for r in audit_filters(docs, [*"ABCDE"], marks=("good",)).collect()) == _audit(rows, True)


def test_null_failures_pass_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(None, None, True), (None, True, True)], "part string, A boolean, B boolean")
    rows = {tuple(r) for r in audit_filters(docs, ["A", "B"]).collect()}
    assert rows == {
        (None, "AB", 1, 1, 1, 0, 0, 1), (None, "AB", 2, 0, 1, 1, 1, 3), (None, "BA", 1, 0, 2, 0, 1, 3), (None, "BA", 2, 0, 0, 1, 0, 1),
    }
    assert audit_filters(docs.where("false"), ["A", "B"]).count() == 0
    assert text_failures(spark.createDataFrame([], SCHEMA)).count() == 0
