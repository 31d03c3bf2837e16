"""Common passages against a comparison of every place of every two texts."""

import random

from summa.operators.passages import common_passages
from summa.plans.documents import copied_passages


def _plain(texts, min_lines=3):
    found = set()
    for a, xs in texts.items():
        for b, ys in texts.items():
            if a >= b:
                continue
            for i in range(len(xs)):
                for j in range(len(ys)):
                    n = 0
                    while i + n < len(xs) and j + n < len(ys) and xs[i + n] == ys[j + n]:
                        n += 1
                    if n >= min_lines and not (i and j and xs[i - 1] == ys[j - 1]):
                        found.add((a, i + 1, b, j + 1, n))
    return sorted(found)


def test_passages_match_all_places(spark):
    rng = random.Random(8)
    passages = [[f"line {p}.{i}" for i in range(rng.randrange(3, 9))] for p in range(5)]
    texts = {}
    for doc in range(24):
        lines = []
        for _ in range(rng.randrange(6)):
            passage = rng.choice(passages)
            lines += passage[rng.randrange(2) :] if rng.random() < 0.7 else [f"own {rng.randrange(4)}"]
        texts[doc] = lines
    texts |= {90: ["x"] * 7, 91: ["x"] * 5, 92: ["x", "x"], 93: texts[3], 94: [], 95: ["X"] * 5}
    rows = spark.createDataFrame(list(texts.items()), "id long, lines array<string>").repartition(3)
    for min_lines in (3, 2):
        found = common_passages(rows, "id", "lines", min_lines).collect()
        assert sorted(tuple(r) for r in found) == _plain(texts, min_lines)


def test_blank_lines_and_line_ends_dont_matter(spark, workdir):
    bodies = ["a\r\n\r\nb\nc\rd\n", "﻿a\nb\n \t \nc\nd", "a\nb\n", None, "A\nb\nc"]
    rows = [(i, 1, None, body, "en", None, False) for i, body in enumerate(bodies)] + [(9, 1, None, bodies[0], "en", None, True)]
    schema = "doc_id long, version long, title string, body string, lang string, updated_at timestamp, deleted boolean"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{workdir}/doc_versions.parquet")
    assert [tuple(r) for r in copied_passages(spark, workdir).collect()] == [(0, 1, 1, 1, 4)]
