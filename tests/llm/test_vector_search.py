"""The vector search against all inner products."""

import math

import numpy as np
import pytest

from summa.llm import vector_search
from summa.llm.vector_search import search_vectors

SCHEMA = "vec_id long, embedding array<double>, shard string"


def _plain(rows, queries, k):
    """Scores of whole Python numbers, sorted in full."""
    def numbers(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(1024 * x) for x in v]

    limit = 2**63 - 1
    good = [(i, n) for i, v, _ in rows if i is not None and (n := numbers(v)) is not None]
    asked = {}
    for i, v, _ in queries:
        if i is not None and (n := numbers(v)) is not None:
            asked[i] = min(n, asked.get(i, n))
    found = []
    for q, a in asked.items():
        scores = [(-max(-limit, min(limit, sum(x * y for x, y in zip(a, b)))), i) for i, b in good if i != q]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _rows(seed, large=()):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 5))
    rows = [(3 * i, (centres[i % 12] + rng.normal(size=5) * 0.2).tolist(), "x") for i in range(400)]
    rows += [(2000 + i, rows[i % 4][1], "x") for i in range(40)]
    odd = [None, [], [0.0] * 5, [None, 1.0], [math.nan] * 5, [math.inf, 1.0], [1.0, -2.0], *large]
    return rows + [(3000 + i, v, None) for i, v in enumerate(odd)] + [rows[7], rows[30], (None, [1.0] * 5, "x")]


@pytest.mark.parametrize("large", [(), ([1e14, -1e13, 3.0, 0.0, 1.0], [-1e300] * 5, [2.0**45 + 1] * 5)])
def test_best_vectors_equal_those_of_all_products(spark, monkeypatch, large):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 30)
    monkeypatch.setattr(vector_search, "BALL_ROWS", 6)
    rows = _rows(2, large)
    queries = [r for r in rows if r[0] is None or r[0] % 5 == 0 or r[0] >= 3000]
    frames = (spark.createDataFrame(r, SCHEMA).repartition(3) for r in (rows, queries))
    found = sorted(tuple(r) for r in search_vectors(*frames, k=7).collect())
    assert found == _plain(rows, queries, 7)


def test_fewer_vectors_than_wanted_and_none(spark):
    few = spark.createDataFrame([(1, [1.0], "x"), (2, [0.5], "x")], SCHEMA)
    assert [tuple(r) for r in search_vectors(few, few.where("vec_id = 1")).collect()] == [(1, 1, 2, 1024 * 512)]
    none = few.where("vec_id = 9")
    assert search_vectors(none, few).count() == search_vectors(few, none).count() == 0
