"""The vector join against all pairs."""

import numpy as np

from summa.llm import vector_join
from summa.llm.vector_join import near_duplicate_vectors
from tests.llm.test_documents import _components


def _vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 6))
    rows = [v for v in base] + [v + rng.normal(size=6) * 0.3 for v in base for _ in range(5)]
    rows = [r.astype(np.float32).tolist() for r in rows]
    odd = [None, [0.0] * 6, [1.0, None, 0.0], [float("nan")] + [1.0] * 5, [float("inf")] * 6, [], [1.0, 2.0]]
    rows += [rows[0]] * 7 + odd + [[x * 1e30 for x in rows[3]]]
    return [(10 + 2 * i, v, "x") for i, v in enumerate(rows)]


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 16)
    rows = _vectors()
    good = {i: np.array(v + [0.0] * (6 - len(v)), dtype=np.float32).astype(float) for i, v, _ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in good.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    expected = _components([i for i, *_ in rows], links)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cells string").repartition(3)
    found = near_duplicate_vectors(vectors).collect()
    assert len(found) == len(rows)
    for r in found:
        n = sum(r.vec_id in pair for pair in links)
        assert (r.n_links, r.component_id, r.kept) == (n, expected[r.vec_id], expected[r.vec_id] == r.vec_id)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_duplicate_vectors(nothing).collect()] == [(1, 0, 1, True)]
