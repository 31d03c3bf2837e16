"""Estimated co-occurrence against exact counts, within its stated errors."""

import itertools
import random
from collections import Counter

import pytest
from summa.plans import text_index


def _within_limits(found, exact, sizes, min_sets=5):
    """At most 1 % of pairs off by more than 5 % of the rarer item's sets (or by 1), none by three times that."""
    allowed = lambda pair: max(1, 0.05 * min(sizes[pair[0]], sizes[pair[1]]))
    assert found and all(exact[pair] for pair in found)
    off = {pair: abs(n - exact[pair]) / allowed(pair) for pair, n in found.items()}
    assert max(off.values()) <= 3 and sum(x > 1 for x in off.values()) <= 0.01 * len(off)
    assert sum(exact[pair] < min_sets - allowed(pair) for pair in found) <= 0.01 * len(found)
    expected = [pair for pair, n in exact.items() if n >= min_sets + allowed(pair)]
    assert sum(pair not in found for pair in expected) <= 0.01 * len(expected)


def _estimates(rows):
    return {(r[0], r[1]): r[2] for r in rows.collect()}


def test_long_lines_alone_keep_the_limits(spark, workdir):
    # Made-up lines: twelve with over a thousand words each, and short ones with other words.
    rng = random.Random(9)
    lines = [" ".join(f"L{rng.randrange(1500)}" for _ in range(1200)) for _ in range(12)]
    lines += [" ".join(f"s{rng.randrange(30)}" for _ in range(6)) for _ in range(300)]
    rows = [("/a/x.txt", 100_000 * i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "path string, byte_offset long, line string").write.parquet(f"{workdir}/text_lines.parquet")
    exact = Counter(pair for line in lines for pair in itertools.combinations(sorted(set(line.lower().split())), 2))
    found = _estimates(text_index.term_cooccurrence_approx(spark, workdir))
    assert found == {pair: n for pair, n in exact.items() if n >= 5}
    assert any(a.startswith("l") for a, _ in found)
