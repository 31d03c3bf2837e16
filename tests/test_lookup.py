"""Patterns against regular expressions, and smallest windows against all windows."""

import random
import re

from summa.operators.patterns import matching_terms


def test_patterns_match_like_regular_expressions(spark):
    rng = random.Random(4)
    terms = {"".join(rng.choices("ab%_\\.é", k=rng.randrange(1, 7))) for _ in range(150)} | {"river", "rover", "a\nb", "*", "a*b"}
    patterns = {"".join(rng.choices("ab*%_\\é", k=rng.randrange(1, 6))) for _ in range(150)} | {"r*ver", "*", "**", "", "a*b", "river"}
    expected = {
        (p, t) for p in patterns for t in terms if re.fullmatch(".*".join(map(re.escape, p.split("*"))), t, re.DOTALL)
    }
    rows = spark.createDataFrame([(t, len(t)) for t in terms], "term string, n int")
    asked = spark.createDataFrame([(p,) for p in patterns] + [(None,), ("*",)], "pattern string")
    found = matching_terms(asked, rows).collect()
    assert len(found) == len(expected) and {(r.pattern, r.term) for r in found} == expected
    assert all(r.n == len(r.term) for r in found)
