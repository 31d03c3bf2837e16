"""Queries whose result no single SQL statement states, checked against brute force in Python."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from summa.plans import documents, grades, search, text_index
from tests.compare import duck_rows


def _shingle_sets(spark, tables):
    rows = documents.document_shingles(documents._shingled_documents(spark, tables)).collect()
    sets = defaultdict(set)
    for r in rows:
        sets[r.id].add(r.element)
    return sets


def _brute_pairs(sets, threshold):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        sim = inter / len(sets[a] | sets[b])
        if sim >= threshold:
            out[(a, b)] = sim
    return out


@pytest.fixture(scope="module")
def shingle_sets(spark, odd_tables):
    return _shingle_sets(spark, odd_tables)


def test_shingles_follow_the_white_space_rules(spark):
    from summa.functions.text import fold_case, white_space_tokens
    from summa.operators.similarity import shingles

    df = spark.createDataFrame([("A b\tc D  e\n",), ("one two",), ("  ",)], "body string")
    tokens = df.select(white_space_tokens(fold_case("body")).alias("t"))
    got = [sorted(r.s) for r in tokens.select(shingles("t").alias("s")).collect()]
    assert got == [["a b c", "b c d", "c d e"], ["one two"], [""]]


def test_near_duplicate_pairs_equal_brute_force(spark, odd_tables, shingle_sets):
    expected = _brute_pairs(shingle_sets, 0.8)
    got = {(r.doc_a, r.doc_b): r.similarity for r in documents.near_duplicate_pairs(spark, odd_tables).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_near_duplicate_pairs_approx_meets_its_bounds(spark, odd_tables, shingle_sets):
    exact = _brute_pairs(shingle_sets, 0.8)
    loose = _brute_pairs(shingle_sets, 0.7)
    got = {(r.doc_a, r.doc_b): r.similarity for r in documents.near_duplicate_pairs_approx(spark, odd_tables).collect()}
    for pair, sim in got.items():
        assert pair in loose and abs(loose[pair] - sim) <= 0.1
    if exact:
        assert len(exact.keys() & got.keys()) >= 0.9 * len(exact)


def test_near_duplicate_clusters_are_components(spark, odd_tables, shingle_sets):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in _brute_pairs(shingle_sets, 0.8):
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = {d: (min(g), len(g), d == min(g)) for g in groups.values() if len(g) >= 2 for d in g}
    got = {r.doc_id: (r.cluster_id, r.size, r.keep) for r in documents.near_duplicate_clusters(spark, odd_tables).collect()}
    assert got == expected


def test_student_cohorts_are_components(spark, tables):
    marks = grades.course_marks(spark, tables).select("course", "student").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_course = defaultdict(list)
    for r in marks:
        by_course[r.course].append(r.student)
        find(r.student)
    for students in by_course.values():
        for s in students[1:]:
            parent[find(s)] = find(students[0])
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    expected = {}
    for g in groups.values():
        smallest = min(g, key=lambda s: s.encode("utf-8"))
        for s in g:
            expected[s] = (smallest, len(g))
    got = {r.student: (r.cohort, r.size) for r in grades.student_cohorts(spark, tables).collect()}
    assert got == expected


def test_course_median_approx_is_within_rank_bound(spark, odd_tables):
    marks = defaultdict(list)
    for r in grades.course_marks(spark, odd_tables).select("course", "mark").collect():
        marks[r.course].append(r.mark)
    got = grades.course_median_approx(spark, odd_tables).collect()
    assert len(got) == len(marks)
    for r in got:
        values = sorted(marks[r.course])
        n = len(values)
        assert r.n == n
        middle = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median]
        assert ranks, "the median must be one of the course's marks"
        bound = max(1, 0.01 * n)
        assert min(abs(rank - middle) for rank in ranks) <= bound


def test_approx_document_frequency_bounds(spark, odd_tables):
    exact = {r.term: r.df for r in text_index.document_frequency(spark, odd_tables).collect()}
    got = {r.term: r.df_estimate for r in text_index.approx_document_frequency(spark, odd_tables).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[t] - df) for t, df in exact.items()]
    assert all(e <= max(2, 0.05 * exact[t]) for e, t in zip(errors, exact))
    close = sum(1 for e, t in zip(errors, exact) if e <= max(1, 0.02 * exact[t]))
    assert close >= 0.99 * len(exact)


def test_approx_top_terms_bounds(spark, odd_tables):
    cf = {r.term: r.cf for r in text_index.document_frequency(spark, odd_tables).collect() if r.term != ""}
    total = sum(cf.values())
    c100 = sorted(cf.values(), reverse=True)[99]
    got = {r.term: r.cf_estimate for r in text_index.approx_top_terms(spark, odd_tables).collect()}
    assert len(got) == 100
    for term, estimate in got.items():
        assert abs(estimate - cf[term]) <= 0.0001 * total
        assert cf[term] >= c100 - 0.0002 * total
    for term, count in cf.items():
        if count > c100 + 0.0002 * total:
            assert term in got


def test_term_cooccurrence_equals_brute_force(spark, tables):
    lines = text_index._lines(spark, tables).collect()
    line_count, docs = Counter(), defaultdict(set)
    for r in lines:
        terms = sorted({t for t in r.line.lower().split(" ") if t}, key=lambda s: s.encode("utf-8"))
        for a, b in itertools.combinations(terms, 2):
            line_count[(a, b)] += 1
            docs[(a, b)].add(r.doc)
    expected = {p: (n, len(docs[p])) for p, n in line_count.items() if n >= 5}
    got = {(r.term_a, r.term_b): (r.lines, r.docs) for r in text_index.term_cooccurrence(spark, tables).collect()}
    assert got == expected


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_spelling_suggestions_equal_brute_force(spark, tables):
    vocab = {}
    for r in search.folded_frequency(spark, tables).collect():
        if r.term:
            vocab[r.term] = vocab.get(r.term, 0) + r.tf
    asked = {r.term for r in search.search_terms(search._searches(spark, tables)).select("term").distinct().collect()}
    expected = {}
    for term in asked - vocab.keys():
        best = None
        for v, cf in vocab.items():
            if abs(len(v) - len(term)) > 2:
                continue
            d = _levenshtein(term, v)
            if d <= 2:
                key = (d, -cf, v.encode("utf-8"))
                if best is None or key < best[0]:
                    best = (key, v, d, cf)
        if best:
            expected[term] = best[1:]
    got = {r.term: (r.suggestion, r.distance, r.cf) for r in search.spelling_suggestions(spark, tables).collect()}
    assert got == expected


def test_similar_documents_top5_equals_brute_force(spark, tables):
    vectors = defaultdict(dict)
    for r in documents.tf_idf_vectors(spark, tables).collect():
        vectors[r.doc_id][r.term] = r.w
    expected = {}
    for a in vectors:
        sims = []
        for b in vectors:
            if a != b:
                s = sum(w * vectors[b].get(t, 0.0) for t, w in vectors[a].items())
                if s > 1e-12:
                    sims.append((-round(s, 9), b, s))
        for rank, (_, b, s) in enumerate(sorted(sims)[:5], 1):
            expected[(a, rank)] = (b, s)
    got = {(r.doc_id, r.rank): (r.other_id, r.similarity) for r in documents.similar_documents_top5(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for k, (b, s) in expected.items():
        assert abs(got[k][1] - s) < 1e-9


def test_approx_daily_distinct_terms_within_five_percent(spark, odd_tables):
    exact = dict(
        duck_rows(
            """WITH s AS (SELECT DISTINCT ON (query_id) * FROM search_log)
               SELECT CAST(issued_at AS DATE), count(DISTINCT query_id) FROM s GROUP BY 1""",
            odd_tables,
        )[1]
    )
    per_day = defaultdict(set)
    for r in search._searches(spark, odd_tables).select("issued_at", "terms").collect():
        for t in r.terms or []:
            per_day[r.issued_at.date()].add(t)
    for r in search.approx_daily_distinct_terms(spark, odd_tables).collect():
        day = r.day
        assert r.searches == exact[day]
        assert abs(r.distinct_terms - len(per_day[day])) <= 0.05 * len(per_day[day])
