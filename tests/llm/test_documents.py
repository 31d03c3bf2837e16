"""Operators on documents against plain Python over small made-up rows, and over empty tables."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from summa.llm.mixing import fit_budget, mix_documents, mix_sources, source_targets
from summa.llm.quality import host_verdicts, judge_documents, keep_good_documents
from summa.llm.sharding import place, shard_documents, shard_tree
from summa.llm.shingle_join import _may_be_similar, _sketch, keep_one_of_each, near_duplicates
from tests.llm.rows import SCHEMA, documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(ids, linked):
    label = {i: i for i in ids}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in linked:
        a, b = top(a), top(b)
        label[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_shards_are_numbered_without_gaps_and_grow_only_into_the_new_one(spark):
    rows = shard_documents(frame(spark)).collect()
    assert len(rows) == len(documents())
    texts = {i: text or "" for i, text, *_ in documents()}
    slots = defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_follow_their_weights_and_move_only_within_changed_subtrees(spark):
    keys = spark.range(40_000).withColumnRenamed("id", "k")
    tree = shard_tree(16)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier[1][0][8] = 3.0
    rows = place(place(keys, "k", tree), "k", heavier, "later").groupBy("shard", "later").count().collect()
    counts, moved = Counter(), 0
    for r in rows:
        counts[r.shard] += r["count"]
        moved += r["count"] * (r.shard != r.later)
        allowed = range(8, 16) if r.shard < 8 else range(8, 12) if r.shard >= 12 else [8]
        assert r.later == r.shard or r.later in allowed
    assert all(2200 < counts[s] < 2800 for s in range(16)) and moved


def _quality(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_a_plain_count(spark):
    extra = ["a b c d e a b c d e a", "x x x x x x x", "one line\none line\n \n\none line", "## $ a|b", "a b c d e f g a b c d e z " * 3]
    rows = documents() + [(1000 + i, text, "a", "") for i, text in enumerate(extra)]
    texts = {i: text for i, text, *_ in rows}
    for r in judge_documents(frame(spark, rows)).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == _quality(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_a_host_is_rejected_only_with_enough_failures(spark):
    rows = [("bad", 3)] * 400 + [("good", 50)] * 4000 + [("small", 3)] * 2 + [(None, 50)] * 30
    features = spark.createDataFrame(
        [(h, n, 5 * n, 0, 0, 0) for h, n in rows],
        "host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
    )
    assert {r.host for r in host_verdicts(features, "host").collect() if r.rejected} == {"bad"}


def test_filtering_keeps_good_rows_with_all_columns(spark):
    docs = frame(spark)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    expected = sorted(r.doc_id for r in judge_documents(docs).collect() if r.kept)
    assert sorted(r.doc_id for r in kept.collect()) == expected and expected


@pytest.mark.parametrize("budget", [0, 1, 17, 500, 1234, 5000])
def test_budget_is_met_as_nearly_as_any_subset_could(budget):
    rng = np.random.default_rng(budget)
    sizes = np.unique(rng.integers(1, 90, 25))
    counts = rng.integers(1, 6, len(sizes))
    budget = min(budget, int((sizes * counts).sum()))
    taken = fit_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    assert (sizes * taken).sum() == budget or budget < sizes.min()


def test_targets_share_the_total_and_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10, 3), ("b", 500, 2), ("c", 1, 7), (None, 40, 10), ("d", 0, 4)], "source string, size long, n long")
    rows = {r.source: r for r in source_targets(sizes).collect()}
    caps = {s: 3.0 * r.source_size for s, r in rows.items()}
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    total, target, open_ = 1437.0, {}, set(weights)
    while True:
        share = (total - sum(target.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if share * weights[s] > caps[s]}
        if not over:
            break
        target |= {s: caps[s] for s in over}
        open_ -= over
    target |= {s: share * weights[s] for s in open_}
    assert {s: pytest.approx(r.target) for s, r in rows.items()} == target


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    short = [row for row in documents() if len(row[1] or "") < 10_000]
    docs = frame(spark, short)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(short)
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 3 and (r["size"] or not r.copies)
        taken[r.source_size] += r["size"] * r.copies
        targets[r.source_size] = r.target
    assert all(abs(taken[s] - target) <= 2 for s, target in targets.items())
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_a_large_source_is_cut_exactly_whatever_ids_repeat_or_are_missing(spark):
    rng = random.Random(1)
    rows = [(i, "w " * min(int(rng.paretovariate(0.9)), 3000), "abc"[i % 7 % 3], "x") for i in range(6000)]
    rows += [rows[i] for i in range(0, 60, 3) for _ in range(3)] + [(None, f"no id {i}", "a", "x") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _n string")
    found = mix_sources(docs).collect()
    taken, targets = Counter(), {r.source_size: r.target for r in found}
    for r in found:
        taken[r.source_size] += r["size"] * r.copies
    assert len(found) == len(rows) and all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    # Rows come out as often as planned, repeated ones and those without an id included.
    planned = Counter()
    for r in found:
        planned[r.doc_id] += r.copies
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +planned


def _shingles(text):
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 5, 16, 17, 100, 999, 5000]:
        shared = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        for extra in {0, n // 8, n // 4}:
            a = np.unique(np.concatenate([shared, rng.integers(0, 1 << 63, extra, dtype=np.uint64) * np.uint64(2)]))
            b = np.unique(shared)
            similar = 100 * len(b) >= 80 * len(a)
            assert _may_be_similar(_sketch(a), _sketch(b)) >= similar
        other = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        assert n < 100 or not _may_be_similar(_sketch(np.unique(shared)), _sketch(np.unique(other)))


def test_near_duplicates_match_all_pairs(spark):
    texts = {i: text for i, text, *_ in documents()}
    sets = {i: _shingles(text) for i, text in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(texts, [(a, b) for a, b in links if sets[b]])
    rows = near_duplicates(frame(spark)).collect()
    assert len(rows) == len(documents()) and len(links) > 60
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), expected[i]) for i in texts}
    kept = keep_one_of_each(frame(spark))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for operator in (shard_documents, judge_documents, keep_good_documents, mix_sources, mix_documents, near_duplicates, keep_one_of_each):
        assert operator(docs).count() == 0, operator.__name__


def test_null_ids_do_not_fail(spark):
    docs = frame(spark, [(None, "a b c d e f", "s", ""), (None, None, None, ""), (4, "a b c d e f", "s", "")])
    for operator in (shard_documents, judge_documents, mix_sources, near_duplicates):
        assert operator(docs).count() == 3, operator.__name__


def test_columns_may_have_any_other_names(spark):
    extra = ["host", "_id", "_n", "_copy", "copy", "draw", "low", "n", "_0"]
    docs = frame(spark).select("doc_id", "text", "source", *[F.lit(7).alias(name) for name in extra])
    for operator in (judge_documents, mix_sources, near_duplicates, shard_documents):
        assert operator(docs).count() == len(documents()), operator.__name__
    for operator in (keep_good_documents, mix_documents, keep_one_of_each):
        kept = operator(docs)
        assert kept.columns == docs.columns and kept.where(" and ".join(f"{name} = 7" for name in extra)).count() == kept.count() > 0
