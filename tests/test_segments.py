"""Postings in blocks: joined again they are the index, and lookups read single blocks."""

import random

from summa.operators.index import postings_between, segment_postings
from summa.plans import text_index


def test_blocks_are_full_ordered_and_complete(spark):
    rng = random.Random(2)
    rows = [("common", f"d{i:04}", rng.randrange(1, 9)) for i in range(1000)]
    rows += [(f"t{i}", f"d{j:04}", 1) for i in range(60) for j in rng.sample(range(1000), rng.randrange(1, 25))]
    freq = spark.createDataFrame(rows, "term string, doc string, tf long").repartition(5)
    blocks = segment_postings(freq, size=8)
    found = {}
    for r in sorted(blocks.collect(), key=lambda r: (r.term, r.block)):
        before = found.setdefault(r.term, [])
        assert r.block == len(before) // 8 + 1 and len(before) % 8 == 0
        postings = [tuple(p) for p in r.postings]
        assert (r.first_doc, r.last_doc, r.max_tf) == (postings[0][0], postings[-1][0], max(tf for _, tf in postings))
        before += postings
    expected = {}
    for term, doc, tf in sorted(rows):
        expected.setdefault(term, []).append((doc, tf))
    assert found == expected
    between = postings_between(blocks, "common", "d0100", "d0117")
    assert sorted(tuple(r) for r in between.collect()) == expected["common"][100:118]


def test_stored_blocks_hold_the_whole_index(spark, odd_tables, workdir):
    text_index.write_segmented_postings(spark, odd_tables, f"{workdir}/blocks", size=5)
    blocks = spark.read.parquet(f"{workdir}/blocks")
    assert blocks.selectExpr("max(size(postings))").first()[0] == 5
    rows = blocks.selectExpr("term", "inline(postings)")
    freq = text_index.term_frequency(spark, odd_tables)
    assert rows.exceptAll(freq).count() == freq.exceptAll(rows).count() == 0
