"""The queries over stored tables: every document, vector and page appears, and digests follow their texts."""

import hashlib

import pytest

from summa.llm import queries
from summa.sources.tables import read_table
from tests.llm.test_texts import PATTERNS, _plain


def test_personal_data_counts_and_digests(spark, odd_tables):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd_tables, "documents", ["doc_id", "text"]).collect()}
    rows = queries.document_personal_data(spark, odd_tables).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        spans = _plain(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        joined = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert row.spans.startswith(joined)


@pytest.mark.parametrize("query, table, key", [
    (queries.document_shards, "documents", "doc_id"),
    (queries.document_scores, "documents", "doc_id"),
    (queries.document_token_counts, "documents", "doc_id"),
    (queries.document_near_duplicates, "documents", "doc_id"),
    (queries.document_quality, "documents", "doc_id"),
    (queries.source_mix, "documents", "doc_id"),
    (queries.vector_duplicates, "embeddings", "vec_id"),
    (queries.page_texts, "pages", "page_id"),
])
def test_each_row_of_the_table_has_one_result(spark, odd_tables, query, table, key):
    ids = lambda rows: sorted((r[0] for r in rows.select(key).collect()), key=lambda x: (x is None, x))
    assert ids(query(spark, odd_tables)) == ids(read_table(spark, odd_tables, table, [key]))
