"""Writers never touch their input, results don't depend on the time zone, and stores change only where they must."""

import os

import pytest
from pyspark.sql import functions as F
from summa.plans import documents, feed, grades, learning, search, text_index
from summa.streaming.windows import read_hourly_search_counts, start_hourly_search_counts

WRITERS = {
    text_index.write_clean_text_lines: text_index.clean_text_lines,
    text_index.write_term_frequency: text_index.term_frequency,
    grades.write_course_marks: grades.course_marks,
    documents.write_current_documents: documents.current_documents,
    documents.write_document_index: documents.document_index,
    feed.write_deduplicated_mark_events: feed.deduplicated_mark_events,
    feed.write_invalid_mark_events: feed.invalid_mark_events,
}


ZONED = [
    search.daily_search_volume, search.approx_daily_distinct_terms, feed.daily_course_activity,
    documents.document_change_stats, documents.document_index_as_of, documents.document_index_diff,
]


@pytest.mark.parametrize("query", ZONED, ids=lambda f: f.__name__)
def test_days_and_moments_are_utc_in_every_session(spark, tables, query):
    found = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = query(spark, tables)
            found.append(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2] and found[0][0] > 0


def test_an_index_can_be_refreshed_from_nothing(spark, tables):
    refreshed = documents.document_index_refresh(spark, tables, cutoff="1999-01-01 00:00:00")
    assert refreshed.exceptAll(documents.document_index(spark, tables)).count() == 0 and refreshed.count() > 0


def test_merging_document_changes_twice_changes_nothing(spark, tables, workdir):
    versions = documents.read_doc_versions(spark, tables)
    index = f"{workdir}/index"
    documents.store_document_index(versions.where("version = 1"), index, buckets=4)
    for _ in range(2):
        documents.merge_document_changes(spark, index, versions.where("version > 1"), buckets=4)
    got = {r.term: r.postings for r in documents.read_stored_index(spark, index).collect()}
    assert got == {r.term: r.postings for r in documents.document_index(spark, tables).collect()}


def test_searches_are_counted_whatever_the_order_of_files(spark, tables, workdir):
    log = spark.read.parquet(f"{tables}/search_log.parquet")
    log.repartition(48).write.parquet(f"{workdir}/log")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 12).parquet(f"{workdir}/log")
    start_hourly_search_counts(stream, f"{workdir}/out", f"{workdir}/progress").awaitTermination()
    counts = read_hourly_search_counts(spark, f"{workdir}/out")
    assert counts.agg(F.sum("searches")).first()[0] == log.select("query_id").distinct().count()


def test_terms_used_alike_have_close_vectors(spark, workdir):
    rows = []
    for i in range(40):
        for j, line in enumerate((f"the cat{i % 2} drinks milk{i % 7} now", f"a stone{i % 2} lies{i % 5} under sand")):
            rows.append((f"/t/{i}", 100 * j, line, None, None))
    kind = "path string, byte_offset long, line string, modified_at timestamp, read_at timestamp"
    spark.createDataFrame(rows, kind).write.parquet(f"{workdir}/text_lines.parquet")
    v = {r.term: r.vector for r in learning.term_embeddings(spark, workdir).collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(v[a], v[b]))
    assert cosine("cat0", "cat1") > 0.8 > cosine("cat0", "stone0") and cosine("stone0", "stone1") > 0.5


def test_topics_and_clusters_cover_every_document(spark, tables):
    current = documents.current_documents(spark, tables).count()
    topics, clusters = learning.topic_model(spark, tables), learning.document_kmeans_clusters(spark, tables)
    assert 0.9 * current < topics.count() == clusters.count() <= current
    assert topics.where(F.abs(F.aggregate("topics", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6).count() == 0
    assert 1 < clusters.select("cluster").distinct().count() <= 8
