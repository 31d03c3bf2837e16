"""The corpus operators applied to stored tables.

Each function takes a session and a tables folder and returns one row per
document, vector, page or piece of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.llm.filter_audit import audit_filters, text_failures
from summa.llm.html_text import extract_pages
from summa.llm.language_model import score_documents
from summa.llm.mixing import mix_sources
from summa.llm.packing import pack_documents
from summa.llm.personal_data import BASE_KINDS, scan_documents, span_list
from summa.llm.quality import judge_documents
from summa.llm.sharding import shard_documents
from summa.llm.shingle_join import near_duplicates
from summa.llm.tokens import count_tokens, load_tokenizer
from summa.llm.vector_join import near_duplicate_vectors
from summa.llm.vector_search import search_vectors
from summa.sources.tables import read_table


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard among 16, its slot there, and its shard once a seventeenth is added."""
    placed = shard_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return placed.withColumn("law", F.lit("key"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a bigram model of all documents predicts each document."""
    return score_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_pages(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in each document."""
    found = scan_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    kinds = F.transform("found", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(span_list(F.col("found"), BASE_KINDS), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2 and 3 takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training sequence."""
    return count_tokens(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), load_tokenizer(spark))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), load_tokenizer(spark))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of each document and whether it is kept, given its own text and its source."""
    judged = judge_documents(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding by id the ten others with the highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return search_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each language, in every order in which they can be applied."""
    failures = text_failures(read_table(spark, tables_dir, "documents", ["doc_id", "lang", "text"]))
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    marked = failures.join(labels, "doc_id", "left").withColumn("part", F.coalesce("lang", F.lit("")))
    return audit_filters(marked, [*"ABCDE"], marks=("good", "toxic"))
