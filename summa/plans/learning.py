"""Models learned from the tables with Spark ML: language labels, mark effects, clusters, topics, term vectors.

Every model is fitted and applied by Spark ML estimators on DataFrames, so
training data stays distributed; only model parameters (a few vectors or
matrices) live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summa.functions.text import fold_case, white_space_tokens
from summa.plans.grades import marks_of
from summa.session import checkpoint_dir
from summa.session import stored as saved
from summa.sources.course_lines import read_course_lines
from summa.sources.doc_versions import current_rows, normalized_lang, read_doc_versions
from summa.sources.text_lines import document_lines, read_text_lines

LANGUAGES = ["en", "de", "fr", "es"]


def _current_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, non-deleted documents whose body holds a non-blank character."""
    current = current_rows(read_doc_versions(spark, tables_dir)).where(~F.col("deleted"))
    current = current.where(F.col("body").isNotNull() & (F.size(white_space_tokens("body")) > 0))
    return current.select("doc_id", normalized_lang().alias("label"), fold_case("body").alias("text"))


def _text_features() -> list:
    """Word and character-trigram count vectors of ``text``, assembled into ``features``."""
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)[\s\p{P}]+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="word_tf", numFeatures=1 << 16),
        RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, toLowercase=False),
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="trigram_tf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["word_tf", "trigram_tf"], outputCol="features"),
    ]


def language_classifier(spark: SparkSession, tables_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """``(doc_id, label, predicted)`` for held-out documents (``doc_id % 5 == 0``).

    A multinomial naive Bayes model over word and character-trigram counts
    of the body is trained on the other documents labelled en, de, fr or es;
    the label itself is never a feature.
    """
    docs = _current_bodies(spark, tables_dir)
    held_out = docs.where(F.col("doc_id") % holdout_modulus == 0)
    training = docs.where((F.col("doc_id") % holdout_modulus != 0) & F.col("label").isin(*LANGUAGES))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    model = Pipeline(
        stages=[indexer, *_text_features(), NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=0.1)]
    ).fit(training)
    labels = model.stages[0].labelsArray[0]
    scored = PipelineModel(stages=model.stages[1:]).transform(held_out)
    decoded = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels)).transform(scored)
    return decoded.select("doc_id", "label", "predicted")


def mark_prediction(
    spark: SparkSession, tables_dir: str, rounds: int = 4, shrinkage: float = 3.0
) -> DataFrame:
    """``(course, student, actual, predicted)`` for held-out course enrolments.

    Marks from files whose path ends in ``0`` or ``5`` are held out; the
    rest train an additive model ``mean + student effect + course effect``
    whose effects are fitted by alternating shrunken averages of residuals
    (a few grouped aggregations per round).  Predictions are clipped to
    [0, 10]; unseen students or courses get an effect of 0.
    """
    checkpoint_dir(spark)
    marks = marks_of(read_course_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    marks = marks.select("path", "course", "student", F.col("mark").cast("double").alias("mark"))
    held = F.col("path").endswith("0") | F.col("path").endswith("5")
    training = marks.where(~held).select("course", "student", "mark").checkpoint()
    targets = marks.where(held).groupBy("course", "student").agg(F.avg("mark").alias("actual"))
    mean = training.select(F.avg("mark")).first()[0] or 0.0
    course_effect = training.select("course").distinct().withColumn("b_course", F.lit(0.0))
    student_effect = training.select("student").distinct().withColumn("b_student", F.lit(0.0))
    for _ in range(rounds):
        residual = training.join(course_effect, "course").select(
            "student", (F.col("mark") - F.lit(mean) - F.col("b_course")).alias("r")
        )
        student_effect = residual.groupBy("student").agg(
            (F.sum("r") / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("b_student")
        ).checkpoint()
        residual = training.join(student_effect, "student").select(
            "course", (F.col("mark") - F.lit(mean) - F.col("b_student")).alias("r")
        )
        course_effect = residual.groupBy("course").agg(
            (F.sum("r") / (F.count(F.lit(1)) + F.lit(shrinkage))).alias("b_course")
        ).checkpoint()
    scored = targets.join(student_effect, "student", "left").join(course_effect, "course", "left")
    raw = F.lit(mean) + F.coalesce("b_student", F.lit(0.0)) + F.coalesce("b_course", F.lit(0.0))
    return scored.select("course", "student", "actual", F.least(F.greatest(raw, F.lit(0.0)), F.lit(10.0)).alias("predicted"))


def _tf_idf(docs: DataFrame) -> DataFrame:
    words = docs.select("doc_id", white_space_tokens("text").alias("words"))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18).transform(words)
    return IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)


def document_kmeans_clusters(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """``(doc_id, cluster)``: k-means over unit-length tf-idf vectors of current documents."""
    from pyspark.ml.feature import Normalizer

    vectors = Normalizer(inputCol="features", outputCol="unit").transform(_tf_idf(_current_bodies(spark, tables_dir)))
    model = KMeans(featuresCol="unit", k=k, seed=seed, predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("doc_id", F.col("cluster").cast("int").alias("cluster"))


def topic_model(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """``(doc_id, topic, topics)``: LDA topic mixture of each current document and its main topic.

    Terms are hashed, so none is left out, and every round sees all documents.
    """
    docs = _current_bodies(spark, tables_dir).select("doc_id", white_space_tokens("text").alias("words"))
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16).transform(docs)
    model = LDA(k=k, maxIter=15, seed=seed, optimizer="online", subsamplingRate=1.0).fit(counts)
    mixed = model.transform(counts).withColumn("topics", vector_to_array("topicDistribution"))
    main = F.array_position(F.col("topics"), F.array_max("topics")) - 1
    return mixed.select("doc_id", main.cast("int").alias("topic"), "topics")


def term_embeddings(spark: SparkSession, tables_dir: str, size: int = 32, min_count: int = 5, window: int = 2) -> DataFrame:
    """``(term, vector)``: a unit vector for each folded term seen at least ``min_count`` times in the text files.

    A term's contexts are the words up to ``window`` places around it.  Each
    context stands for a fixed random direction, given by the bits of its
    hash, and a term's vector is the sum over its contexts, common ones
    weighted down.  Terms used alike thus get close vectors.  Everything is
    counted and summed by aggregation, so neither the corpus nor the
    vocabulary passes through one task or the driver.
    """
    lines = document_lines(read_text_lines(spark, tables_dir, ["path", "byte_offset", "line"]))
    words = lines.select(F.filter(F.split(fold_case("line"), " "), lambda t: t != "").alias("words"))
    near = F.transform("words", lambda w, i: F.struct(
        w.alias("term"),
        F.concat(F.slice("words", F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window))), F.slice("words", i + 2, window)).alias("around"),
    ))
    used = words.select(F.explode(near).alias("n")).select("n.term", F.explode_outer("n.around").alias("context"))
    pairs = saved(used.groupBy("term", "context").agg(F.count(F.lit(1)).alias("n")), "term-contexts")
    frequent = words.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("seen"))
    frequent = frequent.where(F.col("seen") >= min_count).select("term")
    common = pairs.where("context is not null").groupBy("context").agg(F.sum("n").alias("total"))
    weighted = pairs.join(frequent, "term").join(common, "context", "left").select(
        "term", F.coalesce(F.col("n") / F.sqrt("total"), F.lit(0.0)).alias("w"),
        *(F.xxhash64("context", F.lit(part)).alias(f"h{part}") for part in range((size + 63) // 64)),
    )
    bit = lambda d: F.shiftright(f"h{d // 64}", d % 64).bitwiseAND(F.lit(1))
    sums = weighted.groupBy("term").agg(*(F.sum(F.col("w") * (2 * bit(d) - 1)).alias(f"s{d}") for d in range(size)))
    vector = F.array(*(F.col(f"s{d}") for d in range(size)))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sums = sums.select("term", vector.alias("vector")).withColumn("length", length)
    return sums.select("term", F.transform("vector", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("vector"))
