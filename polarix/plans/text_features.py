"""Jobs over words and features: tokens, term statistics, vocabulary, vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators import features as fx
from polarix.plans.common import COUNTS, TFIDF, Featurizer, documents, only, persisted
from polarix.sources import lines as src


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every corpus text: maximal a-z runs, in order, repeats kept."""
    docs = fx.add_words(documents(spark, folder))
    return docs.select("doc_id", "split", "words")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words without the fixed English stop words."""
    return documents(spark, folder).select("doc_id", "split", "filtered")


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, class balance, distinct texts, empty documents and token volume per split.

    Distinct texts are counted on a SHA-256 digest of the text, so the shuffle
    carries 32 bytes per document instead of the document.
    """
    docs = documents(spark, folder)
    per_split = docs.groupBy("split").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum((F.col("label") == 1.0).cast("bigint")).alias("good"),
        F.sum((F.col("label") == 0.0).cast("bigint")).alias("bad"),
        F.count_distinct(F.sha2("text", 256)).alias("distinct_texts"),
        F.sum((F.size("filtered") == 0).cast("bigint")).alias("empty_docs"),
        F.sum(F.size("filtered")).cast("bigint").alias("tokens"),
    )
    terms = (
        docs.select("split", F.explode("filtered").alias("term"))
        .distinct()
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("distinct_terms"))
    )
    return per_split.join(terms, "split", "left").select(
        "split", "docs", "good", "bad", "distinct_texts", "empty_docs", "tokens",
        F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
    )


def _train_docs(spark: SparkSession, folder: str) -> DataFrame:
    return documents(spark, folder, splits=(src.TRAIN,))


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents containing and occurrences of every training term."""
    return fx.term_stats(_train_docs(spark, folder)).select("term", "df", "total")


def class_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and occurrences of every training term per class."""
    stats = fx.term_stats(_train_docs(spark, folder), by=("label",))
    return stats.select("term", "label", F.col("df").alias("docs"), F.col("total").alias("occurrences"))


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Terms in at least 5 train documents, top 20,000 by total count, indexed by rank."""
    vocab = fx.fit_vocabulary(fx.term_stats(_train_docs(spark, folder)))
    return vocab.to_frame(spark)


def count_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary counts of every document in long form, vocabulary fitted on train."""
    docs = documents(spark, folder)
    feats = Featurizer(COUNTS, only(docs, src.TRAIN))
    vectors = feats.transform(docs)
    return fx.long_form(vectors, "features", ["doc_id", "split"], "term_index", "count")


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document in 20,000 hash buckets."""
    hashed = fx.hashed_counts(documents(spark, folder))
    return fx.long_form(hashed, "raw", ["doc_id", "split"], "bucket", "count")


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of every bucket over the train documents."""
    return fx.idf_table(fx.hashed_counts(_train_docs(spark, folder)))


def tfidf_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of every document in long form, IDF fitted on train."""
    docs = documents(spark, folder)
    feats = Featurizer(TFIDF, only(docs, src.TRAIN))
    vectors = feats.transform(docs)
    return fx.long_form(vectors, "features", ["doc_id", "split"], "bucket", "weight")


def hash_bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hash buckets shared by two or more distinct training terms."""
    stats = fx.term_stats(_train_docs(spark, folder))
    placed = fx.term_buckets(stats)
    return (
        placed.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_terms"),
            F.sum("total").cast("bigint").alias("total"),
            F.array_sort(F.collect_list("term")).alias("terms"),
        )
        .where(F.col("n_terms") >= 2)
        .select(F.col("bucket").cast("int").alias("bucket"), "n_terms", "total", "terms")
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of filtered words the train vocabulary covers, and empty count vectors, per split."""
    docs = documents(spark, folder)
    with persisted(only(docs, src.TRAIN)) as train:
        feats = Featurizer(COUNTS, train)
    covered = fx.vector_sum("features")
    per_doc = feats.transform(docs).select(
        "split", F.size("filtered").alias("n"), covered.alias("c")
    )
    agg = per_doc.groupBy("split").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("n").cast("bigint").alias("tokens"),
        F.sum("c").cast("bigint").alias("covered"),
        F.sum((F.col("c") == 0).cast("bigint")).alias("empty_docs"),
    )
    return agg.select(
        "split", "docs", "tokens", "covered",
        F.when(F.col("tokens") > 0, F.col("covered") / F.col("tokens")).alias("coverage"),
        "empty_docs",
    )


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct filtered words per split, estimated with HyperLogLog++ (1% standard error)."""
    docs = documents(spark, folder)
    words = docs.select("split", F.explode("filtered").alias("term"))
    est = words.groupBy("split").agg(F.approx_count_distinct("term", 0.01).alias("approx_terms"))
    splits = spark.createDataFrame([(src.TRAIN,), (src.TEST,)], "split string")
    return splits.join(est, "split", "left").select(
        "split", F.coalesce("approx_terms", F.lit(0)).cast("bigint").alias("approx_terms")
    )
