"""Bag-of-words features: vocabulary counts and hashed TF-IDF.

Both feature kinds start from ``filtered``: the document's words without stop
words.  Featurisers are fitted on train documents only and then applied to
both splits.  Vectors are Spark ML sparse vectors produced by JVM
transformers; :func:`long_form` turns them into ``(doc, index, value)`` rows
for inspection and SQL.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, IDFModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.functions.text import STOP_WORDS, remove_stop_words, tokenize

VOCAB_SIZE = 20000
MIN_DF = 5
NUM_BUCKETS = 20000


def add_words(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words``: the a-z runs of the normalised text (empty for a null text)."""
    return corpus.withColumn("words", tokenize(F.coalesce(F.col(text), F.lit(""))))


def add_filtered(corpus: DataFrame, text: str = "text", stop_words=STOP_WORDS) -> DataFrame:
    """Add ``filtered``: the words without stop words, order and repeats kept.

    A null text gives an empty list, so vectorisers never see a null document
    even when the optimiser evaluates them ahead of an upstream filter.
    """
    words = tokenize(F.coalesce(F.col(text), F.lit("")))
    return corpus.withColumn("filtered", remove_stop_words(words, stop_words))


def _first_occurrence_tags(words: Column) -> Column:
    """Each word of a document with a flag that is 1 on its first occurrence.

    Sorting the words inside the row puts repeats side by side, so the flag
    needs only the previous element: no per-document shuffle is needed to count
    documents and occurrences in one aggregation.  The sorted list is paired
    with itself shifted by one (``zip_with``), so the sort runs once per
    document rather than once per word.
    """
    ordered = F.array_sort(words)
    previous = F.slice(F.concat(F.array(F.lit(None).cast("string")), ordered), 1, F.size(ordered))
    return F.zip_with(
        ordered,
        previous,
        lambda w, p: F.struct(
            w.alias("term"),
            F.when(p.eqNullSafe(w), F.lit(0)).otherwise(F.lit(1)).alias("first"),
        ),
    )


def term_stats(docs: DataFrame, by: tuple[str, ...] = (), words: str = "filtered") -> DataFrame:
    """One row per (by..., term): ``df`` documents containing it, ``total`` occurrences.

    A single hash aggregation with map-side combine: a term found in a third of
    all documents is summed inside each map task before the shuffle.
    """
    tagged = docs.select(*by, F.explode(_first_occurrence_tags(F.col(words))).alias("t"))
    return tagged.groupBy(*by, F.col("t.term").alias("term")).agg(
        F.sum("t.first").cast("bigint").alias("df"),
        F.count(F.lit(1)).alias("total"),
    )


class CannotFit(ValueError):
    """The training documents don't allow a featuriser or model to be fitted."""


@dataclass(frozen=True)
class Vocabulary:
    """Fitted vocabulary: terms in index order with their train statistics."""

    terms: list[str]
    totals: list[int]
    dfs: list[int]

    def model(self, input_col: str = "filtered", output_col: str = "features") -> CountVectorizerModel:
        """A count vectoriser with exactly this vocabulary, in this order.

        The terms reach the JVM as one newline-joined string split there, one
        call instead of one call per term.
        """
        jvm = SparkSession.getActiveSession().sparkContext._jvm
        java_terms = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(self.terms))
        java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(
            f"CountVectorizerModel_{uuid.uuid4().hex[:12]}", java_terms
        )
        model = CountVectorizerModel(java_model)
        model._transfer_params_from_java()
        return model.setInputCol(input_col).setOutputCol(output_col)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "term string, term_index int, total bigint, df bigint"
        rows = [(t, i, c, d) for i, (t, c, d) in enumerate(zip(self.terms, self.totals, self.dfs))]
        return spark.createDataFrame(rows, schema)


def _octave(total: Column) -> Column:
    """Eighth-octave bucket of a positive count, used to cut candidates cheaply."""
    return F.floor(F.log2(total) * 8).cast("int")


def fit_vocabulary(train_stats: DataFrame, size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> Vocabulary:
    """Terms in at least ``min_df`` train documents, then the top ``size`` by total.

    Ties are broken by term in byte order, so the vocabulary is the same on
    every layout.  Before the final top-k, a histogram of totals (a few hundred
    rows) picks the count level that keeps at least ``size`` terms, so the
    ordered top-k only merges candidates near the cut instead of ``size`` rows
    from every partition.  Only the chosen terms reach the driver.
    """
    # The candidate terms are read twice (histogram, then top-k); keeping them
    # cached for the fit avoids recomputing the corpus that produced them.
    candidates = train_stats.where(F.col("df") >= min_df).persist()
    try:
        levels = candidates.groupBy(_octave(F.col("total")).alias("level")).count().collect()
        threshold = None
        kept = 0
        for row in sorted(levels, key=lambda r: r["level"], reverse=True):
            kept += row["count"]
            threshold = row["level"]
            if kept >= size:
                break
        if threshold is None:
            raise CannotFit(f"empty vocabulary: no term is in {min_df} or more training documents")
        top = (
            candidates.where(_octave(F.col("total")) >= threshold)
            .orderBy(F.col("total").desc(), F.col("term").asc())
            .limit(size)
            .collect()
        )
    finally:
        candidates.unpersist()
    return Vocabulary([r["term"] for r in top], [r["total"] for r in top], [r["df"] for r in top])


def count_vectors(docs: DataFrame, vocabulary: Vocabulary, output_col: str = "features") -> DataFrame:
    """Raw vocabulary counts per document (width = vocabulary size)."""
    return vocabulary.model("filtered", output_col).transform(docs)


def hashing_model(num_buckets: int = NUM_BUCKETS, input_col: str = "filtered", output_col: str = "raw") -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_buckets)


def hashed_counts(docs: DataFrame, num_buckets: int = NUM_BUCKETS, output_col: str = "raw") -> DataFrame:
    """Bucket counts per document; distinct words in one bucket add up."""
    return hashing_model(num_buckets, "filtered", output_col).transform(docs)


def term_buckets(terms: DataFrame, num_buckets: int = NUM_BUCKETS, term: str = "term") -> DataFrame:
    """Add ``bucket``: the hash bucket a term lands in, with the same hash as the features."""
    one = terms.withColumn("_one", F.array(F.col(term)))
    hashed = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_buckets).transform(one)
    return hashed.withColumn("bucket", F.unwrap_udt("_v")["indices"][0]).drop("_one", "_v")


def fit_idf(train_hashed: DataFrame, min_doc_freq: int = MIN_DF, input_col: str = "raw",
            output_col: str = "features") -> IDFModel:
    """One weight per bucket: ln((N + 1) / (df + 1)) when df >= min_doc_freq, else 0.

    The fit is a tree aggregation of one bucket-width count array per partition,
    so its memory is fixed by the bucket count, not by the data.
    """
    return IDF(minDocFreq=min_doc_freq, inputCol=input_col, outputCol=output_col).fit(train_hashed)


def idf_table(train_hashed: DataFrame, min_doc_freq: int = MIN_DF, num_buckets: int = NUM_BUCKETS,
              input_col: str = "raw") -> DataFrame:
    """Every bucket's train document frequency and weight: bucket, df, idf.

    ``df`` is exact for every bucket, including those under the threshold whose
    weight is zero.  It is one aggregation over the stored vector entries; the
    bucket range is generated, not collected.
    """
    spark = train_hashed.sparkSession
    n_docs = train_hashed.count()
    entries = long_form(train_hashed, input_col, [], "bucket", "count")
    dfs = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    df = F.coalesce(F.col("df"), F.lit(0)).cast("bigint")
    weight = F.when(df >= min_doc_freq, F.log((F.lit(n_docs) + 1.0) / (df + 1.0))).otherwise(F.lit(0.0))
    return buckets.join(dfs, "bucket", "left").select("bucket", df.alias("df"), weight.alias("idf"))


def long_form(df: DataFrame, vector: str, keys: list[str], index_name: str, value_name: str,
              drop_zero: bool = True) -> DataFrame:
    """Explode a vector column into one row per stored entry: keys, index, value."""
    u = F.unwrap_udt(F.col(vector))
    dense = u["type"] == F.lit(1)
    indices = F.when(dense, F.sequence(F.lit(0), F.size(u["values"]) - 1)).otherwise(u["indices"])
    pairs = F.arrays_zip(indices.alias("i"), u["values"].alias("v"))
    out = df.select(*keys, F.explode(pairs).alias("e")).select(
        *keys, F.col("e.i").cast("int").alias(index_name), F.col("e.v").alias(value_name)
    )
    return out.where(F.col(value_name) != 0) if drop_zero else out


def vector_sum(vector: str) -> Column:
    """Sum of a vector's stored values, computed in the JVM."""
    values = F.unwrap_udt(F.col(vector))["values"]
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
