"""Naive Bayes jobs: model tables, test scores, areas, curves and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarix.operators import corpus as corpus_ops
from polarix.operators import metrics, models
from polarix.plans.common import COUNTS, TFIDF, Featurizer, documents, only, persisted, sized
from polarix.sources import lines as src
from polarix.sources import report as report_sink
from polarix.sources.workspace import new_folder


class BayesRun:
    """A featurizer and a naive Bayes model fitted on the train documents of a folder."""

    def __init__(self, spark: SparkSession, folder: str, kind: str, docs: DataFrame | None = None):
        self.spark = spark
        self.docs = docs if docs is not None else documents(spark, folder)
        with persisted(only(self.docs, src.TRAIN).select("doc_id", "label", "filtered")) as train:
            self.features = Featurizer(kind, train)
            self.model = models.fit_bayes(sized(self.features.transform(train), train.count()))

    def table(self) -> DataFrame:
        return models.bayes_table(self.spark, self.model, self.features.index_name)

    def score(self, docs: DataFrame) -> DataFrame:
        return models.score_bayes(self.model, self.features.transform(docs))

    def test_scores(self, extra=()) -> DataFrame:
        test = only(self.docs, src.TEST).select("doc_id", "label", "filtered", *extra)
        return self.score(test).select("doc_id", "label", "margin", "probability", "prediction", *extra)


def fit_naive_bayes_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and per-term log probabilities of the count-feature model."""
    run = BayesRun(spark, folder, COUNTS, documents(spark, folder, splits=(src.TRAIN,)))
    names = spark.createDataFrame(list(enumerate(run.features.names)), "term_index int, term string")
    return run.table().join(names, "term_index").select(
        "term_index", "term", "theta_bad", "theta_good", "log_prior_bad", "log_prior_good"
    )


def fit_naive_bayes_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and per-bucket log probabilities of the TF-IDF model."""
    run = BayesRun(spark, folder, TFIDF, documents(spark, folder, splits=(src.TRAIN,)))
    return run.table()


def score_naive_bayes_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability of good and predicted class of every test document (counts)."""
    return BayesRun(spark, folder, COUNTS).test_scores()


def score_naive_bayes_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability of good and predicted class of every test document (TF-IDF)."""
    return BayesRun(spark, folder, TFIDF).test_scores()


def indicative_terms(spark: SparkSession, folder: str, top: int = 25) -> DataFrame:
    """The vocabulary terms that most favour each class under the count-feature model."""
    table = fit_naive_bayes_counts(spark, folder)
    good = table.select(F.lit("good").alias("class"), "term", (F.col("theta_good") - F.col("theta_bad")).alias("log_ratio"))
    bad = table.select(F.lit("bad").alias("class"), "term", (F.col("theta_bad") - F.col("theta_good")).alias("log_ratio"))
    # Equal ratios reached through different counts differ in their last bits;
    # ranking on 9 decimals lets such ties fall back to the term order.
    order = Window.partitionBy("class").orderBy(F.round("log_ratio", 9).desc(), F.col("term").asc())
    ranked = good.unionByName(bad).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("class", "rank", "term", "log_ratio")


def _rounded_margin(spark: SparkSession, folder: str) -> DataFrame:
    scores = score_naive_bayes_counts(spark, folder)
    return scores.withColumn("score", metrics.rounded("margin"))


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact PR area of the count-feature Bayes test margins (rounded to 6 places)."""
    out = metrics.areas(_rounded_margin(spark, folder), "score")
    return out.select(F.col("pr").alias("value"), "docs", "positives")


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the count-feature Bayes test margins (rounded to 6 places)."""
    out = metrics.areas(_rounded_margin(spark, folder), "score")
    return out.select(F.col("auc").alias("value"), "docs", "positives")


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of the count-feature Bayes test margins, one point per distinct score."""
    return metrics.roc_points(_rounded_margin(spark, folder), "score")


def pr_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall curve of the count-feature Bayes test margins."""
    return metrics.pr_points(_rounded_margin(spark, folder), "score")


def binned_area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """PR area of the Bayes test probabilities from at most about 1,000 bins."""
    scores = score_naive_bayes_counts(spark, folder)
    return metrics.binned_areas(scores, "probability").select(F.col("pr").alias("value"))


def binned_area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the Bayes test probabilities from at most about 1,000 bins."""
    scores = score_naive_bayes_counts(spark, folder)
    return metrics.binned_areas(scores, "probability").select(F.col("auc").alias("value"))


def areas_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """PR and ROC areas of the count-feature Bayes model per reviewed product.

    The product travels with each document from parsing, so no join with the
    lines is needed; a hot product is spread over score ranges like any other.
    """
    run = BayesRun(spark, folder, COUNTS)
    scores = run.test_scores(extra=("product",)).withColumn("score", metrics.rounded("margin"))
    out = metrics.areas(scores, "score", keys=("product",))
    return out.select("product", "docs", "positives", "pr", "auc")


def score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the Bayes test margins (rank error at most n / 10,000)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    scores = score_naive_bayes_counts(spark, folder)
    row = scores.agg(F.percentile_approx("margin", qs, 10000).alias("m"))
    return row.select(F.posexplode("m").alias("i", "margin")).select(
        ((F.col("i") + 1) / 10.0).alias("q"), "margin"
    )


def bayes_validation_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary and Bayes model fitted on the fit part of train, areas on the validation part."""
    train = documents(spark, folder, splits=(src.TRAIN,))
    parts = corpus_ops.train_validation_split(train)
    fit_part = parts.where(F.col("part") == "fit").withColumn("split", F.lit(src.TRAIN))
    valid = parts.where(F.col("part") == "validation").withColumn("split", F.lit(src.TEST))
    run = BayesRun(spark, folder, COUNTS, fit_part.unionByName(valid))
    scores = run.test_scores().withColumn("score", metrics.rounded("margin"))
    out = metrics.areas(scores, "score")
    pr = out.select(F.lit("pr").alias("metric"), F.col("pr").alias("value"), "docs", "positives")
    auc = out.select(F.lit("auc").alias("metric"), F.col("auc").alias("value"), "docs", "positives")
    return pr.unionByName(auc)


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The four naive Bayes report rows, written as one headerless CSV file and read back."""
    out = new_folder(spark, "report")
    report_sink.ensure_absent(spark, out)
    docs = documents(spark, folder)
    rows = []
    with persisted(docs.select("doc_id", "split", "label", "filtered")) as cached:
        for kind, feature in ((COUNTS, "Term Frequencies"), (TFIDF, "TFIDF")):
            run = BayesRun(spark, folder, kind, cached)
            scores = run.test_scores().withColumn("score", metrics.rounded("margin"))
            pr, auc, _, _ = metrics.area_values(scores, "score")
            rows.append(("Naive Bayes", feature, "pr", pr, 0))
            rows.append(("Naive Bayes", feature, "auc", auc, 0))
    report = spark.createDataFrame(rows, report_sink.REPORT_SCHEMA)
    report_sink.write_report_csv(spark, report, out)
    return report_sink.read_report_csv(spark, out)
