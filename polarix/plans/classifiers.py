"""Logistic regression, linear SVM and random forest jobs on either feature kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from polarix.operators import models
from polarix.plans.common import COUNTS, TFIDF, Featurizer, documents, only, persisted, sized, spread
from polarix.sources import lines as src

FITTERS = {
    "logreg": models.fit_logreg,
    "svm": models.fit_svm,
    "forest": models.fit_forest,
    "bayes": models.fit_bayes,
}
SCORERS = {
    "logreg": models.score_logreg,
    "svm": models.score_svm,
    "forest": models.score_forest,
    "bayes": models.score_bayes,
}


class ModelRun:
    """A featurizer and one classifier fitted on the train documents."""

    def __init__(self, spark: SparkSession, folder: str, model: str, kind: str,
                 docs: DataFrame | None = None, splits=(src.TRAIN, src.TEST)):
        self.spark = spark
        self.kind = model
        self.docs = docs if docs is not None else documents(spark, folder, splits=splits)
        with persisted(only(self.docs, src.TRAIN).select("doc_id", "label", "filtered")) as train:
            self.features = Featurizer(kind, train)
            rows = train.count()
            vectors = self.features.transform(train)
            layout = spread(vectors, rows) if model == "forest" else sized(vectors, rows)
            with persisted(layout) as vectors:
                self.model = FITTERS[model](vectors)

    def score(self, docs: DataFrame) -> DataFrame:
        return SCORERS[self.kind](self.model, self.features.transform(docs))

    def test_scores(self) -> DataFrame:
        return self.score(only(self.docs, src.TEST).select("doc_id", "label", "filtered"))

    def coefficients(self) -> DataFrame:
        return models.linear_table(self.spark, self.model, self.features.index_name)


def _train_run(spark, folder, model, kind) -> ModelRun:
    return ModelRun(spark, folder, model, kind, splits=(src.TRAIN,))


def fit_logistic_regression_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of logistic regression on train count features."""
    return _train_run(spark, folder, "logreg", COUNTS).coefficients()


def fit_logistic_regression_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of logistic regression on train TF-IDF features."""
    return _train_run(spark, folder, "logreg", TFIDF).coefficients()


def fit_linear_svm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the linear SVM on train count features."""
    return _train_run(spark, folder, "svm", COUNTS).coefficients()


def fit_linear_svm_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the linear SVM on train TF-IDF features."""
    return _train_run(spark, folder, "svm", TFIDF).coefficients()


def _forest_summary(run: ModelRun) -> DataFrame:
    return models.forest_table(run.spark, run.model, run.features.names)


def fit_random_forest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100-tree forest on train count features, one row per tree."""
    return _forest_summary(_train_run(spark, folder, "forest", COUNTS))


def fit_random_forest_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """The 100-tree forest on train TF-IDF features, one row per tree."""
    return _forest_summary(_train_run(spark, folder, "forest", TFIDF))


def _probability_scores(run: ModelRun) -> DataFrame:
    return run.test_scores().select("doc_id", "label", "probability", "prediction")


def score_logistic_regression_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good and predicted class of every test document (logistic, counts)."""
    return _probability_scores(ModelRun(spark, folder, "logreg", COUNTS))


def score_logistic_regression_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good and predicted class of every test document (logistic, TF-IDF)."""
    return _probability_scores(ModelRun(spark, folder, "logreg", TFIDF))


def score_linear_svm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and predicted class of every test document (SVM, counts)."""
    return ModelRun(spark, folder, "svm", COUNTS).test_scores().select("doc_id", "label", "margin", "prediction")


def score_linear_svm_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and predicted class of every test document (SVM, TF-IDF)."""
    return ModelRun(spark, folder, "svm", TFIDF).test_scores().select("doc_id", "label", "margin", "prediction")


def score_random_forest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good from the trees' mean leaf distribution (forest, counts)."""
    return _probability_scores(ModelRun(spark, folder, "forest", COUNTS))


def score_random_forest_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good from the trees' mean leaf distribution (forest, TF-IDF)."""
    return _probability_scores(ModelRun(spark, folder, "forest", TFIDF))


