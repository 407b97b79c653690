"""The comparison job: four classifiers on two feature kinds, a 16-row report.

Featurisers are fitted once per feature kind on the train documents and the
vectors of both splits are cached once; every classifier of that kind reuses
them.  The time of tokenising and of a shared featuriser is charged to every cell that uses it,
so each cell's runtime reads as if the cell ran alone.  Both areas of a cell
come from one pass over its test scores.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


from polarix.operators import corpus as corpus_ops
from polarix.operators import features as fx
from polarix.operators import metrics
from polarix.plans.classifiers import FITTERS, SCORERS
from polarix.plans.common import COUNTS, TFIDF, Featurizer, labelled_lines, only, persisted, sized, spread
from polarix.sources import lines as src
from polarix.sources import report as report_sink
from polarix.sources.workspace import new_folder

MODELS = (
    ("Logistic Regression", "logreg", "probability"),
    ("RandomForest", "forest", "probability"),
    ("LinearSVM", "svm", "margin"),
    ("Naive Bayes", "bayes", "probability"),
)
FEATURES = (("Term Frequencies", COUNTS), ("TFIDF", TFIDF))


@dataclass
class CellTiming:
    model: str
    feature: str
    featurize_sec: float
    fit_sec: float
    score_sec: float
    evaluate_sec: float
    pr: float
    auc: float

    @property
    def total_sec(self) -> float:
        return self.featurize_sec + self.fit_sec + self.score_sec + self.evaluate_sec

    @property
    def minutes(self) -> int:
        return int(self.total_sec // 60)


class FeatureSet:
    """Cached vectors of one feature kind for both splits."""

    def __init__(self, kind: str, docs: DataFrame, counts: dict[str, int], tokenize_sec: float = 0.0):
        start = time.perf_counter()
        train_docs = only(docs, src.TRAIN)
        self.featurizer = Featurizer(kind, train_docs)
        cols = ["doc_id", "label", "features"]
        train = self.featurizer.transform(train_docs).select(*cols)
        test = self.featurizer.transform(only(docs, src.TEST)).select(*cols)
        self.train_rows = counts.get(src.TRAIN, 0)
        self.train = sized(train, self.train_rows).persist(StorageLevel.MEMORY_AND_DISK)
        self.test = sized(test, counts.get(src.TEST, 0)).persist(StorageLevel.MEMORY_AND_DISK)
        self.train.count()
        self.test.count()
        self.seconds = tokenize_sec + time.perf_counter() - start

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def run_cell(model_key: str, score_col: str, features: FeatureSet, model_name: str, feature_name: str) -> CellTiming:
    start = time.perf_counter()
    if model_key == "forest":
        with persisted(spread(features.train, features.train_rows)) as train:
            model = FITTERS[model_key](train)
    else:
        model = FITTERS[model_key](features.train)
    fitted = time.perf_counter()
    scored = SCORERS[model_key](model, features.test).select("label", score_col).persist(StorageLevel.MEMORY_AND_DISK)
    scored.count()
    score_done = time.perf_counter()
    pr, auc, _, _ = metrics.area_values(scored, score_col)
    done = time.perf_counter()
    scored.unpersist()
    return CellTiming(model_name, feature_name, features.seconds, fitted - start, score_done - fitted,
                      done - score_done, pr, auc)


def _score_column(key: str, default: str, rank_by: str) -> str:
    """Probability of good by default (margin for the SVM); with rank_by='margin',
    the margin wherever the model has one (all but the forest)."""
    if rank_by == "margin" and key != "forest":
        return "margin"
    return default


def run_cells(spark: SparkSession, docs: DataFrame, cells=None, rank_by: str = "probability") -> list[CellTiming]:
    """Run the requested (model, feature) cells over a filtered corpus, in report order.

    Margins rank like probabilities in principle, but a probability saturates
    at exactly 1.0 on long reviews and ties documents a margin would still order.
    """
    wanted = set(cells) if cells is not None else None
    kinds_needed = {k for _, k in FEATURES if wanted is None or any((m, k) in wanted for _, m, _ in MODELS)}
    results: dict[tuple[str, str], CellTiming] = {}
    start = time.perf_counter()
    docs = docs.select("doc_id", "split", "label", "filtered").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["split"]: r["count"] for r in docs.groupBy("split").count().collect()}
        tokenize_sec = time.perf_counter() - start
        for feature_name, kind in FEATURES:
            if kind not in kinds_needed:
                continue
            fs = FeatureSet(kind, docs, counts, tokenize_sec)
            try:
                for model_name, key, score_col in MODELS:
                    if wanted is not None and (key, kind) not in wanted:
                        continue
                    results[(key, kind)] = run_cell(key, _score_column(key, score_col, rank_by), fs,
                                                    model_name, feature_name)
            finally:
                fs.release()
    finally:
        docs.unpersist()
    order = [(key, kind) for _, key, _ in MODELS for _, kind in FEATURES]
    return [results[c] for c in order if c in results]


def report_rows(timings: list[CellTiming]) -> list[tuple]:
    rows = []
    for t in timings:
        rows.append((t.model, t.feature, "pr", float(t.pr), t.minutes))
        rows.append((t.model, t.feature, "auc", float(t.auc), t.minutes))
    return rows


def compare_lines(spark: SparkSession, lines: DataFrame, output: str, mode: str = corpus_ops.CSV,
                  cells=None, rank_by: str = "probability", repeats: bool = True) -> tuple[DataFrame, list[CellTiming]]:
    """The whole job from landed lines to the CSV report in ``output``.

    The output folder is checked before any training; rejected lines are
    written to a quarantine table beside the cleaned corpus.
    """
    report_sink.ensure_absent(spark, output)
    corpus, _ = corpus_ops.land_corpus(spark, lines, new_folder(spark, "corpus"), mode, repeats)
    timings = run_cells(spark, fx.add_filtered(corpus), cells, rank_by)
    report = spark.createDataFrame(report_rows(timings), report_sink.REPORT_SCHEMA)
    report_sink.write_report_csv(spark, report, output)
    return report_sink.read_report_csv(spark, output), timings


def _compare(spark: SparkSession, folder: str, mode: str, cells=None) -> DataFrame:
    out = new_folder(spark, "report")
    report, _ = compare_lines(spark, labelled_lines(spark, folder), out, mode, cells)
    return report


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-row quality and runtime report on the quote-aware corpus."""
    return _compare(spark, folder, corpus_ops.CSV)


def compare_classifiers_split_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-row report on the corpus read by cutting lines at every comma."""
    return _compare(spark, folder, corpus_ops.SPLIT)


def _landed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus from written tables, so that no cell's time includes parsing."""
    corpus, _ = corpus_ops.land_corpus(spark, labelled_lines(spark, folder), new_folder(spark, "corpus"))
    return fx.add_filtered(corpus)


def runtime_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds spent featurising, fitting, scoring and evaluating in each of the eight cells."""
    timings = run_cells(spark, _landed_documents(spark, folder))
    rows = [
        (t.model, t.feature, t.featurize_sec, t.fit_sec, t.score_sec, t.evaluate_sec, t.total_sec, t.minutes)
        for t in timings
    ]
    schema = ("model string, feature string, featurize_sec double, fit_sec double, score_sec double, "
              "evaluate_sec double, total_sec double, runtimes bigint")
    return spark.createDataFrame(rows, schema)


def _cell(spark: SparkSession, folder: str, key: str, kind: str) -> DataFrame:
    rows = report_rows(run_cells(spark, _landed_documents(spark, folder), cells=[(key, kind)]))
    return spark.createDataFrame(rows, report_sink.REPORT_SCHEMA)


def cell_logreg_counts(spark, folder):
    """Logistic regression on vocabulary counts: test PR and ROC areas and runtime."""
    return _cell(spark, folder, "logreg", COUNTS)


def cell_logreg_tfidf(spark, folder):
    """Logistic regression on hashed TF-IDF: test PR and ROC areas and runtime."""
    return _cell(spark, folder, "logreg", TFIDF)


def cell_svm_counts(spark, folder):
    """Linear SVM on vocabulary counts: test PR and ROC areas (by margin) and runtime."""
    return _cell(spark, folder, "svm", COUNTS)


def cell_svm_tfidf(spark, folder):
    """Linear SVM on hashed TF-IDF: test PR and ROC areas (by margin) and runtime."""
    return _cell(spark, folder, "svm", TFIDF)


def cell_bayes_counts(spark, folder):
    """Naive Bayes on vocabulary counts: test PR and ROC areas and runtime."""
    return _cell(spark, folder, "bayes", COUNTS)


def cell_bayes_tfidf(spark, folder):
    """Naive Bayes on hashed TF-IDF: test PR and ROC areas and runtime."""
    return _cell(spark, folder, "bayes", TFIDF)


def cell_forest_counts(spark, folder):
    """Random forest on vocabulary counts: test PR and ROC areas and runtime."""
    return _cell(spark, folder, "forest", COUNTS)


def cell_forest_tfidf(spark, folder):
    """Random forest on hashed TF-IDF: test PR and ROC areas and runtime."""
    return _cell(spark, folder, "forest", TFIDF)


