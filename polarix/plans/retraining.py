"""Versions of the stream's Bayes model: fit, compare, save and load them.

A version is a vocabulary and the count-feature Bayes model fitted with it.  Saved versions lie in numbered folders;
the highest number with a complete version is the one in use.  Once written, a version never changes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators import features as fx
from polarix.operators import metrics, models
from polarix.plans.common import documents, only, persisted
from polarix.sources import lines as src
from polarix.sources.workspace import list_data_files, new_folder, path_exists
from polarix.streaming.incoming import CLEAN_SCHEMA, StreamOutputs, read_table, run_ingest

SCHEMA = "version string, train_docs bigint, terms bigint, pr double, auc double, kept boolean"


@dataclass
class BayesVersion:
    vocabulary: fx.Vocabulary
    model: NaiveBayesModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Margin, probability and prediction of documents or messages with a ``text`` or its filtered words."""
        words = docs if "filtered" in docs.columns else fx.add_filtered(docs)
        return models.score_bayes(self.model, fx.count_vectors(words, self.vocabulary))


def fit_version(docs: DataFrame) -> BayesVersion:
    """Vocabulary and model of labelled documents with their filtered words."""
    vocabulary = fx.fit_vocabulary(fx.term_stats(docs))
    return BayesVersion(vocabulary, models.fit_bayes(fx.count_vectors(docs, vocabulary)))


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """The versions of a folder, the incomplete ones included."""
    return sorted(int(name) for name in list_data_files(spark, folder) if name.isdigit()) if path_exists(spark, folder) else []


def save_version(spark: SparkSession, version: BayesVersion, folder: str) -> int:
    """Write a version after all others of the folder and return its number."""
    number = max(_numbers(spark, folder), default=0) + 1
    path = os.path.join(folder, str(number))
    version.model.save(os.path.join(path, "model"))
    # Written last: a version counts as complete once its vocabulary is.
    version.vocabulary.to_frame(spark).coalesce(1).write.parquet(os.path.join(path, "vocabulary"))
    return number


def load_version(spark: SparkSession, folder: str, number: int | None = None) -> BayesVersion:
    """A saved version, by default the latest complete one."""
    complete = [n for n in _numbers(spark, folder) if path_exists(spark, os.path.join(folder, str(n), "vocabulary", "_SUCCESS"))]
    if not complete or (number or complete[-1]) not in complete:
        raise FileNotFoundError(f"no saved model {number or ''} in {folder}")
    path = os.path.join(folder, str(number or complete[-1]))
    terms = spark.read.parquet(os.path.join(path, "vocabulary")).orderBy("term_index").collect()
    vocabulary = fx.Vocabulary([r["term"] for r in terms], [r["total"] for r in terms], [r["df"] for r in terms])
    return BayesVersion(vocabulary, NaiveBayesModel.load(os.path.join(path, "model")))


def kept_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that the stream has kept, as documents; each message counts once."""
    out = StreamOutputs(new_folder(spark, "incoming"))
    run_ingest(spark, src.read_incoming_stream(spark, folder), out).awaitTermination()
    clean = read_table(spark, out.path("clean"), CLEAN_SCHEMA)
    return fx.add_filtered(clean.select(F.col("event_id").alias("doc_id"), "label", "text")).drop("text")


def labelled_messages(spark: SparkSession, folder: str) -> DataFrame:
    return kept_messages(spark, folder).where("label is not null")


def retrain(spark: SparkSession, docs: DataFrame, messages: DataFrame, saved: str) -> DataFrame:
    """Compare the model of the training documents with one that also learns from the messages, and save
    the one that ranks the test documents better in the folder ``saved``."""
    train, test = (only(docs, split).select("doc_id", "label", "filtered") for split in (src.TRAIN, src.TEST))
    rows, versions = [], []
    for name, fitted_on in (("current", train), ("retrained", train.unionByName(messages))):
        with persisted(fitted_on) as fitted_on:
            version = fit_version(fitted_on)
            count = fitted_on.count()
        scores = version.score(test).select("label", metrics.rounded("margin").alias("score"))
        pr, auc, _, _ = metrics.area_values(scores, "score")
        rows.append((name, count, len(version.vocabulary.terms), pr, auc))
        versions.append(version)
    best = int(rows[1][-1] > rows[0][-1])
    save_version(spark, versions[best], saved)
    return spark.createDataFrame([(*row, i == best) for i, row in enumerate(rows)], SCHEMA)


def retrain_with_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the labelled messages of the stream make the Bayes model better; the better one is saved for later jobs."""
    with persisted(documents(spark, folder).select("doc_id", "split", "label", "filtered")) as docs:
        return retrain(spark, docs, labelled_messages(spark, folder), new_folder(spark, "bayes-versions"))
