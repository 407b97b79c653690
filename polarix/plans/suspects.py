"""Find training reviews whose label is probably wrong, before classifiers learn from them.

The training documents are cut into folds by their text, so that copies of a text stay together.  Three classifiers
learn from the other folds and judge this one; a document is suspect when all three contradict its label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators import corpus as corpus_ops
from polarix.operators import features as fx
from polarix.plans.classifiers import FITTERS, SCORERS
from polarix.plans.common import COUNTS, Featurizer, labelled_lines, persisted, sized
from polarix.sources import lines as src
from polarix.sources.workspace import new_folder

FOLDS = 5
#: The judges; the last one's margin is reported.
JUDGES = ("logreg", "svm", "bayes")
SCHEMA = "doc_id bigint, label double, fold int, margin double"


def contradicted(docs: DataFrame, fold: int) -> DataFrame:
    """Documents of one fold whose label every judge contradicts.

    Raises ``CannotFit`` if the other folds lack a class or a vocabulary.
    """
    with persisted(docs.where(F.col("fold") != fold)) as others:
        features, rows = Featurizer(COUNTS, others), others.count()
        with persisted(sized(features.transform(others).select("label", "features"), rows)) as vectors:
            judges = {key: FITTERS[key](vectors) for key in JUDGES}
    left = features.transform(docs.where(F.col("fold") == fold)).select("doc_id", "label", "fold", "features")
    for key, model in judges.items():
        judged = SCORERS[key](model, left).where("prediction != label")
        left = judged.select("doc_id", "label", "fold", "features", "margin") if key == JUDGES[-1] else judged.select(left.columns)
    return left.drop("features")


def suspect_labels(corpus: DataFrame, folder: str) -> DataFrame:
    """Suspect documents of a training corpus (``doc_id, label, text``), with the number of documents that have the same
    text and the other label.  All other documents are written to ``folder/trusted``, the suspects to ``folder/suspects``.

    A fold that no model can judge has no suspects.
    """
    spark = corpus.sparkSession
    suspects, trusted = (os.path.join(folder, name) for name in ("suspects", "trusted"))
    fold = corpus_ops.hash_bucket("text", FOLDS).cast("int").alias("fold")
    with persisted(fx.add_filtered(corpus).select("doc_id", "label", fold, "filtered")) as docs:
        for number in range(FOLDS):
            try:
                found = contradicted(docs, number)
            except fx.CannotFit:
                found = spark.createDataFrame([], SCHEMA)
            found.write.mode("append").parquet(suspects)
    found = spark.read.schema(SCHEMA).parquet(suspects)
    corpus.join(found.select("doc_id"), "doc_id", "left_anti").write.parquet(trusted)
    # Counted per text first, so that a text with many copies meets each suspect once.
    labels = corpus.groupBy("text").agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"))
    texts = found.join(corpus.select("doc_id", "text"), "doc_id")
    conflicts = F.when(F.col("label") == 1, F.col("bad")).otherwise(F.col("good")).alias("conflicts")
    return texts.join(labels, "text").select("doc_id", "label", "fold", "margin", conflicts)


def find_suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training reviews whose label three classifiers contradict that never saw their text."""
    corpus, _ = corpus_ops.land_corpus(spark, labelled_lines(spark, folder, (src.TRAIN,)), new_folder(spark, "corpus"))
    return suspect_labels(corpus.select("doc_id", "label", "text"), new_folder(spark, "labels"))
