"""Tell whether unlabelled reviews improve the Bayes model when it learns from its own answers to them.

Each round, an unlabelled review counts as good to the degree that the previous round's model believes it, and as
bad for the rest.  Vectors are cached once; a round is one pass to fit and one to score, and its plan never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators import features as fx
from polarix.operators import metrics, models
from polarix.plans.common import documents, only, persisted
from polarix.plans.retraining import kept_messages
from polarix.sources import lines as src

ROUNDS = 10
SCHEMA = "round int, good_events double, changed bigint, pr double, auc double"


def self_train(train: DataFrame, test: DataFrame, unlabelled: DataFrame, rounds: int = ROUNDS) -> list[tuple]:
    """One row per round, the first without the unlabelled documents, from documents with their filtered words."""
    words = train.select("doc_id", "filtered").unionByName(unlabelled.select("doc_id", "filtered"))
    vocabulary = fx.fit_vocabulary(fx.term_stats(words))
    known, tested = (fx.count_vectors(docs, vocabulary).select("label", "features") for docs in (train, test))
    unknown = fx.count_vectors(unlabelled, vocabulary).select("features")
    rows, previous = [], None
    with persisted(known) as known, persisted(tested) as tested, persisted(unknown) as unknown:
        for number in range(rounds + 1):
            if previous is None:
                model, earlier = models.fit_bayes(known), unknown.withColumn("earlier", F.lit(None).cast("double"))
            else:
                answers = models.score_bayes(previous, unknown)
                good = F.struct(F.lit(1.0).alias("label"), F.col("probability").alias("weight"))
                bad = F.struct(F.lit(0.0).alias("label"), (1 - F.col("probability")).alias("weight"))
                believed = answers.select("features", F.inline(F.array(good, bad)))
                model = models.fit_bayes(known.withColumn("weight", F.lit(1.0)).unionByName(believed), weight="weight")
                earlier = answers.select("features", F.col("prediction").alias("earlier"))
            events = models.score_bayes(model, earlier).agg(
                F.coalesce(F.sum("probability"), F.lit(0.0)).alias("good"), F.count_if(F.col("prediction") != F.col("earlier")).alias("changed")).first()
            scores = models.score_bayes(model, tested).select("label", metrics.rounded("margin").alias("score"))
            pr, auc, _, _ = metrics.area_values(scores, "score")
            rows.append((number, events["good"], events["changed"] if previous else None, pr, auc))
            previous = model
    return rows


def train_with_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Test areas of the Bayes model, round by round, as it learns from the stream's unlabelled reviews."""
    with persisted(documents(spark, folder).select("doc_id", "split", "label", "filtered")) as docs:
        events = kept_messages(spark, folder).where("label is null")
        return spark.createDataFrame(self_train(only(docs, src.TRAIN), only(docs, src.TEST), events), SCHEMA)
