"""Tuned settings and retrained models, by value."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from polarix.operators import features as fx
from polarix.operators import metrics, models
from polarix.plans import bayes, retraining
from polarix.plans.common import COUNTS, documents, only


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return documents(spark, os.path.join(data_dir, "sf0.001")).select("doc_id", "split", "label", "filtered").cache()


def test_retrained_model_is_kept_only_if_better(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = {r["version"]: r for r in retraining.retrain_with_incoming(spark, folder).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert current["auc"] == pytest.approx(bayes.area_under_roc(spark, folder).first()["value"], abs=1e-9)
    assert current["pr"] == pytest.approx(bayes.area_under_pr(spark, folder).first()["value"], abs=1e-9)
    messages = retraining.labelled_messages(spark, folder)
    assert retrained["train_docs"] == current["train_docs"] + messages.select("doc_id").distinct().count()
    assert retrained["kept"] == (retrained["auc"] > current["auc"]) and current["kept"] != retrained["kept"]


def test_equal_models_keep_the_current_one(spark, docs, tmp_path):
    none = only(docs, "train").select("doc_id", "label", "filtered").limit(0)
    rows = retraining.retrain(spark, docs, none, str(tmp_path / "saved")).collect()
    assert [(r["version"], r["kept"]) for r in rows] == [("current", True), ("retrained", False)]


LATER = """
import sys
from pyspark.sql import SparkSession
from polarix.plans.retraining import load_version
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
texts = spark.createDataFrame([(sys.argv[2],)], "text string")
print("margin", load_version(spark, sys.argv[1]).score(texts).first()["margin"])
"""


def test_a_new_session_scores_with_the_latest_saved_model(spark, docs, tmp_path):
    train, saved = only(docs, "train"), str(tmp_path / "saved")
    with pytest.raises(FileNotFoundError):
        retraining.load_version(spark, saved)
    older, newer = (retraining.fit_version(part) for part in (train.where(F.col("doc_id") % 3 > 0), train))
    assert [retraining.save_version(spark, v, saved) for v in (older, newer)] == [1, 2]
    os.makedirs(os.path.join(saved, "3", "model"))  # an interrupted save
    text = " ".join(newer.vocabulary.terms[:9] + newer.vocabulary.terms[-9:])
    wanted = newer.score(spark.createDataFrame([(text,)], "text string")).first()["margin"]
    root = os.path.dirname(os.path.dirname(os.path.abspath(fx.__file__)))
    later = subprocess.run([sys.executable, "-c", LATER, saved, text], capture_output=True, text=True, cwd=os.path.dirname(root), check=True)
    assert float(later.stdout.split("margin")[1]) == pytest.approx(wanted)
