"""Suspect labels, learning from unlabelled reviews and growing training sets, by value."""

import os

import numpy as np
import pytest

from polarix.operators import features as fx
from polarix.plans import bayes, selftraining, suspects
from polarix.plans.common import documents, only
from polarix.plans.compare import run_cells
from polarix.plans.retraining import kept_messages

# Made up for the test: reviews whose words give their label away.
WORDS = {1.0: "lovely sturdy bargain", 0.0: "broken flimsy refund"}


def test_flipped_labels_are_suspect(spark, tmp_path):
    rows = [(i, float(i % 2), f"{WORDS[float(i % 2)]} item{i % 40}") for i in range(400)]
    wrong = {7, 8, 123, 250}
    rows = [(i, 1 - label if i in wrong else label, text) for i, label, text in rows]
    corpus = spark.createDataFrame(rows, "doc_id long, label double, text string")
    found = {r["doc_id"]: r for r in suspects.suspect_labels(corpus, str(tmp_path / "labels")).collect()}
    assert set(found) == wrong
    for i, r in found.items():
        assert r["conflicts"] == sum(text == rows[i][2] and label != rows[i][1] for _, label, text in rows)
        assert (r["margin"] > 0) == (r["label"] == 0)
    trusted = spark.read.parquet(str(tmp_path / "labels" / "trusted"))
    assert {r["doc_id"] for r in trusted.collect()} == set(range(400)) - wrong


@pytest.mark.parametrize("rows", [[], [(i, 1.0, "lovely sturdy bargain") for i in range(30)]])
def test_nothing_is_suspect_where_no_model_can_be_fitted(spark, tmp_path, rows):
    corpus = spark.createDataFrame(rows, "doc_id long, label double, text string")
    assert suspects.suspect_labels(corpus, str(tmp_path / "labels")).collect() == []
    assert spark.read.parquet(str(tmp_path / "labels" / "trusted")).count() == len(rows)


def test_learning_from_own_answers(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = documents(spark, folder).select("doc_id", "split", "label", "filtered")
    events = kept_messages(spark, folder).where("label is null")
    rows = selftraining.train_with_unlabelled(spark, folder).collect()
    assert [r["round"] for r in rows] == list(range(11)) and rows[0]["changed"] is None

    train = only(docs, "train")
    terms = fx.fit_vocabulary(fx.term_stats(train.select("doc_id", "filtered").unionByName(events.select("doc_id", "filtered"))))
    place = {t: i for i, t in enumerate(terms.terms)}

    def counts(df):
        got = df.select("label", "filtered").collect()
        out = np.zeros((len(got), len(place)))
        for i, r in enumerate(got):
            for w in r["filtered"]:
                if w in place:
                    out[i, place[w]] += 1
        return out, np.array([r["label"] for r in got])

    (known, labels), (unknown, _) = counts(train), counts(events)
    p, weight = np.zeros(len(unknown)), 0
    for r in rows:
        shares = [(1 - labels, weight * (1 - p)), (labels, weight * p)]
        sums = [a @ known + b @ unknown + 1 for a, b in shares]
        prior = [a.sum() + b.sum() + 1 for a, b in shares]
        theta = np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())
        before, p, weight = p, 1 / (1 + np.exp(-(unknown @ theta + np.log(prior[1] / prior[0])))), 1
        assert r["good_events"] == pytest.approx(p.sum(), abs=1e-6)
        if r["round"]:
            assert r["changed"] == ((p > 0.5) != (before > 0.5)).sum()


def test_unlabelled_reviews_may_be_missing(spark, data_dir):
    docs = documents(spark, os.path.join(data_dir, "sf0.001")).select("doc_id", "split", "label", "filtered")
    rows = selftraining.self_train(only(docs, "train"), only(docs, "test"), only(docs, "test").limit(0), rounds=1)
    assert rows[0][:3] == (0, 0.0, None) and rows[1][:3] == (1, 0.0, 0) and rows[0][3:] == rows[1][3:]
    assert rows[0][4] == pytest.approx(bayes.area_under_roc(spark, os.path.join(data_dir, "sf0.001")).first()["value"], abs=1e-9)
