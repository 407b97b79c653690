"""Jobs with no SQL statement, checked against brute-force computations on the
smallest tables."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarix.plans import bayes, compare, ingest, text_features
from polarix.streaming import incoming
from tests.test_features import bucket

N_BUCKETS = 20000


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def filtered(spark, folder):
    """doc_id -> (split, label, filtered words), from the tested stop-word job."""
    labels = {r["doc_id"]: r["label"] for r in ingest.prepare_corpus(spark, folder).collect()}
    return {r["doc_id"]: (r["split"], labels[r["doc_id"]], list(r["filtered"]))
            for r in text_features.remove_stopwords(spark, folder).collect()}


def brute_hashed(filtered):
    out = {}
    for doc, (split, _, words) in filtered.items():
        for b, c in Counter(bucket(w) for w in words).items():
            out[(doc, b)] = (split, float(c))
    return out


def brute_idf(filtered, min_df=5):
    train = [words for split, _, words in filtered.values() if split == "train"]
    df = Counter(b for words in train for b in {bucket(w) for w in words})
    n = len(train)
    return {b: (df.get(b, 0), math.log((n + 1) / (df.get(b, 0) + 1)) if df.get(b, 0) >= min_df else 0.0)
            for b in range(N_BUCKETS)}


def test_hashing_tf(spark, folder, filtered):
    got = {(r["doc_id"], r["bucket"]): (r["split"], r["count"]) for r in text_features.hashing_tf(spark, folder).collect()}
    assert got == brute_hashed(filtered)


def test_fit_idf(spark, folder, filtered):
    got = {r["bucket"]: (r["df"], r["idf"]) for r in text_features.fit_idf(spark, folder).collect()}
    want = brute_idf(filtered)
    assert set(got) == set(want)
    for b, (df, idf) in want.items():
        assert got[b][0] == df and got[b][1] == pytest.approx(idf, abs=1e-12)


def test_tfidf_vectorize(spark, folder, filtered):
    idf = brute_idf(filtered)
    want = {k: (s, c * idf[k[1]][1]) for k, (s, c) in brute_hashed(filtered).items() if c * idf[k[1]][1] != 0}
    got = {(r["doc_id"], r["bucket"]): (r["split"], r["weight"]) for r in text_features.tfidf_vectorize(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (s, w) in want.items():
        assert got[k][0] == s and got[k][1] == pytest.approx(w, rel=1e-12)


def test_hash_bucket_collisions(spark, folder, filtered):
    terms = Counter(w for split, _, words in filtered.values() if split == "train" for w in words)
    by_bucket = {}
    for t in terms:
        by_bucket.setdefault(bucket(t), []).append(t)
    want = {b: (len(ts), sum(terms[t] for t in ts), sorted(ts)) for b, ts in by_bucket.items() if len(ts) >= 2}
    got = {r["bucket"]: (r["n_terms"], r["total"], list(r["terms"])) for r in text_features.hash_bucket_collisions(spark, folder).collect()}
    assert got == want


def test_naive_bayes_tfidf_closed_form(spark, folder, filtered):
    idf = brute_idf(filtered)
    X, y, docs = {}, {}, {}
    for doc, (split, label, words) in filtered.items():
        vec = np.zeros(N_BUCKETS)
        for w in words:
            vec[bucket(w)] += 1
        X[doc], y[doc], docs[doc] = vec * np.array([idf[b][1] for b in range(N_BUCKETS)]), label, split
    train = [d for d in X if docs[d] == "train"]
    n = len(train)
    n1 = sum(1 for d in train if y[d] == 1.0)
    sums = {c: sum(X[d] for d in train if y[d] == c) for c in (0.0, 1.0)}
    theta = {c: np.log((sums[c] + 1) / (sums[c].sum() + N_BUCKETS)) for c in (0.0, 1.0)}
    prior = math.log((n1 + 1) / (n + 2)) - math.log((n - n1 + 1) / (n + 2))
    table = {r["bucket"]: r for r in bayes.fit_naive_bayes_tfidf(spark, folder).collect()}
    assert len(table) == N_BUCKETS
    assert table[17]["theta_good"] == pytest.approx(theta[1.0][17], rel=1e-9)
    scores = {r["doc_id"]: r for r in bayes.score_naive_bayes_tfidf(spark, folder).collect()}
    assert set(scores) == {d for d in X if docs[d] == "test"}
    for d, r in scores.items():
        margin = prior + X[d] @ (theta[1.0] - theta[0.0])
        assert r["margin"] == pytest.approx(margin, rel=1e-9, abs=1e-9)
        assert r["prediction"] == (1.0 if r["margin"] > 0 else 0.0)


def test_approx_distinct_terms_within_five_percent(spark, folder):
    exact = {r["split"]: r["distinct_terms"] for r in text_features.corpus_profile(spark, folder).collect()}
    approx = {r["split"]: r["approx_terms"] for r in text_features.approx_distinct_terms(spark, folder).collect()}
    assert set(approx) == {"train", "test"}
    for split, n in exact.items():
        assert abs(approx[split] - n) <= 0.05 * n


def test_score_deciles_rank_error(spark, folder):
    margins = sorted(r["margin"] for r in bayes.score_naive_bayes_counts(spark, folder).collect())
    n = len(margins)
    rows = bayes.score_deciles(spark, folder).orderBy("q").collect()
    assert [round(r["q"], 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        exact_rank = math.ceil(r["q"] * n)
        assert r["margin"] in margins
        ranks = [i + 1 for i, m in enumerate(margins) if m == r["margin"]]
        assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_binned_areas_within_two_percent(spark, folder):
    from polarix.operators import metrics

    scores = bayes.score_naive_bayes_counts(spark, folder)
    exact = metrics.areas(scores, "probability").first()
    pr = bayes.binned_area_under_pr(spark, folder).first()["value"]
    auc = bayes.binned_area_under_roc(spark, folder).first()["value"]
    assert pr == pytest.approx(exact["pr"], rel=0.02)
    assert auc == pytest.approx(exact["auc"], rel=0.02)


def test_row_ids_unique(spark, folder):
    rows = ingest.assign_row_id(spark, folder).collect()
    assert len({r["row_id"] for r in rows}) == len(rows) == len({r["line_id"] for r in rows})


def test_report_csv_rows_equal_area_jobs(spark, folder):
    rows = {(r["feature"], r["metric"]): r["values"] for r in bayes.write_report_csv(spark, folder).collect()}
    assert rows[("Term Frequencies", "pr")] == pytest.approx(bayes.area_under_pr(spark, folder).first()["value"], abs=1e-12)
    assert rows[("Term Frequencies", "auc")] == pytest.approx(bayes.area_under_roc(spark, folder).first()["value"], abs=1e-12)
    assert set(rows) == {(f, m) for f in ("Term Frequencies", "TFIDF") for m in ("pr", "auc")}


def test_split_parse_comparison(spark, folder):
    rows = compare.compare_classifiers_split_parse(spark, folder).collect()
    assert len(rows) == 16
    assert all(0.0 <= r["values"] <= 1.0 for r in rows)


def test_running_areas_equal_batch_areas(spark, folder):
    from polarix.operators import metrics

    clean = incoming.stream_ingest_incoming(spark, folder).select("event_id", "label")
    scores = incoming.stream_score_incoming(spark, folder)
    labelled = scores.join(clean, "event_id").where(F.col("label").isNotNull())
    want = metrics.areas(labelled.withColumn("s", metrics.rounded("margin")), "s").first()
    got = {r["metric"]: r for r in incoming.stream_running_areas(spark, folder).collect()}
    assert got["pr"]["value"] == pytest.approx(want["pr"], abs=1e-12)
    assert got["auc"]["value"] == pytest.approx(want["auc"], abs=1e-12)
    assert got["auc"]["docs"] == want["docs"]


def test_random_split_option_keeps_every_document(spark, folder):
    from polarix.operators import corpus as corpus_ops
    from polarix.plans.common import corpus

    train = corpus(spark, folder, splits=("train",))
    parts = corpus_ops.train_validation_split(train, method="random").groupBy("part").count().collect()
    counts = {r["part"]: r["count"] for r in parts}
    assert sum(counts.values()) == train.count()
    assert set(counts) <= {"fit", "validation"}
    with pytest.raises(ValueError):
        corpus_ops.train_validation_split(train, method="other")


def test_rank_by_margin(spark, folder):
    from polarix.operators import features as fx
    from polarix.operators import metrics
    from polarix.plans.common import corpus

    docs = fx.add_filtered(corpus(spark, folder))
    timing = compare.run_cells(spark, docs, cells=[("bayes", "counts")], rank_by="margin")[0]
    want = metrics.areas(bayes.score_naive_bayes_counts(spark, folder), "margin").first()
    assert timing.pr == pytest.approx(want["pr"], abs=1e-12)
    assert timing.auc == pytest.approx(want["auc"], abs=1e-12)
