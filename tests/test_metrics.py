"""Exact and binned areas against hand-computed values and a brute-force pair count."""

import random

import pytest


from polarix.operators import metrics

MIXED = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.6, 1.0), (0.4, 0.0), (0.2, 0.0)]
START_AT_HALF = [(0.9, 1.0), (0.9, 0.0), (0.5, 1.0), (0.1, 0.0)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "score double, label double")


@pytest.mark.parametrize("ranges", [1, 3, None])
@pytest.mark.parametrize(
    "rows,pr,auc",
    [(MIXED, 0.847222, 0.833333), (START_AT_HALF, 0.541667, 0.625), ([(0.3, 1.0), (0.2, 1.0)], 1.0, 1.0),
     ([(0.3, 0.0), (0.2, 0.0)], 0.0, 0.0)],
)
def test_exact_areas(spark, rows, pr, auc, ranges):
    out = metrics.areas(frame(spark, rows), "score", ranges=ranges).first()
    assert out["pr"] == pytest.approx(pr, abs=1e-6)
    assert out["auc"] == pytest.approx(auc, abs=1e-6)
    assert out["docs"] == len(rows)
    assert out["positives"] == sum(1 for _, y in rows if y == 1.0)


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y != 1.0]
    good = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return good / (len(pos) * len(neg))


def brute_pr(rows):
    pts = sorted({s for s, _ in rows}, reverse=True)
    P = sum(1 for _, y in rows if y == 1.0)
    area, prev_r, prev_p = 0.0, 0.0, None
    for t in pts:
        tp = sum(1 for s, y in rows if s >= t and y == 1.0)
        fp = sum(1 for s, y in rows if s >= t and y != 1.0)
        r, p = tp / P, tp / (tp + fp)
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area


def test_areas_match_brute_force_with_many_ranges(spark):
    rng = random.Random(7)
    rows = [(round(rng.gauss(0.3 if y else 0.0, 1.0), 2), float(y)) for y in (rng.random() < 0.4 for _ in range(3000))]
    # One hot score shared by a third of the rows.
    rows += [(0.5, float(i % 3 == 0)) for i in range(1500)]
    out = metrics.areas(frame(spark, rows), "score", ranges=16).first()
    assert out["auc"] == pytest.approx(brute_auc(rows), abs=1e-9)
    assert out["pr"] == pytest.approx(brute_pr(rows), abs=1e-9)


def test_areas_by_key_keeps_null_key(spark):
    rows = [("a", s, y) for s, y in MIXED] + [(None, s, y) for s, y in START_AT_HALF] + [("b", 0.1, 1.0)]
    df = spark.createDataFrame(rows, "k string, score double, label double")
    out = {r["k"]: (round(r["pr"], 6), round(r["auc"], 6), r["docs"]) for r in metrics.areas(df, "score", keys=("k",), ranges=2).collect()}
    assert out == {"a": (0.847222, 0.833333, 6), None: (0.541667, 0.625, 4), "b": (1.0, 1.0, 1)}


def test_curve_points(spark):
    roc = {r["threshold"]: (r["tp"], r["fp"], r["tpr"], r["fpr"]) for r in metrics.roc_points(frame(spark, MIXED), "score").collect()}
    assert roc[0.8] == (2, 1, pytest.approx(2 / 3), pytest.approx(1 / 3))
    assert len(roc) == 5
    pr = {r["threshold"]: (r["recall"], r["precision"]) for r in metrics.pr_points(frame(spark, MIXED), "score").collect()}
    assert pr[0.6] == (pytest.approx(1.0), pytest.approx(0.75))


def test_binned_areas_close_to_exact(spark):
    rng = random.Random(11)
    rows = [(rng.random() + (0.3 if y else 0.0), float(y)) for y in (rng.random() < 0.5 for _ in range(5000))]
    df = frame(spark, rows)
    exact = metrics.areas(df, "score").first()
    binned = metrics.binned_areas(df, "score", num_bins=100).first()
    assert binned["auc"] == pytest.approx(exact["auc"], rel=0.02)
    assert binned["pr"] == pytest.approx(exact["pr"], rel=0.02)


def test_binned_single_class(spark):
    assert metrics.binned_areas(frame(spark, [(0.1, 0.0), (0.2, 0.0)]), "score").first()["pr"] == 0.0
    assert metrics.binned_areas(frame(spark, [(0.1, 1.0), (0.2, 1.0)]), "score").first()["auc"] == 1.0


def test_rounded_scores_tie(spark):
    df = spark.createDataFrame([(0.1234564, 1.0), (0.1234561, 0.0)], "m double, label double")
    out = metrics.areas(df.withColumn("s", metrics.rounded("m")), "s").first()
    assert out["auc"] == pytest.approx(0.5)


def test_areas_with_ranges_chosen_from_the_point_count(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(round(rng.gauss(0.5 if y else 0.0, 1.0), 3), float(y)) for y in (rng.random() < 0.5 for _ in range(4000))]
    monkeypatch.setattr(metrics, "POINTS_PER_RANGE", 500)
    out = metrics.areas(frame(spark, rows), "score").first()
    assert out["auc"] == pytest.approx(brute_auc(rows), abs=1e-9)
    assert out["pr"] == pytest.approx(brute_pr(rows), abs=1e-9)


def test_no_documents_give_zeros(spark):
    none = spark.createDataFrame([], "label double, score double")
    assert metrics.areas(none, "score").first().asDict() == {"pr": 0.0, "auc": 0.0, "docs": 0, "positives": 0}
    assert metrics.area_values(none, "score") == (0.0, 0.0, 0, 0)
