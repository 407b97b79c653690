"""The report sink and the comparison job."""

import os

import pytest

from polarix.plans import bayes, compare
from polarix.sources.workspace import new_folder

ROWS = [("Naive Bayes", "TFIDF", "pr", 0.123456789012345, 0), ("Naive Bayes", "TFIDF", "auc", 1.0, 3)]


@pytest.fixture(scope="module")
def report(spark, data_dir):
    return compare.compare_classifiers(spark, os.path.join(data_dir, "sf0.001")).collect()


def test_comparison_report_layout(report):
    keys = [(r["model"], r["feature"], r["metric"]) for r in report]
    want = [(m, f, k) for m, _, _ in compare.MODELS for f, _ in compare.FEATURES for k in ("pr", "auc")]
    assert keys == want
    for r in report:
        assert 0.0 <= r["values"] <= 1.0
        assert r["runtimes"] >= 0
    by_cell = {}
    for r in report:
        by_cell.setdefault((r["model"], r["feature"]), set()).add(r["runtimes"])
    assert all(len(v) == 1 for v in by_cell.values())


def test_comparison_bayes_rows_follow_the_closed_form(spark, data_dir, report):
    from polarix.operators import metrics

    folder = os.path.join(data_dir, "sf0.001")
    scores = bayes.score_naive_bayes_counts(spark, folder)
    pr, auc, _, _ = metrics.area_values(scores, "probability")
    got = {r["metric"]: r["values"] for r in report if r["model"] == "Naive Bayes" and r["feature"] == "Term Frequencies"}
    assert got["pr"] == pytest.approx(pr, abs=1e-9)
    assert got["auc"] == pytest.approx(auc, abs=1e-9)


def test_comparison_refuses_existing_output(spark, data_dir):
    out = new_folder(spark, "exists")
    os.makedirs(out)
    from polarix.plans.common import labelled_lines

    with pytest.raises(FileExistsError):
        compare.compare_lines(spark, labelled_lines(spark, os.path.join(data_dir, "sf0.001")), out)
