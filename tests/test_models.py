"""Classifier fits checked against closed forms, objectives and determinism."""

import math
import os
import pickle
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
import pytest
from pyspark.ml.linalg import Vectors

from polarix.operators import forest, models, svm
from polarix.plans.common import COUNTS, TFIDF, Featurizer, documents, only, spread


@pytest.fixture(scope="module")
def bayes_train(spark):
    rows = [(1.0, Vectors.dense([2, 0, 1])), (1.0, Vectors.dense([1, 0, 0])), (0.0, Vectors.dense([0, 2, 1]))]
    return spark.createDataFrame(rows, ["label", "features"])


def test_bayes_closed_form(spark, bayes_train):
    model = models.fit_bayes(bayes_train)
    table = models.bayes_table(spark, model).orderBy("term_index").collect()
    assert math.exp(table[0]["log_prior_bad"]) == pytest.approx(0.4)
    assert math.exp(table[0]["log_prior_good"]) == pytest.approx(0.6)
    assert [math.exp(r["theta_bad"]) for r in table] == pytest.approx([1 / 6, 3 / 6, 2 / 6])
    assert [math.exp(r["theta_good"]) for r in table] == pytest.approx([4 / 7, 1 / 7, 2 / 7])
    test = spark.createDataFrame([(1, Vectors.dense([1, 1, 0])), (2, Vectors.dense([200, 0, 0])),
                                  (3, Vectors.dense([300, 0, 0]))], ["doc_id", "features"])
    scored = {r["doc_id"]: r for r in models.score_bayes(model, test).collect()}
    assert scored[1]["probability"] == pytest.approx(0.595041, abs=1e-6)
    assert scored[2]["probability"] == 1.0 and scored[3]["probability"] == 1.0
    assert scored[3]["margin"] > scored[2]["margin"]
    assert scored[1]["prediction"] == 1.0


def test_single_class_training_is_an_error(spark):
    df = spark.createDataFrame([(1.0, Vectors.dense([1, 0]))], ["label", "features"])
    with pytest.raises(ValueError):
        models.fit_bayes(df)


def synthetic(spark, n=400, width=6, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.poisson(1.0, size=(n, width)).astype(float)
    w = np.array([1.5, -1.0, 0.5, 0.0, 0.0, -0.5])
    p = 1 / (1 + np.exp(-(X @ w - 0.5)))
    y = (rng.random(n) < p).astype(float)
    X[:, 4] = 2.0  # a constant feature: zero variance, zero coefficient
    rows = [(float(y[i]), Vectors.dense(X[i])) for i in range(n)]
    return spark.createDataFrame(rows, ["label", "features"]), X, y


def objective_logreg(X, y, w, b, reg):
    s = X.std(axis=0, ddof=1)
    z = X @ w + b
    loss = np.mean(np.logaddexp(0, z) - y * z)
    return loss + reg / 2 * np.sum((s * w) ** 2)


def test_logreg_reaches_the_minimum(spark):
    df, X, y = synthetic(spark)
    model = models.fit_logreg(df, reg=0.2)
    w, b = model.coefficients.toArray(), model.intercept
    assert w[4] == 0.0
    best = objective_logreg(X, y, w, b, 0.2)
    s = X.std(axis=0, ddof=1)
    z = X @ w + b
    grad_w = X.T @ (1 / (1 + np.exp(-z)) - y) / len(y) + 0.2 * s ** 2 * w
    grad_b = np.mean(1 / (1 + np.exp(-z)) - y)
    assert np.max(np.abs(grad_w[s > 0])) < 1e-4 and abs(grad_b) < 1e-4
    rng = np.random.default_rng(0)
    for _ in range(20):
        dw = rng.normal(0, 1e-2, size=w.shape) * (s > 0)
        assert objective_logreg(X, y, w + dw, b + rng.normal(0, 1e-2), 0.2) >= best - 1e-12


def objective_svm(X, y, w, b, reg):
    s = X.std(axis=0, ddof=1)
    margin = (2 * y - 1) * (X @ w + b)
    return np.mean(np.maximum(0, 1 - margin)) + reg / 2 * np.sum((s * w) ** 2)


def test_svm_near_the_minimum(spark):
    df, X, y = synthetic(spark)
    model = models.fit_svm(df, reg=0.1)
    w, b = model.coefficients.toArray(), model.intercept
    best = objective_svm(X, y, w, b, 0.1)
    s = X.std(axis=0, ddof=1)
    rng = np.random.default_rng(1)
    worse = [objective_svm(X, y, w + rng.normal(0, 5e-2, size=w.shape) * (s > 0), b, 0.1) for _ in range(50)]
    assert min(worse) >= best * 0.99
    test = spark.createDataFrame([(1, Vectors.dense(X[0]))], ["doc_id", "features"])
    row = models.score_svm(model, test).first()
    assert row["margin"] == pytest.approx(float(X[0] @ w + b))
    assert row["prediction"] == (1.0 if row["margin"] > 0 else 0.0)


def test_forest_shape_and_determinism(spark):
    df, X, y = synthetic(spark)
    a = models.fit_forest(df, trees=10, depth=3)
    b = models.fit_forest(df, trees=10, depth=3)
    assert len(a.trees) == 10 and max(t.depth for t in a.trees) <= 3
    assert a.toDebugString.split("\n", 1)[1] == b.toDebugString.split("\n", 1)[1]
    scored = models.score_forest(a, df).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)


def test_forest_separates_separable_data(spark):
    rows = [(float(i % 2), Vectors.dense([float(i % 2) * 3 + 1, 1.0])) for i in range(200)]
    df = spark.createDataFrame(rows, ["label", "features"])
    model = models.fit_forest(df, trees=5, depth=2)
    scored = models.score_forest(model, df).collect()
    assert all(r["prediction"] == r["label"] for r in scored)


def exact_minimum(X, side, margins, reg):
    """Weights and intercept at the exact minimum, by an active-set method from margins near it.

    The multipliers of the documents on the margin solve a linear system.  That all multipliers lie between
    0 and 1, and that the other documents keep their side of the margin, proves the minimum.
    """
    n, slack = len(side), 1 - side * margins
    on, inside = abs(slack) < 1e-4, slack >= 1e-4
    pull = (X @ X.T) * side / (reg * n)
    for _ in range(20):
        m = on.sum()
        system = np.zeros((m + 1, m + 1))
        system[:m, :m], system[:m, m], system[m, :m] = pull[np.ix_(on, on)], 1, side[on]
        known = np.append(side[on] - pull[np.ix_(on, inside)].sum(axis=1), -side[inside].sum())
        solved = np.linalg.lstsq(system, known, rcond=None)[0]
        multipliers = inside.astype(float)
        multipliers[on] = solved[:m]
        slack = 1 - side * (pull @ multipliers + solved[m])
        low, high = multipliers < -1e-9, multipliers > 1 + 1e-9
        crossed = (~on & inside & (slack < -1e-9)) | (~on & ~inside & (slack > 1e-9))
        if not (low | high | crossed).any():
            return (multipliers * side) @ X / (reg * n), solved[m]
        on, inside = (on & ~low & ~high) | crossed, (inside & ~crossed) | high
    raise AssertionError("no exact minimum found")


@pytest.mark.parametrize("kind", [COUNTS, TFIDF])
def test_svm_test_margins_match_the_exact_minimum(spark, data_dir, kind):
    docs = documents(spark, os.path.join(data_dir, "sf0.01")).select("doc_id", "split", "label", "filtered").persist()
    features = Featurizer(kind, only(docs, "train"))
    train, test = (features.transform(only(docs, s)).select("label", "features").persist() for s in ("train", "test"))
    model = models.fit_svm(train)
    X, T = (np.array([r["features"].toArray() for r in part.select("features").collect()]) for part in (train, test))
    side = 2 * np.array([r["label"] for r in train.select("label").collect()]) - 1
    spread = X.std(axis=0, ddof=1)
    scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0)
    weights, intercept = exact_minimum(X * scale, side, X @ model.coefficients.toArray() + model.intercept, models.SVM_REG)
    exact = T @ (weights * scale) + intercept
    found = np.array([r["margin"] for r in models.score_svm(model, test).select("margin").collect()])
    for df in (docs, train, test):
        df.unpersist()
    off = abs(found - exact) > 0.01 * abs(exact)
    assert not off.any(), (found[off], exact[off])


def test_svm_is_the_same_from_one_block_and_from_many(spark):
    df, X, y = synthetic(spark)
    one = svm.fit(df, "features", "label", 0.1)
    many = svm.fit(df, "features", "label", 0.1, entries_per_task=700)
    assert np.allclose(one.coefficients.toArray(), many.coefficients.toArray(), atol=1e-4)
    assert one.intercept == pytest.approx(many.intercept, abs=1e-4)
    assert one.coefficients[4] == 0.0


def test_svm_takes_no_job_for_each_gradient_step(spark, monkeypatch):
    """Conjugate gradients run in one task over the documents near the bend, not as one job a step.  Made-up counts, random labels."""
    rng = np.random.default_rng(5)
    rows = [(float(rng.random() < 0.5), Vectors.dense(x)) for x in rng.poisson(0.5, size=(1500, 60)).astype(float)]
    df = spark.createDataFrame(rows, ["label", "features"])
    steps, whole = [], svm.ManyBlocks.sum
    monkeypatch.setattr(svm.ManyBlocks, "sum", lambda self, step, *args: steps.append(step.__name__) or whole(self, step, *args))
    many = svm.fit(df, "features", "label", 0.1, entries_per_task=30_000)
    assert steps.count("pull") > steps.count("bend")
    one = svm.fit(df, "features", "label", 0.1)
    assert np.allclose(one.coefficients.toArray(), many.coefficients.toArray(), atol=1e-4)


def test_svm_blocks_hold_each_entry_once():
    """Every step reads the blocks anew, so their size sets its time."""
    lengths = np.full(1000, 50)
    indices = np.tile(np.arange(50, dtype=np.int32), 1000)
    block = svm.Block(lengths, indices, np.ones(50_000), np.ones(1000), 60)
    assert len(pickle.dumps(block)) < 16 * 50_000
    assert block.total(np.full(1000, 2.0)).tolist() == [2000.0] * 50 + [0.0] * 10 + [2000.0]


def test_svm_sums_take_little_memory_besides_the_block():
    """Arrays as long as the block's entries would leave the processor's cache at every step.  Made-up vectors, some empty."""
    rng = np.random.default_rng(7)
    lengths = rng.integers(0, 60, 50_000)
    indices, values = rng.integers(0, 300, lengths.sum(), dtype=np.int32), rng.random(lengths.sum())
    block = svm.Block(lengths, indices, values, np.ones(50_000), 300)
    weights, each, row = rng.random(301), rng.random(50_000), np.repeat(np.arange(50_000), lengths)
    tracemalloc.start()
    times, total = block.times(weights), block.total(each)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < values.nbytes / 2
    assert np.allclose(times, weights[-1] + np.bincount(row, values * weights[indices], 50_000))
    assert np.allclose(total, [*np.bincount(indices, values * each[row], 300), each.sum()])


def test_forest_is_the_same_from_two_layouts(spark):
    _, X, y = synthetic(spark)
    rows = [(i, float(y[i]), Vectors.dense(X[i])) for i in range(len(y))]
    forests = []
    for layout in (rows, rows[::-1]):
        df = spark.createDataFrame(layout, ["doc_id", "label", "features"]).repartition(1 + len(forests) * 6)
        forests.append(models.fit_forest(spread(df, len(y)), trees=10, depth=3))
    a, b = (f.toDebugString.split("\n", 1)[1] for f in forests)
    assert a == b


def sparse_block(X, y, ranges):
    rows, columns = np.nonzero(X)
    return forest.Block(0, y, np.bincount(rows, minlength=len(X)), columns, X[rows, columns], ranges)


def test_forest_blocks_hold_stored_entries_only():
    """A wide vector with few entries must not take a number for every feature: levels read the blocks anew."""
    X = np.zeros((500, 20_000))
    X[np.arange(500), np.arange(500) % 40] = 1.0
    ranges = forest.Ranges([np.array([0.5])] * 20_000)
    assert len(pickle.dumps(sparse_block(X, np.arange(500) % 2, ranges))) < 500 * 20_000 / 10


def test_forest_splits_are_the_best_ones():
    """Every node's split has the largest fall in impurity of all features and bounds.  Made-up values, some negative."""
    rng = np.random.default_rng(3)
    X = rng.integers(-2, 5, size=(400, 6)) * (rng.random((400, 6)) < 0.5) * 1.0
    y = (X[:, 1] - X[:, 4] + rng.normal(size=400) > 0).astype(int)
    values = [np.unique(x) for x in X.T]
    ranges = forest.Ranges([(v[1:] + v[:-1]) / 2 for v in values])
    growth, block = forest.Growth(ranges, 1, 7), sparse_block(X, y, ranges)
    weight, splits, members = block.sample(7, 0), {}, {1: np.ones(400, dtype=bool)}
    for nodes in ([1], [2, 3], [4, 5, 6, 7]):
        totals, found = growth.best(0, nodes, block.count(growth, 0, splits, nodes))
        for node, total in zip(nodes, totals):
            inside = members[node]
            classes = lambda chosen: np.bincount(y[chosen], weight[chosen], 2)
            assert total.tolist() == classes(inside).tolist()
            gains = {}
            for feature in range(6):
                for place, bound in enumerate(ranges.bounds[ranges.first[feature] :][: ranges.count[feature] - 1]):
                    sides = [classes(inside & (X[:, feature] <= bound)), classes(inside & (X[:, feature] > bound))]
                    if all(side.any() for side in sides):
                        gains[feature, place] = forest.gini(total) - sum(s.sum() / total.sum() * forest.gini(s) for s in sides)
            split = found[node]
            assert split.gain == pytest.approx(max(gains.values())) == pytest.approx(gains[split.feature, split.place])
            right = X[:, split.feature] > ranges.bounds[ranges.first[split.feature] + split.place]
            members |= {2 * node: inside & ~right, 2 * node + 1: inside & right}
        splits |= found


def test_forest_of_empty_vectors_answers_with_the_larger_class(spark):
    rows = [(float(i % 3 > 0), Vectors.sparse(4, [], [])) for i in range(90)]
    df = spark.createDataFrame(rows, ["label", "features"])
    model = models.fit_forest(df, trees=3, depth=2)
    assert model.totalNumNodes == 3
    assert {r["prediction"] for r in models.score_forest(model, df).collect()} == {1.0}
