"""The four classifiers, fitted on ``label, features`` rows.

Every scorer returns the input rows plus ``margin`` (where the model has one),
``probability`` (probability of the positive class, good; none for the SVM)
and ``prediction``.  Models and their coefficient tables are model-sized: at
most one value per feature, never per document.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators import forest, svm
from polarix.operators.features import CannotFit

# Settings of the comparison job.
BAYES_SMOOTHING = 1.0
LOGREG_MAX_ITER = 100
LOGREG_REG = 0.2
SVM_REG = 0.1
FOREST_TREES = 100
FOREST_DEPTH = 4
FOREST_BINS = 32
FOREST_SEED = 2018


def class_counts(train: DataFrame, label: str = "label") -> dict[float, int]:
    """Documents per class; a training set must hold both classes."""
    counts = {float(r[label]): int(r["count"]) for r in train.groupBy(label).count().collect()}
    missing = [c for c in (0.0, 1.0) if counts.get(c, 0) == 0]
    if missing:
        raise CannotFit(f"the training set has no document of class {missing}; both classes are needed")
    return counts


def _positive(vector_col: str) -> F.Column:
    return vector_to_array(F.col(vector_col))[1]


# --- naive Bayes -----------------------------------------------------------

def fit_bayes(train: DataFrame, features: str = "features", label: str = "label",
              smoothing: float = BAYES_SMOOTHING, weight: str | None = None) -> NaiveBayesModel:
    """Multinomial naive Bayes with add-``smoothing`` on features and priors.

    log prior_c = ln((n_c + 1) / (N + 2)); theta_cj = ln((S_cj + 1) / (sum_j S_cj + V)).
    One aggregation of feature sums per class.  With a ``weight`` column, each row counts that much in all of them.
    """
    class_counts(train, label)
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol=features, labelCol=label)
    return (nb.setWeightCol(weight) if weight else nb).fit(train)


def bayes_table(spark: SparkSession, model: NaiveBayesModel, index_name: str = "term_index") -> DataFrame:
    """The fitted log probabilities: index, theta_bad, theta_good, log priors on every row."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [
        (j, float(theta[0, j]), float(theta[1, j]), float(pi[0]), float(pi[1]))
        for j in range(theta.shape[1])
    ]
    schema = f"{index_name} int, theta_bad double, theta_good double, log_prior_bad double, log_prior_good double"
    return spark.createDataFrame(rows, schema)


def score_bayes(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """margin = log-odds of good; probability = sigmoid(margin); prediction = margin > 0."""
    raw = vector_to_array(F.col(model.getRawPredictionCol()))
    scored = model.transform(docs).withColumn("margin", raw[1] - raw[0])
    return _margin_outputs(scored, model)


def _margin_outputs(scored: DataFrame, model) -> DataFrame:
    drop = [c for c in (model.getRawPredictionCol(), model.getPredictionCol(), "probability") if c in scored.columns]
    return scored.drop(*drop).withColumns(
        {
            "probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))),
            "prediction": F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
        }
    )


# --- logistic regression ---------------------------------------------------

def fit_logreg(train: DataFrame, features: str = "features", label: str = "label",
               max_iter: int = LOGREG_MAX_ITER, reg: float = LOGREG_REG) -> LogisticRegressionModel:
    """L2-regularised binomial model on standardised features.

    Minimises mean log-loss + (reg / 2) * sum_j (s_j w_j)^2 with an unpenalised
    intercept, s_j the feature's standard deviation.  Each L-BFGS step is one
    distributed gradient aggregation over the cached training rows.
    """
    class_counts(train, label)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, family="binomial", featuresCol=features, labelCol=label)
    return lr.fit(train)


def score_logreg(model: LogisticRegressionModel, docs: DataFrame) -> DataFrame:
    """probability of good and prediction = probability > 0.5."""
    raw = vector_to_array(F.col(model.getRawPredictionCol()))
    scored = model.transform(docs).withColumns(
        {"margin": raw[1], "_p": _positive(model.getProbabilityCol()), "_y": F.col(model.getPredictionCol())}
    )
    scored = scored.drop(model.getRawPredictionCol(), model.getProbabilityCol(), model.getPredictionCol())
    return scored.withColumnsRenamed({"_p": "probability", "_y": "prediction"})


# --- linear SVM ------------------------------------------------------------

def fit_svm(train: DataFrame, features: str = "features", label: str = "label", reg: float = SVM_REG) -> svm.LinearSvm:
    """L2-regularised hinge-loss model: mean hinge + (reg / 2) * sum_j (s_j w_j)^2, at its exact minimum."""
    class_counts(train, label)
    return svm.fit(train, features, label, reg)


def score_svm(model: svm.LinearSvm, docs: DataFrame) -> DataFrame:
    """margin = b + w.x and prediction = margin > 0; there is no probability."""
    return model.margins(docs).withColumn("prediction", F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


# --- random forest ---------------------------------------------------------

def fit_forest(train: DataFrame, features: str = "features", label: str = "label", trees: int = FOREST_TREES,
               depth: int = FOREST_DEPTH, bins: int = FOREST_BINS, seed: int = FOREST_SEED) -> RandomForestClassificationModel:
    """Bagged Gini trees with sqrt(width) candidate features per node.

    Trees grow level by level from per-node histograms aggregated across the
    cluster; the training rows stay where they are.
    """
    class_counts(train, label)
    return forest.fit(train, features, label, trees, depth, bins, seed)


def score_forest(model: RandomForestClassificationModel, docs: DataFrame) -> DataFrame:
    """probability of good = mean of the trees' leaf class distributions."""
    scored = model.transform(docs).withColumns(
        {"_p": _positive(model.getProbabilityCol()), "_y": F.col(model.getPredictionCol())}
    )
    scored = scored.drop(model.getRawPredictionCol(), model.getProbabilityCol(), model.getPredictionCol())
    return scored.withColumnsRenamed({"_p": "probability", "_y": "prediction"})


def linear_table(spark: SparkSession, model, index_name: str) -> DataFrame:
    """Coefficients of a linear model: index, coefficient, intercept on every row."""
    coef = model.coefficients.toArray().tolist()
    b = float(model.intercept)
    rows = [(j, float(w), b) for j, w in enumerate(coef)]
    return spark.createDataFrame(rows, f"{index_name} int, coefficient double, intercept double")


def forest_table(spark: SparkSession, model: RandomForestClassificationModel, names: list[str] | None = None) -> DataFrame:
    """One row per tree: depth, node count, weight, and the feature its root splits on."""
    rows = []
    for i, tree in enumerate(model.trees):
        root = tree._call_java("rootNode")
        feature = None
        if root.getClass().getSimpleName() == "InternalNode":
            feature = int(root.split().featureIndex())
        name = names[feature] if (names is not None and feature is not None) else None
        rows.append((i, int(tree.depth), int(tree.numNodes), float(model.treeWeights[i]), feature, name))
    schema = "tree int, depth int, nodes int, weight double, root_feature int, root_term string"
    return spark.createDataFrame(rows, schema)


def importance_table(spark: SparkSession, model: RandomForestClassificationModel, names: list[str] | None = None) -> DataFrame:
    """Features the forest uses, with their normalised impurity importance."""
    imp = model.featureImportances
    idx = imp.indices.tolist() if hasattr(imp, "indices") else list(range(len(imp)))
    vals = imp.values.tolist() if hasattr(imp, "values") else imp.toArray().tolist()
    rows = [(int(i), names[i] if names else None, float(v)) for i, v in zip(idx, vals) if v != 0]
    return spark.createDataFrame(rows, "feature int, term string, importance double")
