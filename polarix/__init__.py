"""polarix: train and compare binary review-polarity classifiers on Spark.

The library reads raw comma-separated review lines, cleans them into a labelled
corpus, builds vocabulary-count and hashed TF-IDF features, fits logistic
regression, random forest, linear SVM and naive Bayes models with Spark ML, and
reports each combination's precision-recall and ROC areas.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
