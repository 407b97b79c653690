"""DataFrame-to-DataFrame operators: corpus, features, models and metrics."""
