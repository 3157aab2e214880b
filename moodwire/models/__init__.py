"""Sentiment classifiers: features, training, hyperparameter search, scoring and persistence."""
