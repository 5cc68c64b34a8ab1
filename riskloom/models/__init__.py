"""Boosted-tree models on MLlib: settings, training, early stopping, validation and hyperparameter search."""
