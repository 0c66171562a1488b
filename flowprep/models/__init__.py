"""Classifiers and anomaly models that train and score on Spark."""
