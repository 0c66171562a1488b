"""Prepare, model, score and evaluate labelled network flows on Spark."""

__version__ = "0.1.0"
