"""Spark jobs for building, evaluating and monitoring card-fraud classifiers."""

__version__ = "0.1.0"
