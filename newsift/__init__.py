"""Classify news articles as FAKE or REAL on Spark: prepare, train, evaluate and score."""

__version__ = "0.1.0"
