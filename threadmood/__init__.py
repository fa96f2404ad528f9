"""Sentiment analysis of forum comments on Spark: ingest, clean, train, score and report."""

__version__ = "0.1.0"
