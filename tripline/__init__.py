"""Tripline: log ingestion, alerting, retention and analysis on Apache Spark."""

__version__ = "0.1.0"
