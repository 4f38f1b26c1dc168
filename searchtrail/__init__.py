"""Ingestion, export, reporting and machine learning for a film site's search log, built on Apache Spark."""

__version__ = "0.1.0"
