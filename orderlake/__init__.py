"""Retail order lakehouse on Apache Spark: medallion tables, quality checks and demand models."""

__version__ = "0.2.0"
