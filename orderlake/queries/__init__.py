"""Predefined queries over a data directory that contains the shop's tables as ``NAME.parquet``.

Each query takes a SparkSession and that directory, which it never modifies, and returns a
DataFrame. Queries that run a job write to a new path in the shared scratch directory and return
the job's output.
"""
