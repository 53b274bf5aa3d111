"""Demand models. Aggregation runs in Spark; only fixed-size summaries reach the driver."""
