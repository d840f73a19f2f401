"""Scoring, clustering, recommendation and forecasting on Spark MLlib and SQL aggregates."""
