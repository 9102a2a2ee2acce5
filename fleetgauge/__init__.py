"""Spark-based index usage and storage analytics for a fleet of database servers, resilient to server restarts."""

__version__ = "0.1.0"
