"""Bike-share trip analytics on Spark: ingestion, fact tables, KPIs, streaming and ML models."""

__version__ = "0.1.0"
