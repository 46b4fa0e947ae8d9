"""Warehouse loading, model builds, data quality tests and incremental updates."""
