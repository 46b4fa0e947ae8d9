"""Data quality checks for the feeds and warehouse models."""
