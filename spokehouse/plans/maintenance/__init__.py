"""Incremental updates and table maintenance."""
