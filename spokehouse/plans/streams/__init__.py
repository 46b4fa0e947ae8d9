"""Streaming backfills over the stored feeds."""
