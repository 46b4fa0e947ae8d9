"""Ingestion of source files into raw rows, and staging of raw rows as trips."""
