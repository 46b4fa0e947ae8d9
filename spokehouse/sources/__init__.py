"""Data sources and sinks: feeds, landing directories, tables and extracts."""
