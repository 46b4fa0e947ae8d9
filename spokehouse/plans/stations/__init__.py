"""The station dimension and related tables."""
