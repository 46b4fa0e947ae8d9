"""Station-level and citywide demand analysis."""
