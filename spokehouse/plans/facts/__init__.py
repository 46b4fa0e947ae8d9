"""The trip fact table."""
