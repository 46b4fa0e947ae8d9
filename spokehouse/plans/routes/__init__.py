"""Station-to-station route analytics."""
