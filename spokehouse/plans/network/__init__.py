"""Graph analysis of the station network."""
