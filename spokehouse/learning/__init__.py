"""ML models for trip data. Training saves a model to a directory, and scoring loads it from there."""
