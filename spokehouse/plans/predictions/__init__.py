"""Machine learning model training and scoring."""
