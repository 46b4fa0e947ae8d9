"""Ridership and trip duration analytics."""
