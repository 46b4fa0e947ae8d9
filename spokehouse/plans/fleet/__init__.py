"""Bike fleet analysis."""
