"""Fare, travel time and demand models, fitted to Spark aggregates over all trips."""
