"""Taxi-trip loads, metrics and demand reports on Apache Spark."""

__version__ = "0.1.0"
