"""Structured Streaming jobs that incrementally update tables without dropping late-arriving data."""
