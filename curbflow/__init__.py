"""Spark jobs that load, validate, stream and analyse taxi and for-hire trip records."""

__version__ = "0.1.0"
