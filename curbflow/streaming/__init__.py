"""Structured Streaming jobs for the live ride feeds and landing folders.

The transformations accept both streaming and batch DataFrames. The ``run_...`` functions connect
them to topics and sinks, and the functions taking ``(spark, data_dir)`` replay a dataset's recorded
messages through the same jobs.
"""
