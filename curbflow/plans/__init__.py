"""Batch jobs and reports.

Each module defines functions that take DataFrames, paths or table names, followed by entry points
that take ``(spark, data_dir)`` and run on a dataset directory. The matching ``_sql`` module holds
the equivalent DuckDB queries, which the tests use as a reference.
"""
