"""Operators that turn raw documents, web pages and conversations into training data for language models.

Each operator takes DataFrames or paths. It selects only the columns it needs, so other input columns
can't collide with its own. Each operator module ends with a dataset job that takes ``(spark, data_dir)``.
Nothing else in the library imports this package.
"""
