"""Readers and writers: CSV files, catalog tables, versioned tables, topics and SQL databases."""
