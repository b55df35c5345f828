"""Batch job entry points.

Every job takes ``(spark, data_dir, settings)``, publishes its tables as a new version of a dataset
named after the job, and returns its main table read back from that version. Each module has a
companion ``_sql`` module of equivalent brute-force DuckDB queries, which the tests use as a
reference on small tables.
"""
