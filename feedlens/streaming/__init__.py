"""Structured Streaming jobs.

Each job has a ``start_...`` function that takes a stream and an output directory, and a
``(spark, data_dir)`` entry point that runs it to completion on a directory of input tables.
``sql/`` holds equivalent DuckDB queries that the tests use to verify the final results.
"""
