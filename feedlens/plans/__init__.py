"""Batch jobs and reports.

Each one provides a function of DataFrames and a ``(spark, data_dir)`` entry point that runs it on a
directory of input tables. ``sql/`` holds DuckDB SQL equivalents of the exact ones, for the tests.
"""
