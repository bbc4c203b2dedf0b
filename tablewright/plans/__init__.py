"""Batch jobs and reports, with one package per domain.

Functions that take ``(spark, data_dir)`` read the source tables in ``data_dir`` and return a
result. Those that need persisted tables build them in a temporary directory. For scheduled runs,
use the underlying job, which takes the target as an argument.

Each package's ``duckdb_sql`` module provides single-node reference queries that the tests compare
with the Spark output.
"""
