"""PySpark jobs that turn raw tables and file feeds into analysis-ready data.

``functions`` provides column expressions and ``operators`` provides DataFrame transformations; both
are dataset-agnostic. ``sources`` handles I/O. ``plans`` composes them into batch jobs and reports,
and ``streaming`` into jobs that ingest files from a landing directory.
"""

__version__ = "0.2.0"
