"""Structured Streaming jobs that ingest files from a landing directory.

Each job takes a stream from :mod:`~tablewright.streaming.landing` and a ``target`` directory for
its tables and checkpoint, and returns the started query. The query triggers every minute or, with
``drain``, runs until all available files are processed. Restarting on the same target resumes
without data loss or duplicates. No job uses a watermark, so late data is never dropped.
Malformed records are quarantined with their source file and raw text, and don't fail the query.
"""
