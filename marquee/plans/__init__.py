"""End-to-end jobs: each reads a folder of Parquet tables and returns a result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults, so the same
function serves a scheduler, a notebook or a test.
"""
