"""End-to-end jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write tables
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Keyword-only arguments are job options and are also exposed on the command line.

The ``sql`` directory contains equivalent DuckDB queries for most of the jobs.
"""
