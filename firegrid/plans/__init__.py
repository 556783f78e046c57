"""Batch jobs and reports.

Each module contains up to three kinds of function: DataFrame transformations, jobs that take input
and output locations, and named queries that take ``(spark, data_dir)`` and run a transformation or
job on the tables in a data directory. ``sql/`` has DuckDB SQL equivalents of the exact queries.
"""
