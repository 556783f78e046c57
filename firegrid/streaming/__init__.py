"""Structured Streaming jobs.

Every ``start_*`` function starts a restartable query and returns it. The named queries take
``(spark, data_dir)``, replay the data directory's archived feeds through the same jobs and return
the final result. ``sql/`` defines the expected results in DuckDB SQL.
"""
