"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that persist tables also take a ``work_dir``. Reuse it to resume from earlier runs; if omitted, the job starts
from scratch in the shared directory. Each ``*_sql`` module holds DuckDB SQL reference queries that the tests compare
against the corresponding module's results.
"""
