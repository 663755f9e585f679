"""Batch jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Jobs that write tables also take an ``output_dir``. If it is omitted, they write to a temporary directory
under ``spark.checkpoint.dir`` that lasts until the application ends.

Each module has a companion ``_sql`` module with an independent DuckDB SQL reference implementation,
which the tests compare the job results against.
"""
