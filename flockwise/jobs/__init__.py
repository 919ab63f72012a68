"""Built-in jobs that run on a directory of Parquet tables (see :mod:`flockwise.sources.dataset`).

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs only select inputs and
parameters, delegating to operators and workflows that run on any table. Where a job can be expressed in plain
SQL, the matching ``*_sql`` module provides a DuckDB reference query that the tests compare against.
"""
