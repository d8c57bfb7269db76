"""End-to-end jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables use a new run directory and never modify the data directory. Each module has a companion
``_sql`` module with equivalent DuckDB queries, which the tests use as reference implementations.
"""
