"""Predefined jobs over a directory of Parquet tables: posts, logs, articles and saved searches.

Each job takes a session and that directory, and returns a DataFrame. Jobs that need an index build
one in a scratch directory. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, and the tests compare their results.
"""
