"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

They apply the library's jobs and operators to the nightly run of 28 February 2026. Queries that
write use a scratch store and read their results back; the input directory is never modified.
The ``.sql`` files hold equivalent DuckDB queries, and the tests compare the results.
"""
