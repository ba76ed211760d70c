"""Predefined queries: each takes a SparkSession and the folder of a `Dataset`, and returns a DataFrame.

Queries that run a job write to a temporary store and return the output read back from it. Where a query can be
expressed in SQL, an equivalent DuckDB query is defined next to it; the tests compare the two results.
"""
