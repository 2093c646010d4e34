"""Predefined queries: each takes a session and a directory of input tables and returns a DataFrame.

Queries that write tables or models do so in a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""
