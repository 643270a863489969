"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that publish tables also take a `target` directory, which defaults to a new one under the session's shared
directory. The `sql` directory has reference DuckDB SQL for most queries, and the tests check that the results match.
"""
