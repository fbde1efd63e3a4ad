"""Predefined queries. Each takes a SparkSession and a data directory, and runs operators or jobs over entire tables.

Queries expressible in SQL have an equivalent DuckDB query in a ``<NAME>_SQL`` constant, and the tests compare the two.
Queries that write output use a scratch directory; call the underlying job directly to choose the output location.
"""
