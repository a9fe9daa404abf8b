"""Jobs and queries.

A query is a function that takes a SparkSession and a data directory and returns a DataFrame. If
there is a `.sql` file of the same name next to it, that file holds the equivalent DuckDB query,
and the tests compare their results.
"""
