"""Named queries over a data directory.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that also write output
take an ``output_dir``, the root of a ``Store``; without one, output is kept only for the application's lifetime.
The files in ``sql/`` contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
