"""End-to-end jobs for a scheduler to run. Each publishes to a ``Store`` and returns a DataFrame describing the run.

``sql/`` contains DuckDB reference queries that the tests use to verify the jobs' deterministic results.
"""
