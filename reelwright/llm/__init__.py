"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and token output.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory.
"""
