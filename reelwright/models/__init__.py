"""Recommenders and learned embeddings. All data that scales with user or movie count stays in DataFrames."""
