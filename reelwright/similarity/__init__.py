"""Nearest-neighbour search. Spark groups candidate rows into tiles; NumPy scores them and keeps the top k."""
