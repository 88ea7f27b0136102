"""Sparse movie vectors: one row per movie with parallel arrays of ``features`` and ``weights``."""

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns


def build_unit_vectors(entries: DataFrame) -> DataFrame:
    """Aggregate (movie_id, feature, value) rows into L2-normalized sparse vectors, omitting zeros and nulls.

    Features are sorted before their squares are summed, so equal inputs give bit-identical vectors.
    """
    collected_entries = entries.groupBy("movie_id").agg(
        *to_aliased_columns(
            cells="sort_array(collect_list(if(value != 0, struct(feature, value), NULL)))"
        )
    )
    weights_expr = """aggregate(
        cells.value, 0D, (squares, value) -> squares + value * value,
        squares -> transform(cells.value, value -> value / sqrt(squares)))"""
    return collected_entries.selectExpr(
        "movie_id", "cells.feature AS features", f"{weights_expr} AS weights"
    )
