"""Diagnostics for learned embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.arrays import to_matrix
from reelwright.functions.columns import to_aliased_columns

# Minimum absolute correlation at which two dimensions are considered redundant.
REDUNDANT_CORRELATION = 0.9

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def dimension_correlations(
    vectors: DataFrame, threshold: float = REDUNDANT_CORRELATION
) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of ``vector`` dimensions; null if either is constant.

    Each task pre-aggregates its rows into one matrix of sums, so shuffle size is independent of the vector count.
    """
    schema = ", ".join(
        [
            "dimension_a int",
            "dimension_b int",
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    sums = (
        vectors.select("vector")
        .mapInArrow(_partial_sums, schema)
        .groupBy("dimension_a", "dimension_b")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in _SUM_COLUMNS}))
    )
    sq_dev_a, sq_dev_b = (
        f"(sum_{side}{side} - sum_{side} * sum_{side} / n)" for side in "ab"
    )
    has_variance = f"{sq_dev_a} > 1e-12 * sum_aa AND {sq_dev_b} > 1e-12 * sum_bb"
    correlation = f"greatest(-1D, least(1D, (sum_ab - sum_a * sum_b / n) / sqrt({sq_dev_a} * {sq_dev_b})))"
    return sums.selectExpr(
        "dimension_a",
        "dimension_b",
        "bigint(n) AS n_vectors",
        f"if({has_variance}, {correlation}, NULL) AS correlation",
    ).selectExpr(
        "*",
        f"(dimension_a != dimension_b AND abs(correlation) >= {threshold}D) IS TRUE AS is_redundant",
    )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums, products = 0, 0, 0
    for batch in batches:
        matrix = to_matrix(batch["vector"]).astype(np.float64)
        n = n + len(matrix)
        sums = sums + matrix.sum(axis=0)
        products = products + matrix.T @ matrix
    if n:
        a, b = np.indices(products.shape, np.int32).reshape(2, -1)
        columns = [
            a,
            b,
            np.full(len(a), float(n)),
            sums[a],
            sums[b],
            products[a, a],
            products[b, b],
            products[a, b],
        ]
        yield pa.record_batch(
            columns, names=["dimension_a", "dimension_b", *_SUM_COLUMNS]
        )
