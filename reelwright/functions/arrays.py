"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwright.functions.numbers import COMPARISON_DECIMALS

# Scores within this tolerance may compare as equal.
TIE_MARGIN = 2 * 10.0**-COMPARISON_DECIMALS

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return a column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and zero-based offsets, including the final end offset."""
    column = to_contiguous_array(column)
    offsets = np.asarray(column.offsets)
    return column.flatten(), offsets - offsets[0]


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    ends = np.cumsum(sizes, dtype=np.int64)
    indices = np.repeat(starts + sizes - ends, sizes)
    indices += np.arange(len(indices))
    return indices


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or ``to_blobs`` values to a matrix."""
    column = to_contiguous_array(column)
    if pa.types.is_list(column.type):
        return np.asarray(column.flatten()).reshape(len(column), -1)
    return np.frombuffer(b"".join(np.asarray(column)), np.float32).reshape(
        len(column), -1
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to a list column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to a binary column, which Spark transfers much faster than numeric arrays."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def iter_chunk_slices(n_rows: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``n_rows``, each with at most ``max(1, chunk_size)`` rows."""
    chunk_size = max(1, chunk_size)
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


def add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add in place: like ``matrix[rows] += values``, but duplicate row indices accumulate."""
    width = matrix.shape[1]
    np.add.at(
        matrix.reshape(-1),
        (rows[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    centred = np.tanh(np.multiply(0.5, values, out=out), out=out)
    return np.add(0.5, np.multiply(0.5, centred, out=out), out=out)


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-sum-exp without overflow."""
    row_max = logits.max(axis=1)
    return row_max + np.log(np.exp(logits - row_max[:, None]).sum(axis=1))


def meets_threshold(scores: np.ndarray, threshold: float | np.ndarray) -> np.ndarray:
    """Return the mask ``scores >= threshold``, with both sides rounded to ``COMPARISON_DECIMALS``."""
    return _quantize_scores(scores) >= _quantize_scores(threshold)


def top_k_dense(
    scores: np.ndarray, k: int, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top ``k`` scores per row that meet the row's minimum score.

    Ties are broken by the lowest column index.
    """
    n_rows, n_columns = scores.shape
    # The k-th largest maximum of a few strided column groups is a cheap, tight lower bound on the k-th largest score.
    n_groups = min(8 * k, n_columns)
    group_max = (
        scores[:, : n_columns // n_groups * n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    bounds = (
        np.maximum(min_scores, np.partition(group_max, -k, axis=1)[:, -k])
        if n_groups >= k
        else min_scores
    )
    cutoffs = (bounds - TIE_MARGIN).astype(scores.dtype)
    rows, columns = np.divmod(np.flatnonzero(scores >= cutoffs[:, None]), n_columns)
    return top_k_sparse(rows, columns, scores[rows, columns], k, min_scores)[:2]


def top_k_sparse(
    rows: np.ndarray,
    columns: np.ndarray,
    scores: np.ndarray,
    k: int,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``top_k_dense``, but for sparse (COO) input. Return rows, columns and scores sorted by row and rank."""
    eligible = np.flatnonzero(meets_threshold(scores, min_scores[rows]))
    order = eligible[
        np.lexsort(
            (columns[eligible], -_quantize_scores(scores[eligible]), rows[eligible])
        )
    ]
    top_indices = order[
        np.arange(len(order)) - rows[order].searchsorted(rows[order]) < k
    ]
    return rows[top_indices], columns[top_indices], scores[top_indices]


def _quantize_scores(scores: float | np.ndarray) -> np.ndarray:
    return np.rint(np.asarray(scores, np.float64) * 10.0**COMPARISON_DECIMALS)
