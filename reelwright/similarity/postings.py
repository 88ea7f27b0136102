"""Candidate generation for pairs of sparse vectors that meet a positive threshold, without scoring all pairs.

Candidates come from a tile's posting lists, so pairs with no shared feature are never considered. Features are
ordered from common to rare, and a vector's *prefix norm* at a feature is its norm up to and including it. By
Cauchy-Schwarz, the partial dot product up to a feature is bounded by the product of the two prefix norms. Lists
are sorted by descending prefix norm and scanned only while that product exceeds a slack. Pairs whose partial
score is below the threshold by more than the slack are pruned, and only the rest are scored in full.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.functions.arrays import (
    TIE_MARGIN,
    iter_chunk_slices,
    flatten,
    owners,
    concat_ranges,
)

# Maximum fraction of the threshold that unscanned postings may contribute.
_SLACK = 0.2
_ACCUMULATOR_CELLS = 1 << 18


class SparseRows:
    """A row-major sparse matrix of vectors, restricted to the ``known`` feature vocabulary."""

    def __init__(self, vectors: pa.Table | pa.RecordBatch, known: pa.Array):
        features, offsets = flatten(vectors["features"])
        columns = np.asarray(pc.index_in(features, known).fill_null(-1))
        is_known = columns >= 0
        self.n_rows = vectors.num_rows
        self.rows = owners(offsets)[is_known]
        self.columns = columns[is_known].astype(np.int64)
        self.weights = np.asarray(flatten(vectors["weights"])[0])[is_known]
        self.starts = self.rows.searchsorted(np.arange(self.n_rows + 1))
        self.per_column = np.bincount(self.columns, minlength=len(known))

    def dense(self, column_mask: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the columns selected by ``column_mask``."""
        matrix = np.zeros((self.n_rows, column_mask.sum()))
        is_selected = column_mask[self.columns]
        matrix[
            self.rows[is_selected],
            np.cumsum(column_mask)[self.columns[is_selected]] - 1,
        ] = self.weights[is_selected]
        return matrix

    def tails(self, column_ranks: np.ndarray) -> np.ndarray:
        """Return each entry's prefix norm in ``column_ranks`` order, slightly overestimated to allow for rounding."""
        order = np.argsort(self.rows * len(column_ranks) + column_ranks[self.columns])
        prefix_norms = np.empty(len(self.rows))
        cumulative_squares = np.concatenate(([0], np.cumsum(self.weights[order] ** 2)))
        prefix_norms[order] = np.sqrt(
            cumulative_squares[1:] - cumulative_squares[self.starts[self.rows]] + 1e-9
        )
        return prefix_norms


def candidate_pairs(
    asked: SparseRows, held: SparseRows, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (probe rows, corpus rows, exact dot products) for unit vector pairs that may meet the probe's threshold."""
    n_columns = len(held.per_column)
    column_ranks = np.argsort(np.argsort(-held.per_column, kind="stable"))
    # Prefix norms lie between 0 and about 1, so this key sorts by column and then by descending norm.
    sort_keys = 4 * held.columns - held.tails(column_ranks)
    order = np.argsort(sort_keys)
    posting_rows = held.rows[order]
    posting_weights = held.weights[order]
    list_offsets = (np.cumsum(held.per_column) - held.per_column)[asked.columns]
    min_norms = np.minimum(_SLACK * floors[asked.rows] / asked.tails(column_ranks), 2)
    scan_lengths = (
        sort_keys[order].searchsorted(4 * asked.columns - min_norms, "right")
        - list_offsets
    )

    chunk_size = max(1, _ACCUMULATOR_CELLS // max(held.n_rows, n_columns))
    partial_scores = np.zeros(chunk_size * held.n_rows)
    probe_weights = np.zeros(chunk_size * n_columns)
    for chunk in iter_chunk_slices(asked.n_rows, chunk_size):
        entries = slice(asked.starts[chunk.start], asked.starts[chunk.stop])
        probe_rows = asked.rows[entries] - chunk.start
        n_scanned = scan_lengths[entries]
        posting_indices = concat_ranges(list_offsets[entries], n_scanned)
        score_indices = posting_rows.take(posting_indices)
        contributions = posting_weights.take(posting_indices)
        score_indices += (probe_rows * held.n_rows).repeat(n_scanned)
        contributions *= asked.weights[entries].repeat(n_scanned)
        np.add.at(partial_scores, score_indices, contributions)
        cutoffs = (1 - _SLACK) * floors[chunk] - TIE_MARGIN
        pair_indices = np.sort(
            score_indices[partial_scores.take(score_indices) >= cutoffs.min()]
        )
        is_candidate = (np.diff(pair_indices, prepend=-1) > 0) & (
            partial_scores[pair_indices] >= cutoffs[pair_indices // held.n_rows]
        )
        rows, columns = np.divmod(pair_indices[is_candidate], held.n_rows)
        partial_scores[score_indices] = 0

        probe_indices = probe_rows * n_columns + asked.columns[entries]
        probe_weights[probe_indices] = asked.weights[entries]
        sizes = held.starts[columns + 1] - held.starts[columns]
        corpus_indices = concat_ranges(held.starts[columns], sizes)
        products = (
            probe_weights[
                (rows * n_columns).repeat(sizes) + held.columns[corpus_indices]
            ]
            * held.weights[corpus_indices]
        )
        probe_weights[probe_indices] = 0
        yield rows + chunk.start, columns, np.add.reduceat(
            products, np.cumsum(sizes) - sizes
        )
