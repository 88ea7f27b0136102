"""Tile kernels for sparse unit vectors, and helpers for merging their hits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.arrays import (
    TIE_MARGIN,
    top_k_dense,
    top_k_sparse,
    iter_chunk_slices,
    flatten,
    concat_ranges,
    meets_threshold,
)
from reelwright.functions.columns import to_aliased_columns
from reelwright.functions.numbers import descending_sort_key
from reelwright.operators.ranking import top_per_group
from reelwright.runtime.scratch import materialize
from reelwright.similarity.postings import SparseRows, candidate_pairs

HITS_SCHEMA = "movie_id bigint, neighbour_id bigint, similarity double"
HIT_COLUMNS = ("movie_id", "neighbour_id", "similarity")
BY_SIMILARITY = [descending_sort_key("similarity"), "neighbour_id"]
PAIR_TOTALS_SCHEMA = "n_pairs bigint, total double, lowest double, highest double"

# Number of pairs scored per chunk, chosen so that the scores fit in the CPU cache.
_CHUNK_CELLS = 1 << 18
# With at least this many shared features per pair, scoring all pairs of a large tile is faster than pruning.
_CROWDED_OVERLAP, _LARGE_TILE = 1 / 8, 1 << 20
# Dense multiplication is cheaper for features shared by more than this fraction of a tile's pairs.
_DENSE_SHARE = 1 / 200
_FIRST_PART_ROWS = 2048
_PAGE_POSTINGS = 16

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def best_matches(probes: pa.Table, block: pa.Table, k: int) -> Iterator[dict]:
    """Yield each probe's top ``k`` matches in the block that meet its score threshold (``floor``).

    Posting lists prune the search, unless feature overlap is dense or a threshold admits pairs with no shared feature.
    """
    block = block.sort_by("movie_id")
    probe_ids = np.asarray(probes["movie_id"])
    block_ids = np.asarray(block["movie_id"])
    thresholds, (probe_matrix, block_matrix) = np.asarray(
        probes["floor"]
    ), _to_sparse_rows(probes, block)
    use_postings = thresholds.min() > 0 and not _has_dense_overlap(
        probe_matrix, block_matrix
    )
    hits = (
        [_top_k_by_postings(probes, block, k, thresholds)]
        if use_postings
        else _top_k_by_dot_products(probe_matrix, block_matrix, k, thresholds)
    )
    rows, columns, scores = map(np.concatenate, zip(*hits))
    yield {
        "movie_id": probe_ids[rows],
        "neighbour_id": block_ids[columns],
        "similarity": scores,
    }


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Deduplicate hits from multiple tiles and materialize the top ``k`` per probe."""
    distinct = hits.groupBy("movie_id", "neighbour_id").agg(
        *to_aliased_columns(similarity="max(similarity)")
    )
    return materialize(
        top_per_group(distinct, ["movie_id"], BY_SIMILARITY, k).drop("rank")
    )


def pair_totals(probes: pa.Table, block: pa.Table, threshold: float) -> Iterator[dict]:
    """Yield the count, sum, min and max of similarities that meet a positive threshold, weighting rows by ``copies``."""
    probe_copies = np.asarray(probes["copies"])
    block_copies = np.asarray(block["copies"])
    partial_totals, reducers = [], {
        "n_pairs": sum,
        "total": sum,
        "lowest": min,
        "highest": max,
    }
    for rows, columns, scores in find_similar_pairs(probes, block, threshold):
        partial_totals += aggregate_similarities(
            scores, probe_copies[rows] * block_copies[columns]
        )
    if partial_totals:
        yield {
            name: [reducer(totals[name][0] for totals in partial_totals)]
            for name, reducer in reducers.items()
        }


def find_similar_pairs(
    probes: pa.Table, block: pa.Table, threshold: float
) -> Iterator[ScoredPairs]:
    """Yield batches of (probe rows, block rows, dot products) for pairs that meet a positive threshold."""
    probe_matrix, block_matrix = _to_sparse_rows(probes, block)
    find_candidates = (
        _scored_pairs
        if _has_dense_overlap(probe_matrix, block_matrix)
        else candidate_pairs
    )
    for rows, columns, scores in find_candidates(
        probe_matrix, block_matrix, np.full(probes.num_rows, threshold)
    ):
        is_match = meets_threshold(scores, threshold)
        yield rows[is_match], columns[is_match], scores[is_match]


def aggregate_similarities(scores: np.ndarray, n: np.ndarray) -> Iterator[dict]:
    """Yield one ``PAIR_TOTALS_SCHEMA`` row for scores weighted by pair counts ``n``, or nothing if there are no scores."""
    if len(scores):
        yield {
            "n_pairs": [n.sum()],
            "total": [scores @ n],
            "lowest": [scores.min()],
            "highest": [scores.max()],
        }


def _to_sparse_rows(probes: pa.Table, block: pa.Table) -> tuple[SparseRows, SparseRows]:
    vocabulary = flatten(block["features"])[0].unique()
    return SparseRows(probes, vocabulary), SparseRows(block, vocabulary)


def _has_dense_overlap(asked: SparseRows, held: SparseRows) -> bool:
    n_pairs = asked.n_rows * held.n_rows
    return asked.per_column @ held.per_column >= n_pairs * (
        _CROWDED_OVERLAP if n_pairs > _LARGE_TILE else 1
    )


def _top_k_by_postings(
    probes: pa.Table, block: pa.Table, k: int, floors: np.ndarray
) -> ScoredPairs:
    """Search the block in slices of doubling size, using each probe's k-th best score so far as its next threshold."""
    top_hits, floors, offset = [], floors.copy(), 0
    while offset < block.num_rows:
        block_slice = block.slice(offset, max(offset, _FIRST_PART_ROWS))
        for rows, columns, scores in candidate_pairs(
            *_to_sparse_rows(probes, block_slice), floors
        ):
            top_hits.append(top_k_sparse(rows, columns + offset, scores, k, floors))
        rows, columns, scores = top_k_sparse(
            *map(np.concatenate, zip(*top_hits)), k, floors
        )
        is_kth = np.arange(len(rows)) - rows.searchsorted(rows) == k - 1
        floors[rows[is_kth]] = scores[is_kth]
        top_hits = [(rows, columns, scores)]
        offset = offset + block_slice.num_rows
    return top_hits[0]


def _top_k_by_dot_products(
    asked: SparseRows, held: SparseRows, k: int, floors: np.ndarray
) -> Iterator[ScoredPairs]:
    for chunk, scores in _chunked_dot_products(asked, held):
        rows, columns = _top_k_unordered(scores, k, floors[chunk])
        yield rows + chunk.start, columns, scores[rows, columns]


def _top_k_unordered(
    scores: np.ndarray, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``top_k_dense``, but unordered. Once thresholds rise, few rows exceed ``k`` candidates and need ranking."""
    is_candidate = scores >= floors[:, None] - TIE_MARGIN
    if np.count_nonzero(is_candidate) > 2 * k * len(scores):
        return top_k_dense(scores, k, floors)
    rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    needs_ranking = np.bincount(rows)[rows] > k
    is_accepted = ~needs_ranking & meets_threshold(scores[rows, columns], floors[rows])
    indices_to_rank = rows[needs_ranking], columns[needs_ranking]
    top_rows, top_columns, _ = top_k_sparse(
        *indices_to_rank, scores[indices_to_rank], k, floors
    )
    return np.concatenate([rows[is_accepted], top_rows]), np.concatenate(
        [columns[is_accepted], top_columns]
    )


def _scored_pairs(
    asked: SparseRows, held: SparseRows, floors: np.ndarray
) -> Iterator[ScoredPairs]:
    """Score all pairs and yield those that may meet the probe's threshold."""
    for chunk, scores in _chunked_dot_products(asked, held):
        flat_indices = np.flatnonzero(scores >= floors[chunk, None] - TIE_MARGIN)
        yield flat_indices // held.n_rows + chunk.start, flat_indices % held.n_rows, scores.take(
            flat_indices
        )


def _chunked_dot_products(
    asked: SparseRows, held: SparseRows
) -> Iterator[tuple[slice, np.ndarray]]:
    """Score probe chunks against the whole block: common features by dense multiplication, the rest by posting lists."""
    is_dense = (
        asked.per_column * held.per_column > _DENSE_SHARE * asked.n_rows * held.n_rows
    )
    dense_probes = asked.dense(is_dense)
    dense_block = held.dense(is_dense)

    n_pages = np.where(is_dense, 0, -(-held.per_column // _PAGE_POSTINGS))
    (paged_rows, paged_weights), page_offsets = (
        _posting_pages(held, n_pages),
        np.cumsum(n_pages) - n_pages,
    )

    for chunk in iter_chunk_slices(asked.n_rows, _CHUNK_CELLS // held.n_rows):
        scores = dense_probes[chunk] @ dense_block.T
        entries = slice(asked.starts[chunk.start], asked.starts[chunk.stop])
        page_counts = n_pages[asked.columns[entries]]
        pages = concat_ranges(page_offsets[asked.columns[entries]], page_counts)
        score_indices = paged_rows.take(pages, axis=0).ravel()
        contributions = paged_weights.take(pages, axis=0).ravel()
        score_indices += ((asked.rows[entries] - chunk.start) * held.n_rows).repeat(
            page_counts * _PAGE_POSTINGS
        )
        contributions *= asked.weights[entries].repeat(page_counts * _PAGE_POSTINGS)
        np.add.at(scores.reshape(-1), score_indices, contributions)
        yield chunk, scores


def _posting_pages(
    held: SparseRows, n_pages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each feature's rows and weights into fixed-size pages, which are much faster to copy than single postings.

    A feature's last page is padded with zero weights.
    """
    posting_indices = np.flatnonzero(n_pages[held.columns])
    # NumPy uses radix sort for narrow integer dtypes, which is several times faster.
    by_feature = posting_indices[
        np.argsort(
            held.columns[posting_indices].astype(np.min_scalar_type(len(n_pages))),
            kind="stable",
        )
    ]
    positions = concat_ranges(
        (np.cumsum(n_pages) - n_pages) * _PAGE_POSTINGS, held.per_column * (n_pages > 0)
    )
    rows, weights = (
        np.zeros((n_pages.sum(), _PAGE_POSTINGS), dtype)
        for dtype in (np.int64, np.float64)
    )
    rows.flat[positions], weights.flat[positions] = (
        held.rows[by_feature],
        held.weights[by_feature],
    )
    return rows, weights
