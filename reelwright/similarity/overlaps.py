"""Aggregates over all pairs of sparse unit vectors that meet a similarity threshold, for corpora with many shards.

Features are ranked from rare to common, and each pair is counted once, in the posting list of its rarest shared
feature. Its similarity then depends only on the two *suffixes*, the parts of the vectors from that feature on, and
is bounded by the product of their norms. Lists are sorted by descending suffix norm and partitioned into blocks. A
posting therefore searches only blocks of its own list, up to and including its own, that the bound does not prune.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.arrays import TIE_MARGIN, flatten, owners
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.operators.ranking import number_rows
from reelwright.runtime.scratch import materialize
from reelwright.similarity.sparse import (
    PAIR_TOTALS_SCHEMA,
    find_similar_pairs,
    aggregate_similarities,
)
from reelwright.similarity.tiles import meet_unevenly


def indexed_pair_totals(
    vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return partial totals (``PAIR_TOTALS_SCHEMA``) over ordered pairs of materialized vectors, weighted by ``copies``."""
    ranked = _rank_features(vectors)
    postings = _build_postings(ranked, threshold, block_rows)
    entries = postings.join(ranked, "movie_id").selectExpr(
        "place",
        "list",
        "copies",
        "slice(features, 1, n_rarer) AS rarer",
        *(
            f"slice({column}, n_rarer + 1, size({column})) AS {column}"
            for column in ("features", "weights")
        ),
        "block",
    )
    kernel = partial(_tile_pair_totals, threshold=threshold)
    return meet_unevenly(
        _find_candidate_blocks(postings, threshold),
        entries.drop("block"),
        entries,
        kernel,
        PAIR_TOTALS_SCHEMA,
    )


def _rank_features(vectors: DataFrame) -> DataFrame:
    """Replace feature names with frequency ranks, sort each vector rarest first, and materialize the result."""
    exploded = vectors.selectExpr(
        "movie_id",
        "copies",
        "inline(arrays_zip(features, weights)) AS (feature, weight)",
    )
    ranks = number_rows(
        exploded.groupBy("feature").count(), ["count", "feature"], "rank"
    )
    agg_exprs = to_aliased_columns(
        cells="sort_array(collect_list(struct(rank, weight)))"
    )
    ranked = (
        exploded.join(ranks, "feature").groupBy("movie_id", "copies").agg(*agg_exprs)
    )
    return materialize(
        ranked.selectExpr(
            "movie_id", "copies", "cells.rank AS features", "cells.weight AS weights"
        )
    )


def _build_postings(ranked: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Build a posting per suffix whose norm meets the threshold, with its ``list``, global position and ``block``."""
    exploded = ranked.selectExpr(
        "movie_id", "posexplode(arrays_zip(features, weights)) AS (n_rarer, cell)"
    )
    suffix_norm_expr = "sqrt(sum(cell.weights * cell.weights) OVER (PARTITION BY movie_id ORDER BY n_rarer DESC))"
    suffix_norms = exploded.selectExpr(
        "movie_id", "n_rarer", "cell.features AS list", f"{suffix_norm_expr} AS tail"
    )
    postings = number_rows(
        suffix_norms.filter(_bound_predicate("tail", threshold)),
        ["list", "-tail", "movie_id"],
        "place",
    )
    return postings.selectExpr("*", f"place div {block_rows} AS block")


def _find_candidate_blocks(postings: DataFrame, threshold: float) -> DataFrame:
    block_bounds = materialize(
        postings.groupBy("list", "block").agg(*to_aliased_columns(longest="max(tail)"))
    )
    candidates = postings.withColumnRenamed("block", "home").join(block_bounds, "list")
    return candidates.filter(
        f"block <= home AND {_bound_predicate('tail * longest', threshold)}"
    ).select("place", "block")


def _bound_predicate(bound_expr: str, threshold: float) -> str:
    return f"{bound_expr} >= {literal(threshold - TIE_MARGIN)}"


def _tile_pair_totals(
    visitors: pa.Table, block: pa.Table, threshold: float
) -> Iterator[dict]:
    """Yield pair totals for each posting against itself and earlier ones in its list, which count twice by symmetry."""
    block_lists = _split_by_posting_list(block)
    for list_id, probes in _split_by_posting_list(visitors).items():
        candidates = block_lists[list_id]
        probe_positions = np.asarray(probes["place"])
        candidate_positions = np.asarray(candidates["place"])
        probe_copies = np.asarray(probes["copies"])
        candidate_copies = np.asarray(candidates["copies"])
        probe_keys = np.append(
            _pack_rarer_features(probes["rarer"], list_id), np.iinfo(np.int64).max
        )
        for rows, columns, scores in find_similar_pairs(probes, candidates, threshold):
            n_pairs = (
                (1 + np.sign(probe_positions[rows] - candidate_positions[columns]))
                * probe_copies[rows]
                * candidate_copies[columns]
            )
            pair_indices, features = np.divmod(
                _pack_rarer_features(candidates["rarer"].take(columns), list_id),
                list_id + 1,
            )
            lookup_keys = rows[pair_indices] * (list_id + 1) + features
            # Skip pairs that also share a rarer feature; they are counted in that feature's list.
            n_pairs[
                pair_indices[
                    probe_keys[probe_keys.searchsorted(lookup_keys)] == lookup_keys
                ]
            ] = 0
            yield from aggregate_similarities(scores[n_pairs > 0], n_pairs[n_pairs > 0])


def _split_by_posting_list(entries: pa.Table) -> dict[int, pa.Table]:
    entries = entries.sort_by("place")
    list_ids, offsets, sizes = np.unique(
        np.asarray(entries["list"]), return_index=True, return_counts=True
    )
    return dict(zip(list_ids.tolist(), map(entries.slice, offsets, sizes)))


def _pack_rarer_features(rarer_features: pa.ChunkedArray, number: int) -> np.ndarray:
    """Pack the (row, rank) of every feature rarer than posting list ``number`` into ascending integer keys."""
    features, offsets = flatten(rarer_features)
    return owners(offsets) * (number + 1) + np.asarray(features)
