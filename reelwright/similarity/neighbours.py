"""Nearest-neighbour search for movies by cosine similarity of sparse unit vectors.

Results have one row per ``movie_id`` and ``neighbour_id`` with their ``similarity`` and its ``rank``.
Ties go to the smaller id.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.functions.numbers import COMPARISON_DECIMALS, ratio
from reelwright.operators.frames import with_totals
from reelwright.operators.ranking import top_per_group
from reelwright.runtime.scratch import materialize
from reelwright.similarity.index import indexed_search
from reelwright.similarity.overlaps import indexed_pair_totals
from reelwright.similarity.shelves import read_block, scan_shards, search_shelf
from reelwright.similarity.sparse import (
    BY_SIMILARITY,
    HIT_COLUMNS,
    HITS_SCHEMA,
    PAIR_TOTALS_SCHEMA,
    best_matches,
    pair_totals,
)
from reelwright.similarity.tiles import SHARD_ROWS, count_blocks, hash_blocks, scan

# Similarity thresholds: none, at least 0.1, and strictly above 0.1.
ANY_SIMILARITY = -1.0
MIN_SIMILARITY_INCLUSIVE = 0.1
MIN_SIMILARITY_EXCLUSIVE = 0.1 + 10.0**-COMPARISON_DECIMALS

# An indexed search costs about one shard scan for every this many features in a vector.
_FEATURES_PER_SHARD = 3
# Longer vectors share features with so many others that index lookups grow quadratically with corpus size.
_MAX_INDEXED_FEATURES = 16
_BLOCKS_PER_SHARD = 16
_SCANNED_BLOCKS_PER_SHARD = 8
# Aggregating via posting lists shuffles a vector twice per feature, whereas a scan shuffles it once per shard.
_SHARDS_PER_FEATURE = 2
# 128-bit hash used to deduplicate vectors.
_DIGEST_EXPR = "struct(xxhash64(features, weights) AS high, xxhash64(weights, features) AS low) AS digest"

# Takes materialized probes with a ``floor``, a materialized corpus and k; returns distinct hits that include the top k.
SearchFn = Callable[[DataFrame, DataFrame, int], DataFrame]


def exact_search(
    probes: DataFrame, corpus: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Run an exact top-k search, using an index for a large corpus of short vectors and a full scan otherwise."""
    (n_rows, avg_features), kernel = _get_vector_stats(corpus), partial(
        best_matches, k=k
    )
    if avg_features <= _MAX_INDEXED_FEATURES and n_rows / shard_rows > max(
        2, avg_features / _FEATURES_PER_SHARD
    ):
        return indexed_search(
            probes, corpus, k, block_rows=count_blocks(shard_rows, _BLOCKS_PER_SHARD)
        )
    if (n_blocks := count_blocks(n_rows * _SCANNED_BLOCKS_PER_SHARD, shard_rows)) > 1:
        shard_kernel = partial(search_shelf, kernel=kernel, columns=HIT_COLUMNS, k=k)
        return scan_shards(probes, corpus, n_blocks, shard_kernel, HITS_SCHEMA)
    return scan(probes, corpus, kernel, HITS_SCHEMA, shard_rows)


def nearest_movies(
    vectors: DataFrame, k: int, threshold: float, search: SearchFn = exact_search
) -> DataFrame:
    """Return the top ``k`` other movies at or above ``threshold`` for each movie in a materialized table.

    Identical vectors are deduplicated before searching, so boilerplate text adds no search cost.
    """
    hashed = vectors.selectExpr("*", _DIGEST_EXPR)
    # Fetch one extra match, since a movie may match itself.
    candidates = _limit_duplicates(hashed, k + 1)
    representatives = candidates.filter("copy = 1")
    hits = search(
        _as_queries(representatives, threshold),
        candidates.select(*vectors.columns),
        k + 1,
    )
    with_representative = hashed.join(
        representatives.selectExpr("digest", "movie_id AS searched_id"), "digest"
    )
    expanded_hits = with_representative.join(
        hits.withColumnRenamed("movie_id", "searched_id"), "searched_id"
    )
    neighbours = expanded_hits.filter("neighbour_id != movie_id").select(
        "movie_id", "neighbour_id", "similarity"
    )
    return top_per_group(neighbours, ["movie_id"], BY_SIMILARITY, k)


def find_nearest_in_corpus(
    vectors: DataFrame,
    corpus: DataFrame,
    k: int,
    threshold: float,
    search: SearchFn = exact_search,
) -> DataFrame:
    """Return each movie's top ``k`` matches at or above ``threshold`` in a separate, materialized corpus."""
    candidates = _limit_duplicates(corpus.selectExpr("*", _DIGEST_EXPR), k).select(
        *corpus.columns
    )
    return top_per_group(
        search(_as_queries(vectors, threshold), candidates, k),
        ["movie_id"],
        BY_SIMILARITY,
        k,
    )


def similarity_statistics(
    vectors: DataFrame, threshold: float, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return one summary row for all ordered pairs, including self-pairs, that meet a positive threshold.

    ``vectors`` must be materialized. Up to a few dozen shards, each distinct vector scans the whole corpus. Beyond
    that, upper bounds select the posting blocks to search. Either way, tiles return aggregates and never pairs.
    """
    agg_exprs = {column: f"any_value({column})" for column in vectors.columns}
    distinct = (
        vectors.selectExpr("*", _DIGEST_EXPR)
        .groupBy("digest")
        .agg(*to_aliased_columns(**agg_exprs, copies="count(*)"))
    )
    distinct = materialize(distinct.drop("digest"))
    n_rows, avg_features = _get_vector_stats(distinct)
    if n_rows / shard_rows > max(2, avg_features * _SHARDS_PER_FEATURE):
        tile_totals = indexed_pair_totals(distinct, threshold, shard_rows)
    elif (n_blocks := count_blocks(n_rows * _SCANNED_BLOCKS_PER_SHARD, shard_rows)) > 1:
        probes = hash_blocks(distinct, distinct.columns[0], n_blocks).withColumnRenamed(
            "block", "home"
        )
        tile_totals = scan_shards(
            probes,
            distinct,
            n_blocks,
            partial(_shard_pair_totals, threshold=threshold),
            PAIR_TOTALS_SCHEMA,
        )
    else:
        tile_totals = scan(
            distinct,
            distinct,
            partial(pair_totals, threshold=threshold),
            PAIR_TOTALS_SCHEMA,
            shard_rows,
        )
    totals = tile_totals.selectExpr(
        "coalesce(sum(n_pairs), 0) AS n_pairs",
        "sum(total) / sum(n_pairs) AS mean_similarity",
        "min(lowest) AS min_similarity",
        "max(highest) AS max_similarity",
    )
    pair_share_expr = ratio("n_pairs", "double(n_docs) * n_docs")
    return with_totals(totals, vectors.selectExpr("count(*) AS n_docs")).selectExpr(
        "n_docs",
        "n_pairs",
        f"{pair_share_expr} AS pair_share",
        "* EXCEPT (n_docs, n_pairs)",
    )


def _shard_pair_totals(
    probes: pa.Table, shelf: pa.Table, threshold: float
) -> Iterator[dict]:
    """Yield pair totals against each vector's ``home`` block and earlier blocks, which count twice by symmetry."""
    for entry in shelf.to_pylist():
        multiplicity = 1 + np.sign(np.asarray(probes["home"]) - entry["box"])
        weighted = probes.drop_columns("copies").append_column(
            "copies", [multiplicity * np.asarray(probes["copies"])]
        )
        if multiplicity.any():
            yield from pair_totals(
                weighted.filter(multiplicity > 0), read_block(entry), threshold
            )


def _get_vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the vector count and the mean number of features per vector."""
    return vectors.selectExpr("count(*)", "coalesce(avg(size(features)), 0D)").first()


def _limit_duplicates(members: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` duplicates of each vector. Ties go to the smaller id, so the rest never make the top k."""
    return materialize(top_per_group(members, ["digest"], ["movie_id"], k, "copy"))


def _as_queries(vectors: DataFrame, threshold: float) -> DataFrame:
    return vectors.selectExpr(
        "movie_id", "features", "weights", f"{literal(threshold)} AS floor"
    )
