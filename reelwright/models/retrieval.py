"""Inference for models that score user and movie ``vector`` embeddings: pair scoring and top-n retrieval."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import (
    TIE_MARGIN,
    top_k_dense,
    iter_chunk_slices,
    flatten,
    log_sum_exp,
    owners,
    to_matrix,
)
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.operators.frames import union_tables
from reelwright.operators.ranking import number_rows, top_per_group
from reelwright.runtime.parking import OffloadedColumnReader, offload_columns
from reelwright.runtime.scratch import materialize
from reelwright.similarity import tiles
from reelwright.similarity.routing import product_ceiling, route
from reelwright.similarity.shelves import (
    BLOCKS_PER_SHARD,
    bounding_box_corners,
    keep_best,
    search_shelf,
    write_block_files,
)

# L2 norm of ``vector`` excluding its first element, used to bound dot products.
FACTOR_NORM = "sqrt(aggregate(slice(vector, 2, size(vector)), 0D, (total, value) -> total + value * value))"

_SCORE_SCHEMA = "user_id bigint, movie_id bigint, score double"
_SCORE_ORDER = ["-score", "movie_id"]
_CHUNK_CELLS = 1 << 21
# Logits are reduced in square chunks of this size, which fit in the CPU cache and reuse each vector many times.
_SQUARE_ROWS = 384
# Scores are single precision, so rounding error can push one slightly above its upper bound.
_ROUNDING_TOLERANCE = 1e-4
# Score threshold for users with fewer than n results: accepts any score except the -inf that masks seen movies.
_MIN_SCORE = literal(float(np.finfo(np.float32).min))
_BLOCKS_PER_SHARD = 4
# Up to this catalogue size, cluster bounds are too loose to prune many movies.
_SMALL_CATALOGUE_SIZE = 2048
_GROUP_MOVIES, _GROUP_USERS = 32, 4096

# Maps a matrix of user vectors and a matrix of movie vectors to a users-by-movies score matrix.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Maps each row of an offset matrix to an upper bound on the score increase from adding it to a movie vector.
GainBound = Callable[[np.ndarray], np.ndarray]


def score_pairs(
    pairs: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    vector_dim: int,
    score_fn: Callable[..., np.ndarray],
) -> DataFrame:
    """Add a ``raw_score`` for each pair and a ``known`` flag that is true if both the user and movie have vectors.

    ``score_fn`` scores a matrix of user vectors against a matrix of movie vectors, row by row. Unknown
    users and movies get zero vectors.
    """
    movie_refs, reader = offload_columns(movies.select("movie_id", "vector"), "vector")

    def to_zero_filled_matrix(vectors: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(vectors), vector_dim), np.float32)
        matrix[np.asarray(vectors.is_valid())] = np.asarray(vectors.flatten()).reshape(
            -1, vector_dim
        )
        return matrix

    @F.arrow_udf("double")
    def score(user_vectors: pa.Array, refs: pa.Array) -> pa.Array:
        return pa.array(
            score_fn(
                to_zero_filled_matrix(user_vectors),
                to_zero_filled_matrix(reader(refs)["vector"]),
            ),
            pa.float64(),
        )

    with_movie_refs = pairs.join(
        movie_refs.withColumnRenamed("parked", "traits"), "movie_id", "left"
    )
    joined = with_movie_refs.join(
        users.selectExpr("user_id", "vector AS taste"), "user_id", "left"
    )
    known = to_aliased_columns(known="taste IS NOT NULL AND traits IS NOT NULL")
    return joined.select(
        *pairs.columns, *known, score("taste", "traits").alias("raw_score")
    )


def top_n_unseen(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    scorer: Scorer,
    n: int,
    shard_rows: int = tiles.SHARD_ROWS,
    rise: GainBound | None = None,
) -> DataFrame:
    """Return each user's exact top-n unseen movies for any scorer by merging the top ``n`` from every movie shard.

    If the scorer's gain bound ``rise`` is given, prune movie clusters that provably cannot reach the top n.
    """
    n_movies = movies.count()
    n_shards = tiles.count_blocks(n_movies, shard_rows)
    shards = tiles.hash_blocks(movies, "movie_id", n_shards)
    kernel = (
        partial(_top_n_for_tile_pruned, rise=rise)
        if rise and n_movies > _SMALL_CATALOGUE_SIZE
        else _top_n_for_tile
    )
    candidates = _score_all_blocks(
        users,
        shards,
        n_shards,
        _with_movie_block(seen, shards),
        partial(kernel, scorer=scorer, n=n),
    )
    return top_per_group(candidates, ["user_id"], _SCORE_ORDER, n)


def with_probabilities(
    recommendations: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    logits: Scorer,
    shard_rows: int = tiles.SHARD_ROWS,
) -> DataFrame:
    """Replace each recommendation's logit score with its ``probability`` under a softmax over all movies.

    Users are replicated to every movie shard, and each shard emits one partial log-sum-exp per user.
    """
    n_shards = tiles.count_blocks(movies.count(), shard_rows)
    replicated_users = tiles.replicate_to_blocks(users, n_shards)
    shards = tiles.hash_blocks(movies, "movie_id", n_shards)
    kernel = partial(_logsumexp_for_tile, logits=logits)
    schema = "user_id bigint, log_mass double"
    partials = tiles.run_balanced_tiles(
        replicated_users, "user_id", users.count(), shards, n_shards, kernel, schema
    )
    log_masses = partials.groupBy("user_id").agg(
        *to_aliased_columns(log_masses="collect_list(log_mass)")
    )
    probability = "1 / aggregate(sort_array(log_masses), 0D, (total, log_mass) -> total + exp(log_mass - score))"
    return recommendations.join(log_masses, "user_id").selectExpr(
        "user_id", "movie_id", f"{probability} AS probability", "rank"
    )


def top_n_unseen_bounded(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    scorer: Scorer,
    n: int,
    shard_rows: int = 8192,
) -> DataFrame:
    """Compute ``top_n_unseen`` for scores bounded above by the dot product of low-dimensional ``point`` columns.

    Movies are split into blocks by descending ``promise``. All users are scored against the first shard, then only
    against block groups and blocks that could beat their n-th best score, which prunes most of the long tail.
    """
    if movies.count() <= shard_rows:
        return top_n_unseen(
            users.drop("point"), movies.drop("point"), seen, scorer, n, shard_rows
        )
    # Offset the block ids so that the first shard occupies the last blocks of block group 0.
    block_expr = f"place div {tiles.count_blocks(shard_rows, _BLOCKS_PER_SHARD)} + {BLOCKS_PER_SHARD - _BLOCKS_PER_SHARD}"
    ranked_movies = number_rows(movies, ["-promise", "movie_id"], "place")
    block_groups = write_block_files(
        ranked_movies.selectExpr(
            "movie_id", "vector", "point", f"{block_expr} AS block"
        )
    )
    seen = _with_movie_block(
        seen,
        ranked_movies.selectExpr(
            "movie_id", f"({block_expr}) div {BLOCKS_PER_SHARD} AS block"
        ),
    )
    users, reader = offload_columns(users, "vector")
    kernel = partial(_top_n_for_block_group, claim=reader, scorer=scorer, n=n)

    head_scores = materialize(
        _score_all_blocks(
            users, block_groups.filter("block = 0"), 1, seen.filter("block = 0"), kernel
        )
    )
    nth_scores = head_scores.groupBy("user_id").agg(
        *to_aliased_columns(nth=f"if(count(*) = {n}, min(score), NULL)")
    )
    probes = materialize(
        users.join(nth_scores, "user_id", "left").selectExpr(
            "user_id",
            "point",
            "parked",
            f"coalesce(nth - {_ROUNDING_TOLERANCE}, {_MIN_SCORE}) AS floor",
        )
    )
    tail_groups = block_groups.filter("block > 0")
    user_blocks = route(
        probes.drop("parked"),
        bounding_box_corners(tail_groups),
        len(block_groups.first().low),
        product_ceiling,
    )
    tail_scores = tiles.meet_unevenly(
        _with_seen(user_blocks, seen.filter("block > 0")),
        probes,
        tail_groups,
        kernel,
        _SCORE_SCHEMA,
    )
    return top_per_group(
        union_tables([head_scores, tail_scores]), ["user_id"], _SCORE_ORDER, n
    )


def _score_all_blocks(
    users: DataFrame,
    blocks: DataFrame,
    n_blocks: int,
    seen: DataFrame,
    kernel: tiles.Kernel,
) -> DataFrame:
    replicated_users = _with_seen(
        tiles.replicate_to_blocks(
            users.selectExpr("*", f"{_MIN_SCORE} AS floor"), n_blocks
        ),
        seen,
    )
    return tiles.run_balanced_tiles(
        replicated_users,
        "user_id",
        users.count(),
        blocks,
        n_blocks,
        kernel,
        _SCORE_SCHEMA,
    )


def _with_movie_block(seen: DataFrame, movies: DataFrame) -> DataFrame:
    return seen.join(movies.select("movie_id", "block"), "movie_id")


def _with_seen(user_blocks: DataFrame, seen: DataFrame) -> DataFrame:
    """Add the user's ``seen`` movie ids within each shard or block group, whose size bounds the array length."""
    seen_by_block = seen.groupBy("user_id", "block").agg(
        *to_aliased_columns(seen="collect_list(movie_id)")
    )
    joined = user_blocks.join(seen_by_block, ["user_id", "block"], "left")
    return joined.selectExpr(*user_blocks.columns, "coalesce(seen, array()) AS seen")


def _top_n_for_block_group(
    users: pa.Table,
    shelf: pa.Table,
    claim: OffloadedColumnReader,
    scorer: Scorer,
    n: int,
) -> Iterator[dict]:
    kernel = partial(_top_n_for_tile, scorer=scorer, n=n)
    return search_shelf(
        claim.restore(users),
        shelf,
        kernel,
        ("user_id", "movie_id", "score"),
        n,
        _score_upper_bounds,
    )


def _score_upper_bounds(users: pa.Table, entries: list[dict]) -> Iterator[np.ndarray]:
    points = to_matrix(users["point"])
    return (
        product_ceiling(points, entry["low"], entry["high"]) + _ROUNDING_TOLERANCE
        for entry in entries
    )


def _logsumexp_for_tile(
    users: pa.Table, movies: pa.Table, logits: Scorer
) -> Iterator[dict]:
    """Yield each user's log-sum-exp of the logits over the tile's movies."""
    user_vectors = to_matrix(users["vector"])
    movie_vectors = to_matrix(movies.sort_by("movie_id")["vector"])
    movie_chunks = [
        movie_vectors[rows].astype(user_vectors.dtype)
        for rows in iter_chunk_slices(len(movie_vectors), _SQUARE_ROWS)
    ]
    for chunk in iter_chunk_slices(len(user_vectors), _SQUARE_ROWS):
        log_masses = log_sum_exp(
            np.column_stack(
                [
                    log_sum_exp(logits(user_vectors[chunk], vectors))
                    for vectors in movie_chunks
                ]
            )
        )
        yield {"user_id": np.asarray(users["user_id"][chunk]), "log_mass": log_masses}


def _top_n_for_tile(
    users: pa.Table, movies: pa.Table, scorer: Scorer, n: int
) -> Iterator[dict]:
    movies = movies.sort_by("movie_id")
    user_ids = np.asarray(users["user_id"])
    movie_ids = np.asarray(movies["movie_id"])
    user_vectors = to_matrix(users["vector"])
    movie_vectors = to_matrix(movies["vector"])
    seen, offsets = flatten(users["seen"])
    seen_rows = owners(offsets)
    seen_columns = np.searchsorted(movie_ids, seen)
    is_in_tile = movie_ids.take(seen_columns, mode="clip") == np.asarray(seen)
    thresholds = np.asarray(users["floor"])
    for chunk in iter_chunk_slices(len(user_ids), _CHUNK_CELLS // len(movie_ids)):
        scores = scorer(user_vectors[chunk], movie_vectors)
        excluded = offsets[chunk.start] + np.flatnonzero(
            is_in_tile[offsets[chunk.start] : offsets[chunk.stop]]
        )
        scores[seen_rows[excluded] - chunk.start, seen_columns[excluded]] = -np.inf
        rows, columns = top_k_dense(scores, n, thresholds[chunk])
        yield {
            "user_id": user_ids[chunk][rows],
            "movie_id": movie_ids[columns],
            "score": scores[rows, columns],
        }


def _top_n_for_tile_pruned(
    users: pa.Table, movies: pa.Table, scorer: Scorer, rise: GainBound, n: int
) -> Iterator[dict]:
    """Like ``_top_n_for_tile``, but skip clusters whose centroid score plus maximum gain is below the user's threshold."""
    movies = movies.sort_by("movie_id")
    movie_ids = np.asarray(movies["movie_id"])
    movie_vectors = to_matrix(movies["vector"])
    clusters = _cluster_rows(movie_vectors, np.arange(len(movie_ids)))
    centroids = np.stack([movie_vectors[cluster].mean(axis=0) for cluster in clusters])
    max_gains = [
        rise(movie_vectors[cluster] - centroid).max() + _ROUNDING_TOLERANCE
        for cluster, centroid in zip(clusters, centroids)
    ]
    for user_batch in (
        users[chunk] for chunk in iter_chunk_slices(users.num_rows, _GROUP_USERS)
    ):
        user_vectors = to_matrix(user_batch["vector"])
        thresholds = np.asarray(user_batch["floor"]).copy()
        top_ids = np.zeros((len(thresholds), n), np.int64)
        top_scores = np.full((len(thresholds), n), -np.inf)
        centroid_scores = np.ascontiguousarray(scorer(user_vectors, centroids).T)
        seen = _seen_flat_indices(user_batch, movie_ids)
        # Score each user's best clusters first to raise all thresholds early.
        for cluster_id in np.lexsort(
            (
                -centroid_scores.mean(axis=1),
                (centroid_scores.max(axis=0) - centroid_scores).min(axis=1),
            )
        ):
            if len(
                active_users := np.flatnonzero(
                    centroid_scores[cluster_id] + max_gains[cluster_id] >= thresholds
                )
            ):
                scores = scorer(
                    user_vectors[active_users], movie_vectors[clusters[cluster_id]]
                )
                rows, columns = np.nonzero(
                    scores >= thresholds[active_users, None] - TIE_MARGIN
                )
                user_indices = active_users[rows]
                movie_indices = clusters[cluster_id][columns]
                flat_indices = user_indices * len(movie_ids) + movie_indices
                if (
                    is_unseen := seen[seen.searchsorted(flat_indices)] != flat_indices
                ).any():
                    candidates = (
                        user_indices,
                        movie_ids[movie_indices],
                        scores[rows, columns],
                    )
                    keep_best(
                        top_ids,
                        top_scores,
                        thresholds,
                        [values[is_unseen] for values in candidates],
                    )
        rows, ranks = np.nonzero(top_scores > -np.inf)
        yield {
            "user_id": user_batch["user_id"].take(rows),
            "movie_id": top_ids[rows, ranks],
            "score": top_scores[rows, ranks],
        }


def _cluster_rows(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively bisect rows along their first principal component into clusters of at most ``_GROUP_MOVIES``."""
    if len(rows) <= _GROUP_MOVIES:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    projections = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    halves = np.array_split(rows[np.argsort(projections, kind="stable")], 2)
    return [cluster for half in halves for cluster in _cluster_rows(vectors, half)]


def _seen_flat_indices(users: pa.Table, movie_ids: np.ndarray) -> np.ndarray:
    """Return the sorted flat indices of seen movies in a users-by-movies matrix, with its size as a final sentinel."""
    seen, offsets = flatten(users["seen"])
    columns = movie_ids.searchsorted(np.asarray(seen))
    flat_indices = (owners(offsets) * len(movie_ids) + columns)[
        movie_ids.take(columns, mode="clip") == np.asarray(seen)
    ]
    return np.append(np.sort(flat_indices), users.num_rows * len(movie_ids))
