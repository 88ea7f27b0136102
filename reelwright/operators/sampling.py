"""ID indexing, row sampling and negative sampling.

Randomness comes from hashing the seed and the row, so results are deterministic across task retries
and independent of the physical row order.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.functions.columns import to_aliased_columns
from reelwright.operators.cleaning import PAIR
from reelwright.operators.frames import union_tables
from reelwright.operators.ranking import among_first, number_rows, top_overall
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.settings import LIKED_RATING, MIN_RATING, RATING_SPAN, SEED

_DRAWS_PER_TASK = 10_000_000


def index_ids(rows: DataFrame, column: str, index: str) -> DataFrame:
    """Assign a zero-based index to the distinct values of a column, in ascending order."""
    return number_rows(rows.select(column).distinct(), [column], index)


def index_by_appearance(ratings: DataFrame) -> DataFrame:
    """Assign separate zero-based indices to users and movies, in order of first appearance in the input."""

    def build_index(entity: str) -> DataFrame:
        first_occurrences = ratings.groupBy(f"{entity}_id").agg(
            *to_aliased_columns(first_line="min(line_no)")
        )
        indexed = number_rows(first_occurrences, ["first_line"], "idx")
        return indexed.selectExpr(
            f"'{entity}' AS entity", f"{entity}_id AS natural_id", "idx"
        )

    return union_tables(
        run_concurrently(
            ratings.sparkSession,
            partial(build_index, "user"),
            partial(build_index, "movie"),
        )
    )


def sample_rows(
    rows: DataFrame, key: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, numbered by ``draw_no``. ``key`` must be unique."""
    return top_overall(
        rows, [f"xxhash64({seed}, {', '.join(key)})", *key], n, "draw_no"
    )


def evaluation_samples(
    test: DataFrame, n_users: int = 200, n_ratings: int = 1000, seed: int = SEED
) -> DataFrame:
    """Sample users and ratings from the test set, labelling each sample in the ``kind`` column."""
    users = sample_rows(test.select("user_id").distinct(), ["user_id"], n_users, seed)
    ratings = sample_rows(test, PAIR, n_ratings, seed)
    return union_tables(
        [
            ratings.selectExpr("'rating' AS kind", "draw_no", *PAIR, "rating"),
            users.selectExpr("'user' AS kind", "draw_no", "user_id"),
        ]
    )


def implicit_examples(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Convert ratings to binary labels and add up to as many sampled unrated pairs as negative examples."""
    labelled_ratings = ratings.selectExpr(
        *PAIR,
        f"int(rating >= {LIKED_RATING}) AS label",
        "false AS sampled",
        f"(rating - {MIN_RATING}D) / {RATING_SPAN}D AS scaled_rating",
    )
    return union_tables(
        [
            labelled_ratings,
            sample_unrated_pairs(ratings, seed).selectExpr(
                *PAIR, "0 AS label", "true AS sampled"
            ),
        ]
    )


def sample_unrated_pairs(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample as many distinct unrated user-movie pairs as there are ratings, or all if there are fewer.

    Uses rejection sampling: cells of the user-movie matrix are drawn uniformly and the first unrated
    ones are kept, so the cost scales with the number of ratings rather than the size of the matrix.
    """
    spark = ratings.sparkSession
    users, movies = run_concurrently(
        spark,
        partial(index_ids, ratings, "user_id", "user_index"),
        partial(index_ids, ratings, "movie_id", "movie_index"),
    )
    n_users, n_movies, n_rated = run_concurrently(
        spark, users.count, movies.count, ratings.count
    )
    n_cells = n_users * n_movies
    n_unrated = n_cells - n_rated
    sample_size = min(n_rated, n_unrated)
    if sample_size == 0:
        return ratings.select(*PAIR).limit(0)

    # d draws are expected to yield n_unrated * (1 - exp(-d / n_cells)) distinct unrated cells.
    target_fraction = (sample_size + 6 * math.sqrt(sample_size)) / n_unrated
    n_draws = (
        math.ceil(-n_cells * math.log1p(-target_fraction))
        if target_fraction < 1
        else n_cells
    )
    while True:
        cells = _sample_cells(spark, n_users, n_movies, n_draws, seed)
        candidate_pairs = (
            cells.join(users, "user_index")
            .join(movies, "movie_index")
            .select(*PAIR, "turn")
        )
        unrated_pairs = materialize(candidate_pairs.join(ratings, PAIR, "left_anti"))
        if (n_found := unrated_pairs.count()) >= sample_size:
            return unrated_pairs.filter(
                among_first(unrated_pairs, ["turn", *PAIR], sample_size, n_found)
            ).select(*PAIR)
        n_draws *= 2


def _sample_cells(
    spark: SparkSession, n_users: int, n_movies: int, n_draws: int, seed: int
) -> DataFrame:
    """Sample distinct cells of the user-movie matrix, with their draw order in ``turn``."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_draws // _DRAWS_PER_TASK
    )
    if n_draws >= n_users * n_movies:
        # The matrix is dense enough to need at least one draw per cell, so randomly permute all cells instead.
        return spark.range(n_users * n_movies, numPartitions=n_partitions).selectExpr(
            f"id div {n_movies} AS user_index",
            f"pmod(id, {n_movies}) AS movie_index",
            f"xxhash64({seed}, id) AS turn",
        )
    index_cols = to_aliased_columns(
        user_index=f"pmod(xxhash64({seed}, 'user', id), {n_users})",
        movie_index=f"pmod(xxhash64({seed}, 'movie', id), {n_movies})",
    )
    return (
        spark.range(n_draws, numPartitions=n_partitions)
        .groupBy(*index_cols)
        .agg(*to_aliased_columns(turn="min(id)"))
    )
