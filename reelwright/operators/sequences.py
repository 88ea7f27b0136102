"""Chronological sequences of the movies each user liked.

Sequences are stored as one row per step. Only ``user_sequences`` collects a user's full sequence
into an array; all other functions work on bounded chunks.
"""

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns, collect_sorted_list
from reelwright.operators.cleaning import PAIR
from reelwright.operators.ranking import rank_in_groups, top_per_group
from reelwright.runtime.scratch import materialize
from reelwright.settings import LIKED_RATING, LIST_LENGTH

HISTORY_LENGTH = 10
PADDING_ID = 0

_CHUNK_STEPS = 1000


def user_sequences(ratings: DataFrame) -> DataFrame:
    """Collect each user's liked movies, oldest first, for users with at least two."""
    sequences = (
        _filter_liked(ratings)
        .groupBy("user_id")
        .agg(*to_aliased_columns(movie_ids=collect_sorted_list("movie_id", "rated_at")))
    )
    return sequences.selectExpr("*", "size(movie_ids) AS seq_length").filter(
        "seq_length >= 2"
    )


def sequence_steps(ratings: DataFrame) -> DataFrame:
    """Return ``user_sequences`` in long format: user, movie, 1-based position (``place``) and ``seq_length``."""
    steps = rank_in_groups(
        _filter_liked(ratings),
        ["user_id"],
        ["rated_at", "movie_id"],
        "place",
        seq_length="1",
    )
    return steps.filter("seq_length >= 2").drop("rated_at")


def with_history(
    steps: DataFrame, length: int = HISTORY_LENGTH, chunk_size: int = _CHUNK_STEPS
) -> DataFrame:
    """Add a ``history`` of up to ``length`` preceding movies, oldest first, and drop each user's first step.

    Long sequences are split into overlapping chunks, so each chunk includes the preceding steps it needs.
    """
    primary_chunk = f"place div {chunk_size}"
    last_chunk = f"(place + {length}) div {chunk_size}"
    replicated_steps = steps.selectExpr(
        "*", f"explode(sequence({primary_chunk}, {last_chunk})) AS stretch"
    )
    window = f"PARTITION BY user_id, stretch ORDER BY place ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
    histories = replicated_steps.selectExpr(
        "*", f"collect_list(movie_id) OVER ({window}) AS history"
    )
    return histories.filter(f"stretch = {primary_chunk} AND place > 1").drop("stretch")


def sequence_samples(steps: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Build fixed-length, left-padded histories, each with the next movie as its target."""
    padded_history = (
        f"concat(array_repeat({PADDING_ID}L, {length} - size(history)), history)"
    )
    return with_history(steps, length).selectExpr(
        "user_id", "place", f"{padded_history} AS history", "movie_id AS target_id"
    )


def session_steps(sessions: DataFrame, known_movies: DataFrame) -> DataFrame:
    """Convert sessions to ``sequence_steps`` rows, with the session ID as ``user_id``. Unknown movies become null."""
    views = sessions.selectExpr(
        "session_id AS user_id", "place AS moment", "movie_id"
    ).distinct()
    steps = rank_in_groups(views, ["user_id"], ["moment"], "place", seq_length="1")
    with_known_ids = steps.join(
        known_movies.selectExpr("movie_id", "movie_id AS known_id"), "movie_id", "left"
    )
    return with_known_ids.selectExpr(
        "user_id", "known_id AS movie_id", "place", "seq_length"
    )


def deduplicate_histories(
    steps: DataFrame, seen: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate users who share the same recent history and set of seen movies.

    Returns a mapping from each user to a representative (``stand_in``, the group's lowest user ID), and
    each representative's ``history``. Leading nulls are trimmed from a history, leaving at least one step.
    """
    recent_steps = steps.filter(f"place > seq_length - {HISTORY_LENGTH}").groupBy(
        "user_id"
    )
    n_steps = "max(place) - coalesce(min(nvl2(movie_id, place, NULL)), max(place)) + 1"
    ordered_ids = "sort_array(collect_list(struct(place, movie_id))).movie_id"
    histories = recent_steps.agg(
        *to_aliased_columns(history=f"slice({ordered_ids}, -({n_steps}), {n_steps})")
    )
    # A 128-bit hash identifies each set of movies, regardless of its size.
    digest = "array(bit_xor(xxhash64(1, movie_id)), bit_xor(xxhash64(2, movie_id)))"
    seen_digests = (
        seen.select(*PAIR)
        .dropna()
        .distinct()
        .groupBy("user_id")
        .agg(*to_aliased_columns(seen=digest))
    )
    user_states = materialize(
        histories.join(seen_digests, "user_id", "left").selectExpr(
            "user_id", "struct(history, seen) AS state"
        )
    )
    representatives = materialize(
        user_states.groupBy("state").agg(*to_aliased_columns(stand_in="min(user_id)"))
    )
    return user_states.join(representatives, "state").drop(
        "state"
    ), representatives.selectExpr("stand_in AS user_id", "state.history")


def transitions(steps: DataFrame) -> DataFrame:
    """Compute first-order transition probabilities, ranked per source movie in ``follower_rank``."""
    counts = (
        with_history(steps, 1)
        .groupBy(*to_aliased_columns(last_movie_id="history[0]"), "movie_id")
        .count()
    )
    ranked = rank_in_groups(
        counts,
        ["last_movie_id"],
        ["-count", "movie_id"],
        "follower_rank",
        departures="count",
    )
    return ranked.selectExpr(
        "last_movie_id",
        "movie_id",
        "follower_rank",
        "count / departures AS probability",
    )


def next_movies(
    steps: DataFrame, transition_probs: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` ``transitions`` from each sequence's last movie to movies not in the sequence.

    A sequence can exclude at most one candidate per step, so only the top ``n + seq_length`` ranks
    are looked up. This avoids joining to every successor of a popular movie.
    """
    last_movies = steps.filter("place = seq_length").selectExpr(
        "user_id", "movie_id AS last_movie_id"
    )
    ranks_expr = f"if(place = 1, sequence(1, {n + 1}), array(place + {n}))"
    lookup_keys = steps.join(last_movies, "user_id").selectExpr(
        "user_id", "last_movie_id", f"explode({ranks_expr}) AS follower_rank"
    )
    unseen = lookup_keys.join(
        transition_probs, ["last_movie_id", "follower_rank"]
    ).join(steps, PAIR, "left_anti")
    return top_per_group(unseen, ["user_id"], ["follower_rank"], n).select(
        *PAIR, "last_movie_id", "probability", "rank"
    )


def _filter_liked(ratings: DataFrame) -> DataFrame:
    return ratings.filter(f"rating >= {LIKED_RATING}").select(*PAIR, "rated_at")
