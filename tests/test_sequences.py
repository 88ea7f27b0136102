from datetime import UTC, datetime

import pytest

from reelwright.operators import sequences
from reelwright.runtime.scratch import materialize
from tests.support import make_df, rows_of


def make_sequence_steps(spark, liked_by_user: dict[int, list[int]]):
    rows = [
        (user, movie, 4.0, datetime.fromtimestamp(epoch_seconds, UTC))
        for user, movies in liked_by_user.items()
        for epoch_seconds, movie in enumerate(movies)
    ]
    ratings = make_df(
        spark,
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
        rows,
    )
    return materialize(sequences.sequence_steps(ratings))


@pytest.mark.parametrize("stretch_steps", [3, 10, 17])
def test_histories_span_chunk_boundaries(spark, stretch_steps):
    liked_by_user = {1: list(range(160, 100, -1)), 2: [5, 0], 3: [9]}
    histories = sequences.with_history(
        make_sequence_steps(spark, liked_by_user), 10, stretch_steps
    )
    assert rows_of(histories, "user_id", "place", "history", "movie_id") == [
        (user, index + 1, movies[max(0, index - 10) : index], movies[index])
        for user, movies in liked_by_user.items()
        for index in range(1, len(movies))
    ]


def test_next_movies_skips_seen_movies_and_falls_back_to_lower_ranked_transitions(
    spark,
):
    liked_by_user = {user: [0, user] for user in range(1, 41)} | {
        99: [*range(1, 31), 0]
    }
    steps = make_sequence_steps(spark, liked_by_user)
    recs = sequences.next_movies(steps, sequences.transitions(steps)).filter(
        "user_id = 99"
    )
    assert rows_of(recs, "rank", "movie_id", "probability") == [
        (rank, 30 + rank, 1 / 40) for rank in range(1, 11)
    ]
