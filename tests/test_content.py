"""Compare the neighbour recommender with a brute-force reference, using users that span multiple Arrow batches."""

import re
from collections import defaultdict

import numpy as np
import pytest

from reelwright.models import content
from tests.support import assert_same_rows, make_df

RNG = np.random.default_rng(0)
NEAREST = {
    movie: [
        (neighbour, int(RNG.integers(-1, 9)) / 8)
        for neighbour in RNG.choice(70, 6, replace=False).tolist()
    ]
    for movie in range(60)
}
RATED = {
    user
    << 33: {
        movie: int(RNG.integers(4, 11)) / 2
        for movie in RNG.choice(70, size, replace=False).tolist()
    }
    for user, size in enumerate([50, 1, 3, 7, 20, 2, 35, 1])
}


@pytest.fixture
def model(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rows = [
        (movie, *entry, rank)
        for movie, neighbours in NEAREST.items()
        for rank, entry in enumerate(neighbours, 1)
    ]
    schema = "movie_id bigint, neighbour_id bigint, similarity double, rank int"
    return content.NeighbourRecommender(make_df(spark, schema, rows))


@pytest.fixture
def history(spark):
    rows = [
        (user, *rating)
        for user, user_ratings in RATED.items()
        for rating in user_ratings.items()
    ]
    return make_df(spark, "user_id bigint, movie_id bigint, rating double", rows)


def assert_no_neighbour_is_shuffled(df):
    assert not re.search(
        "neighbour_id|neighbours#", df._jdf.queryExecution().executedPlan().toString()
    )


def test_predict_uses_weighted_mean_without_shuffling_neighbours(spark, model, history):
    pairs = [(user, movie) for user in [*RATED, 5] for movie in range(0, 70, 2)]
    expected = []
    for user, movie in pairs:
        user_ratings = RATED.get(user, {})
        if matches := [
            (weight, user_ratings[neighbour])
            for neighbour, weight in NEAREST.get(movie, [])
            if weight > 0 and neighbour in user_ratings
        ]:
            weights, ratings = zip(*matches)
            expected.append(
                (user, movie, float(np.average(ratings, weights=weights)), "neighbours")
            )
    predictions_df = model.predict(
        make_df(spark, "user_id bigint, movie_id bigint", pairs), history
    )
    assert_same_rows(predictions_df.filter("basis = 'neighbours'"), expected)
    assert_no_neighbour_is_shuffled(predictions_df)


@pytest.mark.parametrize("exclude_seen", [True, False])
def test_recommendations_sum_candidate_scores_without_shuffling_neighbours(
    model, history, exclude_seen
):
    expected = []
    for user, user_ratings in RATED.items():
        scores = defaultdict(float)
        for movie, rating in user_ratings.items():
            for neighbour, similarity in NEAREST.get(movie, []):
                if rating >= 4 and not (exclude_seen and neighbour in user_ratings):
                    scores[neighbour] += similarity * rating / 5
        top_movies = sorted(
            scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0])
        )[:4]
        expected += [(user, *entry, rank) for rank, entry in enumerate(top_movies, 1)]
    recs_df = model.personal_lists(history, 4, exclude_seen)
    assert_same_rows(recs_df, expected)
    assert_no_neighbour_is_shuffled(recs_df)
