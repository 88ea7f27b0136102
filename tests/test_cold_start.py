import math
from collections import defaultdict

import pytest

from reelwright.plans.recommendations import cold_start_recommendations
from tests.support import assert_same_rows, expected_result, rows_of, run_sql


def brute_force(data_dir: str) -> list[tuple]:
    means = rows_of(expected_result("movie_means", data_dir))
    scores = {
        movie: mean * math.log(1 + count) for movie, count, mean in means if count >= 50
    }
    ranked_movies = sorted(scores, key=lambda movie: (-round(scores[movie], 9), movie))
    top_by_genre = defaultdict(list)
    for genre, _, movie in rows_of(
        expected_result("popular_by_genre", data_dir), "genre", "rank", "movie_id"
    ):
        top_by_genre[genre].append(movie)

    rows = []
    for user, preferred_genres in rows_of(run_sql("FROM signups", data_dir)):
        selected = set()
        for genre in preferred_genres or []:
            within_quota = (
                set(top_by_genre[genre][: max(1, 10 // len(preferred_genres))])
                - selected
            )
            selected |= within_quota or set(
                [movie for movie in top_by_genre[genre] if movie not in selected][:1]
            )
        candidates = [
            (movie, scores[movie]) for movie in ranked_movies if movie in selected
        ]
        candidates += [
            (movie, 1.0) for movie in ranked_movies[:100] if movie not in selected
        ]
        rows += [
            (user, movie, score, rank)
            for rank, (movie, score) in enumerate(candidates[:10], 1)
        ]
    return rows


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_cold_start_recommendations_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(cold_start_recommendations(spark, data_dir), brute_force(data_dir))
