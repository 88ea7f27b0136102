"""End-to-end query tests on a four-movie catalogue, checked against hand-calculated results.

The overviews of movies 1 and 2 mention cats, 2 and 3 mention dogs, and 4 shares no terms with them. User 1 has
scores from three models. Users 2 and 3 exist only to make movie 1 twice as popular as movie 2 before model scoring.
"""

import json
from math import sqrt

import pytest

from reelwright.plans import loading, serving
from tests.odd_tables import FETCHED_AT
from tests.support import assert_same_rows, write_input_tables, rows_of

MARCH_2024 = 1_710_000_000
OCTOBER_2024 = 1_728_000_000
OVERVIEWS = {1: "The cats", 2: "cat cat cat dog dog dog dog", 3: "Dog!", 4: "fish"}
RUNTIMES = {1: 80, 2: 80, 3: 80, 4: 120}
SCORES = {
    "collab": {1: 3.0, 2: 2.0, 3: 1.0},
    "content": {4: 5.0},
    "neural": dict.fromkeys(range(11, 16), 6.0),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    documents = {
        movie: {"overview": text, "runtime": RUNTIMES[movie]}
        for movie, text in OVERVIEWS.items()
    }
    documents[1]["budget"] = documents[2]["budget"] = 1000
    historical_ratings = [(1, 2, 1, 3.0, 10), (2, 3, 1, 0.5, 10), (3, 3, 2, 3.0, 10)]
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        movies=[
            (movie, f"Movie {movie} ({1990 + movie})", "Drama") for movie in OVERVIEWS
        ],
        search_hits=[(movie, 1, movie, "") for movie in OVERVIEWS],
        movie_details=[
            (movie, FETCHED_AT, 200, json.dumps(document))
            for movie, document in documents.items()
        ],
        lexicon=[("the", None, True), ("cats", "cat", False)],
        ratings=[
            *historical_ratings,
            (4, 1, 3, 5.0, MARCH_2024),
            (5, 1, 4, 4.0, OCTOBER_2024),
            (6, 1, None, None, None),
        ],
        model_scores=[
            (1, model, *entry, None)
            for model, scores in SCORES.items()
            for entry in scores.items()
        ],
    )


def test_value_ranges(spark, folder):
    assert rows_of(loading.value_ranges(spark, folder)) == [
        ("movies", "movie_id", 4, "1", "4"),
        ("movies", "release_year", 4, "1991", "1994"),
        ("ratings", "movie_id", 5, "1", "4"),
        ("ratings", "rating", 5, "0.5", "5.0"),
        ("ratings", "ts_epoch", 5, "10", str(OCTOBER_2024)),
        ("ratings", "user_id", 6, "1", "3"),
    ]


def test_weight_search(spark, folder):
    # Both relevant movies always rank in the top 10. They reach the top 5 if they outrank the five neural candidates:
    # movie 3 if collab >= 6 * neural, and movie 4 if 5 * content >= 6 * neural.
    expected = []
    for collab, content in ((i, j) for i in range(1, 9) for j in range(1, 10 - i)):
        neural = 10 - collab - content
        hits_at_5 = (collab >= 6 * neural) + (5 * content >= 6 * neural)
        expected.append(
            (
                collab,
                content,
                neural,
                1,
                (hits_at_5 / 5 + 0.2 + 0.1) / 3,
                (collab, content) == (6, 3),
            )
        )
    assert_same_rows(serving.hybrid_weight_search(spark, folder), expected)
