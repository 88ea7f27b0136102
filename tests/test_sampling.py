import math
from collections import Counter
from itertools import product

import pytest

from reelwright.models.baselines import RandomBaseline
from reelwright.operators import sampling
from reelwright.plans import recommendations, training_data
from tests.support import assert_same_rows, expected_result, make_df, rows_of

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def assert_plausible_share(successes: int, n: int, probability: float) -> None:
    assert abs(successes - n * probability) <= 5 * math.sqrt(
        n * probability * (1 - probability)
    )


def test_negative_samples_are_distinct_unrated_and_uniform(spark, medium_dir):
    examples = rows_of(training_data.implicit_training_set(spark, medium_dir))
    ratings = rows_of(
        expected_result("clean_ratings", medium_dir), "user_id", "movie_id", "rating"
    )
    labelled = [
        (user, movie, int(rating >= 3.5), False, (rating - 0.5) / 4.5)
        for user, movie, rating in ratings
    ]
    assert_same_rows([example for example in examples if not example[3]], labelled)

    negatives = [example[:2] for example in examples if example[2:] == (0, True, None)]
    assert len(negatives) == len(ratings)
    assert len({example[:2] for example in examples}) == len(examples)
    counts_by_axis = [Counter(rating[axis] for rating in ratings) for axis in (0, 1)]
    for axis, counts in enumerate(counts_by_axis):
        unrated_counts = {
            key: len(counts_by_axis[1 - axis]) - n for key, n in counts.items()
        }
        frequent_keys = {key for key, _ in counts.most_common(len(counts) // 2)}
        assert {pair[axis] for pair in negatives} <= counts.keys()
        probability = sum(unrated_counts[key] for key in frequent_keys) / sum(
            unrated_counts.values()
        )
        assert_plausible_share(
            sum(pair[axis] in frequent_keys for pair in negatives),
            len(negatives),
            probability,
        )


@pytest.mark.parametrize("n_free", [0, 5])
def test_samples_all_unrated_pairs_from_nearly_full_matrix(spark, n_free):
    pairs = list(product([-1, 0, 2**40, 7, 8, 9], range(7)))
    unrated_pairs = pairs[::8][:n_free]
    ratings = make_df(
        spark,
        RATINGS_SCHEMA,
        [(*pair, 4.0) for pair in pairs if pair not in unrated_pairs],
    )
    assert rows_of(sampling.sample_unrated_pairs(ratings)) == sorted(unrated_pairs)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = [
        (user, (user * 7 + step) % 90, 3.0) for user in range(80) for step in range(4)
    ]
    original_df = make_df(spark, RATINGS_SCHEMA, rows)
    reversed_df = make_df(spark, RATINGS_SCHEMA, rows[::-1]).repartition(3)

    def collect_samples(ratings, seed):
        recs = RandomBaseline.fit(ratings, seed).recommend(
            ratings.select("user_id").distinct(), ratings
        )
        samples = sampling.evaluation_samples(ratings, 5, 9, seed)
        return [
            rows_of(df)
            for df in (sampling.sample_unrated_pairs(ratings, seed), samples, recs)
        ]

    baseline = collect_samples(original_df, 1)
    assert collect_samples(reversed_df, 1) == baseline
    assert all(
        reseeded != original
        for reseeded, original in zip(collect_samples(original_df, 2), baseline)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_evaluation_samples_are_uniform_and_capped_at_population_size(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    test_rows = [
        row[:3]
        for row in rows_of(expected_result("split_random", data_dir))
        if row[3] == "test"
    ]
    populations = {
        "rating": (test_rows, 1000),
        "user": (sorted({(user, None, None) for user, _, _ in test_rows}), 200),
    }
    samples = rows_of(training_data.evaluation_samples(spark, data_dir))
    for kind, (population, size) in populations.items():
        row_numbers, sampled = zip(
            *((row[1], row[2:]) for row in samples if row[0] == kind)
        )
        assert row_numbers == tuple(range(1, min(size, len(population)) + 1))
        assert len(set(sampled) & set(population)) == len(sampled)
        assert_plausible_share(
            len(set(sampled) & set(population[: len(population) // 2])),
            len(sampled),
            0.5,
        )


def test_random_recommendations_are_uniform_without_duplicates(spark, small_dir):
    recs = rows_of(recommendations.random_baseline(spark, small_dir))
    users, movies = map(
        set,
        zip(
            *rows_of(expected_result("clean_ratings", small_dir), "user_id", "movie_id")
        ),
    )
    assert [row[:2] for row in recs] == list(product(sorted(users), range(1, 11)))
    assert len({(user, movie) for user, _, movie, _ in recs}) == len(recs)
    movie_counts = Counter(movie for _, _, movie, _ in recs)
    assert movie_counts.keys() == movies
    for count in movie_counts.values():
        assert_plausible_share(count, len(users), 10 / len(movies))
    assert all(0 <= score < 1 for *_, score in recs)
    assert_plausible_share(sum(score < 0.5 for *_, score in recs), len(recs), 0.5)


def test_random_recommendations_include_every_movie_in_small_catalogue(spark):
    ratings = make_df(spark, RATINGS_SCHEMA, [(1, 5, 3.0), (1, -6, 3.0), (2, 7, 3.0)])
    recs = RandomBaseline.fit(ratings).recommend(
        ratings.select("user_id").distinct(), ratings
    )
    assert rows_of(recs, "user_id", "movie_id") == list(product([1, 2], [-6, 5, 7]))
