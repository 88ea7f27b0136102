from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from reelwright.models.factors import FactorModel, FactorSettings
from reelwright.models.learner import Shard
from reelwright.models.svdpp import SvdppModel, SvdppSettings
from reelwright.models.svdpp_learner import SvdppLearner
from reelwright.operators.evaluation import rating_errors
from reelwright.runtime.scratch import materialize
from tests.support import make_df, rows_of
from tests.test_training import RATINGS_SCHEMA, low_rank_ratings, numerical_gradient


def arrays_by_id(df) -> dict[int, list[np.ndarray]]:
    return {row[0]: list(map(np.array, row[1:])) for row in rows_of(df)}


def summed_feedback(
    model: SvdppModel, train_rows: list[tuple]
) -> dict[int, np.ndarray]:
    movie_params = arrays_by_id(model.movies)
    implicit_by_user = defaultdict(list)
    for user, movie, *_ in train_rows:
        implicit_by_user[user].append(movie_params[movie][2])
    return {
        user: np.sum(vectors, axis=0) / len(vectors) ** 0.5
        for user, vectors in implicit_by_user.items()
    }


def test_update_with_small_learning_rate_matches_finite_difference_gradient():
    rng = np.random.default_rng(0)
    learning_rate = 1e-7
    reg_param = 0.3
    learner = SvdppLearner(3, learning_rate, reg_param, 3.5, seed=0)
    user_ids = np.array([0, 0, 0, 1, 1, 2, 3, 3, 3, 3])
    movie_ids = np.array([0, 1, 2, 1, 3, 1, 0, 2, 3, 4])
    users = rng.normal(size=(4, 8))
    movies = rng.normal(size=(5, 8))
    ratings = rng.uniform(1, 5, 10)
    user = learner.parts(users)
    movie = learner.parts(movies)

    def compute_loss() -> float:
        total = 0.0
        for u, i, rating in zip(user_ids, movie_ids, ratings):
            feedback = movie.implicit[movie_ids[user_ids == u]].sum(axis=0) / np.sqrt(
                np.sum(user_ids == u)
            )
            error = (
                rating
                - 3.5
                - user.bias[u, 0]
                - movie.bias[i, 0]
                - movie.factors[i] @ (user.factors[u] + feedback)
            )
            params = np.hstack(
                [
                    user.bias[u],
                    user.factors[u],
                    movie.bias[i],
                    movie.factors[i],
                    movie.implicit[i],
                ]
            )
            total += (error**2 + reg_param * params @ params) / 2
        return total

    weights = {"user": users.copy(), "movie": movies}
    is_shared = {"user": np.zeros(4, bool), "movie": np.ones(5, bool)}
    sums = learner.run_pass(
        Shard(
            {"user_id": user_ids, "movie_id": movie_ids, "rating": ratings},
            weights,
            is_shared,
        ),
        rng,
    )
    new_user = learner.parts(weights["user"])
    new_movie = learner.parts(learner.merge("movie", movies, sums["movie"]))
    for before, after in zip(
        [*user[1:3], *movie[1:]], [*new_user[1:3], *new_movie[1:]]
    ):
        assert (before - after) / learning_rate == pytest.approx(
            numerical_gradient(compute_loss, before), rel=1e-4, abs=1e-4
        )


def test_model_is_independent_of_shard_count_with_user_skew(spark):
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, low_rank_ratings()))
    few_shard_model, many_shard_model = (
        SvdppModel.fit(ratings, SvdppSettings(4, 4, 0.1), shard_ratings=size)
        for size in (10**6, 360)
    )
    assert ratings.count() / 360 > 48
    for left_df, right_df in [
        (few_shard_model.users, many_shard_model.users),
        (few_shard_model.movies, many_shard_model.movies),
    ]:
        assert np.allclose(
            *(
                [np.hstack(row[1:]) for row in rows_of(df)]
                for df in (left_df, right_df)
            ),
            atol=1e-3,
        )

    user_params = arrays_by_id(many_shard_model.users)
    expected = summed_feedback(many_shard_model, low_rank_ratings())
    assert np.abs(expected[0]).max() > 1e-3
    assert all(
        user_params[user][2] == pytest.approx(feedback, abs=1e-5)
        for user, feedback in expected.items()
    )


def test_implicit_feedback_lowers_rmse_versus_factor_model(spark):
    rng, rows = np.random.default_rng(1), []
    for user in range(600):
        # Each cohort rates from its own 20 movies, always with the same score. Ratings of two polarizing movies are held out for half of the users.
        cohort, fold = user % 2, user // 2 % 2
        rows += [
            (user, 20 * cohort + movie, 3.0, 0)
            for movie in rng.choice(20, 6, replace=False).tolist()
        ]
        rows += [
            (user, 100 + target_cohort, 4.5 if target_cohort == cohort else 1.5, fold)
            for target_cohort in range(2)
        ]
    ratings = materialize(make_df(spark, RATINGS_SCHEMA, rows))
    train = ratings.filter("fold = 0")
    test = ratings.filter("fold = 1")
    models = SvdppModel.fit(train, SvdppSettings(4, 15, 0.1)), FactorModel.fit(
        train, FactorSettings(4, 10, 0.02)
    )
    svdpp_rmse, baseline_rmse = (
        rating_errors(model.predict(test)).first().rmse for model in models
    )
    assert svdpp_rmse < 0.6 * baseline_rmse


def test_large_learning_rate_does_not_diverge():
    users, movies, ratings, _ = map(np.array, zip(*low_rank_ratings()))
    ids = {"user": np.unique(users), "movie": np.unique(movies)}
    learner = SvdppLearner(4, 100.0, 0.02, 3.0, seed=0)
    shard = Shard(
        {
            "user_id": ids["user"].searchsorted(users),
            "movie_id": ids["movie"].searchsorted(movies),
            "rating": ratings,
        },
        {
            table: learner.initial_rows(table, table_ids)
            for table, table_ids in ids.items()
        },
        {"user": ids["user"] == 0, "movie": ids["movie"] >= 0},
    )
    for epoch_learner in [learner] * 60 + [replace(learner, learning_rate=0.0)]:
        for table, sums in epoch_learner.run_pass(shard, None).items():
            shared_mask = shard.is_shared[table]
            shard.weights[table][shared_mask] = epoch_learner.merge(
                table, shard.weights[table][shared_mask], sums
            )
    user, movie = (
        learner.parts(shard.weights[table][shard.columns[f"{table}_id"]])
        for table in ids
    )
    predictions = (
        3
        + (user.bias + movie.bias)[:, 0]
        + np.vecdot(movie.factors, user.factors + user.implicit)
    )
    assert np.sqrt(np.mean(np.square(predictions - ratings))) < 0.5 * ratings.std()
