"""A latent-factor rating model: mean + user bias + movie bias + user factors . movie factors."""

from dataclasses import asdict, dataclass
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame

from reelwright.functions.arrays import iter_chunk_slices
from reelwright.functions.columns import literal
from reelwright.functions.numbers import clip_rating
from reelwright.models.base import RatingPredictor
from reelwright.models.learner import Learner, Shard, padded_batches, init_random_rows
from reelwright.models.retrieval import FACTOR_NORM, top_n_unseen_bounded, score_pairs
from reelwright.models.training import SHARD_EXAMPLES, Trainer
from reelwright.operators.cleaning import PAIR
from reelwright.operators.ranking import top_overall
from reelwright.settings import (
    DEFAULT_RATING,
    LIST_LENGTH,
    MAX_RATING,
    MIN_RATING,
    SEED,
)

# Pseudo-counts that shrink biases and factors toward zero, which stabilizes users and movies with few ratings.
_BIAS_PRIOR = 2
_FACTOR_PRIOR = 20
_INIT_STDDEV = 0.1
_BATCH_RATINGS = 2048


@dataclass(frozen=True)
class FactorSettings:
    factors: int = 100
    passes: int = 20
    regularization: float = 0.1


@dataclass(frozen=True)
class FactorModel(RatingPredictor):
    """Matrix factorization model. ``users`` and ``movies`` hold one ``vector`` per natural id: bias, then factors."""

    users: DataFrame
    movies: DataFrame
    mean_rating: float
    parameters: dict

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: FactorSettings = FactorSettings(),
        seed: int = SEED,
        shard_ratings: int = SHARD_EXAMPLES,
    ) -> Self:
        """Fit on materialized, cleaned ratings. Apart from rounding, the model does not depend on ``shard_ratings``."""
        mean = ratings.selectExpr(f"coalesce(avg(rating), {DEFAULT_RATING}D)").first()[
            0
        ]
        learner = FactorLearner(settings.factors, settings.regularization, mean, seed)
        trainer = Trainer(
            ratings.select(*PAIR, "rating"), [learner], "user_id", shard_ratings
        )
        users, movies = trainer.fit(settings.passes).finish(
            user="user_id", movie="movie_id"
        )
        return cls(users, movies, mean, {**asdict(settings), "seed": seed})

    def predict(self, pairs: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Predict ratings. Unknown users and movies contribute zero; the ``known`` column is true if both are known."""
        scored = score_pairs(
            pairs, self.users, self.movies, 1 + self.parameters["factors"], score_rows
        )
        return scored.selectExpr(
            *pairs.columns, "known", f"{self._as_rating('raw_score')} AS prediction"
        )

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return each user's top ``n`` movies by predicted rating. Users unknown to the model are omitted."""
        user_vectors = self.users.join(users, "user_id", "left_semi")
        recs = top_n_unseen_bounded(
            user_vectors.selectExpr(
                "*", f"array(vector[0], 1D, {FACTOR_NORM}) AS point"
            ),
            self.movies.selectExpr(
                "*",
                f"array(1D, vector[0], {FACTOR_NORM}) AS point",
                "vector[0] AS promise",
            ),
            history if exclude_seen else history.limit(0),
            score_all,
            n,
        )
        return recs.selectExpr(*PAIR, f"{self._as_rating('score')} AS score", "rank")

    def for_strangers(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return the top ``n`` movies by bias, the only signal available for cold-start users."""
        top_movies = top_overall(
            self.movies.selectExpr("movie_id", "vector[0] AS bias"),
            ["-bias", "movie_id"],
            n,
        )
        return top_movies.selectExpr(
            "movie_id", f"{self._as_rating('bias')} AS score", "rank"
        )

    def _as_rating(self, score_expr: str) -> str:
        return clip_rating(f"{literal(self.mean_rating)} + {score_expr}")


def score_rows(users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Return the predicted offset from the mean rating for each row-aligned user-movie pair."""
    return (users[:, 1:] * movies[:, 1:]).sum(axis=1) + users[:, 0] + movies[:, 0]


def score_all(users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Return the predicted offset from the mean rating for every user-movie combination."""
    scores = np.column_stack([np.ones(len(users), np.float32), users[:, 1:]]) @ movies.T
    scores += users[:, :1]
    return scores


@dataclass(frozen=True)
class FactorLearner(Learner):
    """Alternating least squares with one step per row per pass instead of a full solve.

    This runs in time linear in the number of factors and needs no learning rate. Users whose ratings are all in
    one shard are updated by exact line search. Movies and users that span shards are then updated by their gradient
    divided by a curvature bound. Both are plain sums over ratings, so the result does not depend on the shard count.
    """

    factors: int
    regularization: float
    mean_rating: float
    seed: int
    held_out_fold: int | None = None

    tables: ClassVar = {"user": ["user_id"], "movie": ["movie_id"]}

    def initial_rows(self, table: str, ids: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(ids), 1 + self.factors), np.float32)
        if table == "movie":
            rows[:, 1:] = init_random_rows(
                self.seed, table, ids, self.factors, _INIT_STDDEV
            )
        return rows

    def run_pass(self, shard: Shard, rng: np.random.Generator) -> dict[str, np.ndarray]:
        """Run one training pass. User updates also return their residuals, so each rating is predicted only once."""
        users = shard.weights["user"]
        movies = shard.weights["movie"]
        is_shared_user = shard.is_shared["user"]
        train_idx = np.flatnonzero(self._is_trained_on(shard))
        user_idx, movie_idx, ratings = (
            shard.columns[name].take(train_idx) for name in (*PAIR, "rating")
        )
        targets = (ratings - self.mean_rating).astype(np.float32)
        errors = np.empty_like(targets)
        shared_idx = np.flatnonzero(is_shared_user[user_idx])
        for rows, examples, valid_mask in padded_batches(
            user_idx, ~is_shared_user[user_idx]
        ):
            user_vectors = users.take(rows, axis=0)
            movie_vectors = movies.take(movie_idx.take(examples), axis=0)
            errors[examples] = self._search_line(
                user_vectors, movie_vectors, targets.take(examples), valid_mask
            )
            users[rows] = user_vectors
        for chunk in iter_chunk_slices(len(shared_idx), _BATCH_RATINGS):
            examples = shared_idx[chunk]
            errors[examples] = targets[examples] - score_rows(
                users[user_idx[examples]], movies[movie_idx[examples]]
            )
        return {
            "user": _gradients(
                is_shared_user,
                user_idx[shared_idx],
                movie_idx[shared_idx],
                errors[shared_idx],
                movies,
            ),
            "movie": _gradients(
                shard.is_shared["movie"], movie_idx, user_idx, errors, users
            ),
        }

    def merge(self, table: str, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        counts, curvatures, errors, neg_gradients = np.hsplit(sums, [1, 2, 3])
        biases, factors = np.hsplit(rows, [1])
        penalties = self.regularization * (counts + _FACTOR_PRIOR)
        bias_steps = (errors - _BIAS_PRIOR * biases) / (counts + _BIAS_PRIOR)
        return rows + np.hstack(
            [
                bias_steps,
                (neg_gradients - penalties * factors)
                / (curvatures + penalties + 1e-20),
            ]
        )

    def measure(self, shard: Shard) -> dict[str, float]:
        held_out = np.flatnonzero(~self._is_trained_on(shard))
        errors = np.empty(len(held_out))
        for chunk in iter_chunk_slices(len(held_out), _BATCH_RATINGS):
            users, movies = (
                shard.weights[side][shard.columns[f"{side}_id"][held_out[chunk]]]
                for side in self.tables
            )
            predicted = self.mean_rating + score_rows(users, movies)
            errors[chunk] = (
                np.clip(predicted, MIN_RATING, MAX_RATING)
                - shard.columns["rating"][held_out[chunk]]
            )
        return (
            {
                "n": len(errors),
                "squared": errors @ errors,
                "absolute": np.abs(errors).sum(),
            }
            if len(errors)
            else {}
        )

    def _search_line(
        self,
        user_vectors: np.ndarray,
        movie_vectors: np.ndarray,
        targets: np.ndarray,
        valid_mask: np.ndarray,
    ) -> np.ndarray:
        """Update user vectors in place by exact line search on a padded batch of ratings. Return the new residuals."""
        counts = valid_mask.sum(axis=1)
        biases = user_vectors[:, 0].copy()
        # Temporarily set the user bias to 1 so that the full dot product includes the movie bias.
        user_vectors[:, 0] = 1
        errors = (
            targets - biases[:, None] - np.vecdot(movie_vectors, user_vectors[:, None])
        )
        bias_steps = (np.vecdot(errors, valid_mask) - _BIAS_PRIOR * biases) / (
            counts + _BIAS_PRIOR
        )
        errors -= bias_steps[:, None]

        penalty = self.regularization * (counts + _FACTOR_PRIOR)
        direction = _weighted_sums(errors * valid_mask, movie_vectors)
        direction -= penalty[:, None] * user_vectors
        direction[:, 0] = 0
        score_deltas = np.vecdot(movie_vectors, direction[:, None])
        slope = np.vecdot(direction, direction)
        step_size = (
            slope
            / (
                np.vecdot(score_deltas * valid_mask, score_deltas)
                + penalty * slope
                + 1e-20
            )
        )[:, None]
        direction *= step_size
        user_vectors += direction
        user_vectors[:, 0] = biases + bias_steps
        return errors - step_size * score_deltas

    def _is_trained_on(self, shard: Shard) -> np.ndarray:
        if self.held_out_fold is None:
            return np.ones(len(shard.columns["rating"]), bool)
        return shard.columns["fold"] != self.held_out_fold


def _gradients(
    is_shared: np.ndarray,
    row_idx: np.ndarray,
    other_idx: np.ndarray,
    errors: np.ndarray,
    other_table: np.ndarray,
) -> np.ndarray:
    """Sum 1, ``|v|^2``, error and ``error * v`` over each shared row's ratings, with ``v`` from ``other_table``."""
    sq_norms = np.vecdot(other_table[:, 1:], other_table[:, 1:])
    positions = (np.cumsum(is_shared) - 1).take(row_idx)
    sums = np.zeros((is_shared.sum(), 2 + other_table.shape[1]), np.float32)
    for rows, examples, valid_mask in padded_batches(positions):
        vectors = other_table.take(other_idx.take(examples), axis=0)
        sums[rows, 3:] = _weighted_sums(errors.take(examples) * valid_mask, vectors)[
            :, 1:
        ]
    for column, weights in enumerate([None, sq_norms.take(other_idx), errors]):
        sums[:, column] = np.bincount(positions, weights, len(sums))
    return sums


def _weighted_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    # NumPy's matmul takes a slow path when the inner dimension is 1.
    return (
        weights * vectors[:, 0]
        if weights.shape[1] == 1
        else (weights[:, None, :] @ vectors)[:, 0]
    )
