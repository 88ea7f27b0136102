"""SVD++ training from additive statistics only, so the model does not depend on the number of shards.

SGD takes one small step per rating. Here all of an embedding row's steps in an epoch are applied as one update:
with gradient ``g`` and curvature ``h`` summed over its ratings, steps at learning rate ``r`` add up to
``g (1 - exp(-r h)) / h``. This is about ``r g`` for a row with few ratings and never overshoots for one with many.

A user's *effective factors* are the explicit factors plus the *feedback*: the sum of the rated movies' implicit
factors divided by the square root of their count. Most users are local to one shard, which recomputes their
feedback every epoch. Users with the most ratings are split across shards, so their feedback is stale by one merge.
They are reparameterized to make this harmless: the effective factors stay fixed while the feedback changes, so the
feedback affects only the regularization penalty on the explicit factors.
"""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

from reelwright.models.learner import Learner, Shard, padded_batches, init_random_rows

_INIT_STDDEV = 0.02


class ParameterViews(NamedTuple):
    """Column views of an embedding matrix. ``implicit`` is a movie's implicit factors or a user's feedback."""

    count: np.ndarray
    bias: np.ndarray
    factors: np.ndarray
    implicit: np.ndarray


class _SumViews(NamedTuple):
    """Column views of a matrix of statistics summed over each embedding row's ratings.

    For a user, ``implicit`` sums the rated movies' implicit factors. For a movie, it sums the raters' updates to
    its implicit factors, and ``load`` sums the fraction of the distance to each rater's optimum that they cover.
    """

    count: np.ndarray
    error: np.ndarray
    curvature: np.ndarray
    load: np.ndarray
    pull: np.ndarray
    implicit: np.ndarray


@dataclass(frozen=True)
class SvdppLearner(Learner):
    """Minimizes squared error plus an L2 penalty, weighted by ``regularization``, on each rating's user and movie rows."""

    factors: int
    learning_rate: float
    regularization: float
    mean_rating: float
    seed: int

    tables: ClassVar = {"user": ["user_id"], "movie": ["movie_id"]}

    def parts(self, rows: np.ndarray) -> ParameterViews:
        return ParameterViews(*np.split(rows, [1, 2, 2 + self.factors], axis=-1))

    def initial_rows(self, table: str, ids: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(ids), 2 + 2 * self.factors), np.float32)
        if table == "movie":
            self.parts(rows).factors[:] = init_random_rows(
                self.seed, table, ids, self.factors, _INIT_STDDEV
            )
        return rows

    def run_pass(self, shard: Shard, rng: np.random.Generator) -> dict[str, np.ndarray]:
        users = shard.weights["user"]
        is_shared = shard.is_shared["user"]
        user_sums, errors = self._sum_by_user(shard)
        movie_sums = self._sum_by_movie(
            shard, errors, *self._asked_moves(users, user_sums, is_shared)
        )
        users[~is_shared] = self.merge("user", users[~is_shared], user_sums[~is_shared])
        return {"user": user_sums[is_shared], "movie": movie_sums}

    def merge(self, table: str, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        rows = rows.copy()
        params = self.parts(rows)
        totals = self._sums(sums)
        penalty = self.regularization * totals.count
        params.count[:] = totals.count
        params.bias[:] += (totals.error - penalty * params.bias) * self._stride(
            totals.count + penalty
        )
        params.factors[:] += (totals.pull - penalty * params.factors) * self._stride(
            totals.curvature + penalty
        )
        if table == "user":
            feedback = totals.implicit / np.sqrt(totals.count)
            params.factors[:] -= feedback - params.implicit
            params.implicit[:] = feedback
        else:
            decay = self.learning_rate * penalty
            params.implicit[:] += (
                totals.implicit - decay * params.implicit
            ) * _damping(totals.load + decay)
        return rows

    def _sum_by_user(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Recompute the feedback of shard-local users in place. Return every user's sums and every rating's error."""
        users = self.parts(shard.weights["user"])
        movies = self.parts(shard.weights["movie"])
        movie_factors = np.ascontiguousarray(movies.factors)
        implicit_factors = np.ascontiguousarray(movies.implicit)
        movie_indices = shard.columns["movie_id"]
        squared_norms = np.vecdot(movie_factors, movie_factors)
        targets = (shard.columns["rating"] - self.mean_rating).astype(
            movie_factors.dtype
        ) - movies.bias[movie_indices, 0]
        sums = self._zero_sums(shard.weights["user"])
        errors = np.empty_like(targets)
        totals = self._sums(sums)
        for rows, rating_indices, is_valid in padded_batches(shard.columns["user_id"]):
            batch_movies = movie_indices[rating_indices]
            local_rows = rows[~shard.is_shared["user"][rows]]
            totals.count[rows, 0] = is_valid.sum(axis=1)
            # Sum in double precision so that the order of a user's ratings does not affect the result.
            totals.implicit[rows] = _weighted_sums(
                is_valid.astype(np.float64), implicit_factors[batch_movies]
            )
            users.implicit[local_rows] = totals.implicit[local_rows] / np.sqrt(
                totals.count[local_rows]
            )

            batch_factors = movie_factors[batch_movies]
            user_factors = users.factors[rows] + users.implicit[rows]
            errors[rating_indices] = (
                targets[rating_indices]
                - users.bias[rows]
                - np.einsum("rpf,rf->rp", batch_factors, user_factors)
            )
            _accumulate_sums(
                totals,
                rows,
                errors[rating_indices] * is_valid,
                batch_factors,
                squared_norms[batch_movies] * is_valid,
            )
        return sums, errors

    def _asked_moves(
        self, rows: np.ndarray, sums: np.ndarray, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each user's update to the implicit factors of their rated movies, and its ``load`` for damping."""
        users = self.parts(rows)
        totals = self._sums(sums)
        is_shared = is_shared[:, None]
        penalty = self.regularization * users.count
        gradients = np.where(is_shared, penalty * users.factors, totals.pull)
        curvatures = np.where(is_shared, penalty, totals.curvature)
        step_sizes = self._stride(curvatures)
        return (
            gradients * (step_sizes / np.sqrt(np.maximum(users.count, totals.count))),
            (step_sizes * curvatures)[:, 0],
        )

    def _sum_by_movie(
        self, shard: Shard, errors: np.ndarray, updates: np.ndarray, loads: np.ndarray
    ) -> np.ndarray:
        users = self.parts(shard.weights["user"])
        sums = self._zero_sums(shard.weights["movie"])
        user_factors = users.factors + users.implicit
        totals = self._sums(sums)
        squared_norms = np.vecdot(user_factors, user_factors)
        for rows, rating_indices, is_valid in padded_batches(shard.columns["movie_id"]):
            batch_users = shard.columns["user_id"][rating_indices]
            totals.count[rows, 0], totals.load[rows, 0] = is_valid.sum(
                axis=1
            ), np.vecdot(is_valid, loads[batch_users])
            totals.implicit[rows] = _weighted_sums(is_valid, updates[batch_users])
            _accumulate_sums(
                totals,
                rows,
                errors[rating_indices] * is_valid,
                user_factors[batch_users],
                squared_norms[batch_users] * is_valid,
            )
        return sums

    def _stride(self, curvature: np.ndarray) -> np.ndarray:
        """Return the effective step size for one epoch at the given curvature."""
        return self.learning_rate * _damping(self.learning_rate * curvature)

    def _zero_sums(self, rows: np.ndarray) -> np.ndarray:
        return np.zeros((len(rows), 4 + 2 * self.factors), rows.dtype)

    def _sums(self, sums: np.ndarray) -> _SumViews:
        return _SumViews(*np.hsplit(sums, [1, 2, 3, 4, 4 + self.factors]))


def _accumulate_sums(
    totals: _SumViews,
    rows: np.ndarray,
    errors: np.ndarray,
    factors: np.ndarray,
    squared_norms: np.ndarray,
) -> None:
    totals.error[rows, 0], totals.curvature[rows, 0] = errors.sum(
        axis=1
    ), squared_norms.sum(axis=1)
    totals.pull[rows] = _weighted_sums(errors, factors)


def _weighted_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the weighted sum of each row's vectors."""
    return (weights[:, None, :] @ vectors)[:, 0]


def _damping(x: np.ndarray) -> np.ndarray:
    """Return ``(1 - exp(-x)) / x``, using its limit of 1 at zero."""
    x = np.maximum(x, 1e-20)
    return -np.expm1(-x) / x
