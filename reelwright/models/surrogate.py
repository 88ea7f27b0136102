"""Bayesian optimization of blend weights.

A Gaussian process models the score over all positive weights that sum to 1, and the weights with the highest
expected improvement are tried next (Jones et al., "Efficient global optimization of expensive black-box functions",
1998). The surrogate holds one point per trial, so its cost does not depend on the size of the dataset.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import Self

import numpy as np

MAX_INITIAL_TRIALS = 10

# Grid of length scales and noise variances. The pair with the highest marginal likelihood is selected.
_LENGTH_SCALES = (0.1, 0.15, 0.25, 0.4, 0.6, 1.0)
_NOISE_LEVELS = (1e-4, 1e-3, 0.01, 0.03, 0.1)
_N_CANDIDATES = 2048


@dataclass(frozen=True)
class GaussianProcess:
    """A zero-mean, unit-variance process with a Matern 5/2 kernel, conditioned on noisy ``values`` at ``points``."""

    points: np.ndarray
    values: np.ndarray
    length: float
    noise: float

    @classmethod
    def fit(cls, points: np.ndarray, scores: np.ndarray) -> Self:
        """Standardize the scores and select the length scale and noise that maximize the marginal likelihood."""
        values = (scores - scores.mean()) / (scores.std() if np.ptp(scores) else 1.0)
        return max(
            (
                cls(points, values, *params)
                for params in product(_LENGTH_SCALES, _NOISE_LEVELS)
            ),
            key=cls.log_likelihood,
        )

    def log_likelihood(self) -> float:
        """Return the log marginal likelihood of the values, up to a constant."""
        whitened = self._whitening @ self.values
        return float(np.log(self._whitening.diagonal()).sum() - whitened @ whitened / 2)

    def predict(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior mean and standard deviation of the noise-free value at each point."""
        projections = self._whitening @ self._covariances(points)
        variances = 1 - np.square(projections).sum(axis=0)
        return (self._whitening @ self.values) @ projections, np.sqrt(
            variances.clip(1e-12)
        )

    def expected_improvement(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected improvement over the best posterior mean among the observed points."""
        means, stddevs = self.predict(points)
        z_scores = (means - self.predict(self.points)[0].max()) / stddevs
        cdf = np.vectorize(math.erfc)(-z_scores / math.sqrt(2)) / 2
        return stddevs * (
            z_scores * cdf + np.exp(-z_scores * z_scores / 2) / math.sqrt(2 * math.pi)
        )

    def believing(self, point: np.ndarray) -> Self:
        """Return a copy conditioned on the predicted mean at ``point`` (Kriging believer), to diversify a batch."""
        mean, _ = self.predict(point[None])
        return replace(
            self,
            points=np.vstack([self.points, point]),
            values=np.append(self.values, mean),
        )

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(
            np.linalg.cholesky(
                self._covariances(self.points) + self.noise * np.eye(len(self.points))
            )
        )

    def _covariances(self, points: np.ndarray) -> np.ndarray:
        scaled = math.sqrt(5) * _pairwise_distances(self.points, points) / self.length
        return (1 + scaled + scaled * scaled / 3) * np.exp(-scaled)


def maximize(
    objective: Callable[[list[list[float]]], Sequence[float]],
    n_weights: int,
    n_trials: int,
    batch_trials: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the search and return every trial's weights and score, in order. ``objective`` scores a batch per call.

    The initial batch contains uniform weights plus points chosen by farthest-point sampling. Trials never repeat.
    """
    if n_weights < 2 or n_trials < 1 or batch_trials < 1:
        raise ValueError("a search needs at least two weights and one trial")
    rng = np.random.default_rng(seed)
    trials = _sample_initial_trials(
        n_weights, min(n_trials, 2 * n_weights + 1, MAX_INITIAL_TRIALS), rng
    )
    scores = np.array(objective(trials.tolist()))
    while n_remaining := n_trials - len(trials):
        batch = _propose_trials(trials, scores, min(batch_trials, n_remaining), rng)
        trials = np.vstack([trials, batch])
        scores = np.append(scores, objective(batch.tolist()))
    return trials, scores


def _sample_initial_trials(
    n_weights: int, n_trials: int, rng: np.random.Generator
) -> np.ndarray:
    # Avoid the simplex boundary, because a single-model blend says little about the other models.
    candidates = (
        0.8 * rng.dirichlet(np.ones(n_weights), _N_CANDIDATES) + 0.2 / n_weights
    )
    trials = np.full((1, n_weights), 1 / n_weights)
    while len(trials) < n_trials:
        trials = np.vstack(
            [
                trials,
                candidates[
                    _pairwise_distances(trials, candidates).min(axis=0).argmax()
                ],
            ]
        )
    return trials


def _propose_trials(
    trials: np.ndarray, scores: np.ndarray, n_trials: int, rng: np.random.Generator
) -> np.ndarray:
    """Select each trial by expected improvement from new candidates, sampled uniformly and near the best trial."""
    surrogate = GaussianProcess.fit(trials, scores)
    batch = []
    concentrations = np.ones(trials.shape[1]), 1 + 100 * trials[scores.argmax()]
    for _ in range(n_trials):
        candidates = np.vstack(
            [rng.dirichlet(alpha, _N_CANDIDATES) for alpha in concentrations]
        )
        batch.append(candidates[surrogate.expected_improvement(candidates).argmax()])
        surrogate = surrogate.believing(batch[-1])
    return np.array(batch)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right, axis=-1)
