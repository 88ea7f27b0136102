import numpy as np
import pytest

from reelwright.models.surrogate import GaussianProcess, maximize
from reelwright.plans.serving import hybrid_bayesian_search
from tests.support import rows_of


def test_gaussian_process_matches_closed_form_posterior():
    rng = np.random.default_rng(0)
    points = rng.dirichlet([1, 1, 1], 13)
    values = rng.normal(size=8)
    scaled_distances = (
        np.sqrt(5) * np.linalg.norm(points[:, None] - points, axis=2) / 0.3
    )
    covariances = (1 + scaled_distances + scaled_distances**2 / 3) * np.exp(
        -scaled_distances
    )
    train_cov = covariances[:8, :8] + 0.01 * np.eye(8)
    cross_cov = covariances[:8, 8:]

    gp = GaussianProcess(points[:8], values, length=0.3, noise=0.01)
    means, stddevs = gp.predict(points[8:])
    assert means == pytest.approx(cross_cov.T @ np.linalg.solve(train_cov, values))
    assert stddevs**2 == pytest.approx(
        1 - np.diag(cross_cov.T @ np.linalg.solve(train_cov, cross_cov))
    )
    deviance = (
        values @ np.linalg.solve(train_cov, values) + np.linalg.slogdet(train_cov)[1]
    )
    assert gp.log_likelihood() == pytest.approx(-deviance / 2)
    improvements = (
        rng.normal(means, stddevs, (400_000, 5)) - gp.predict(points[:8])[0].max()
    )
    assert gp.expected_improvement(points[8:]) == pytest.approx(
        improvements.clip(0).mean(axis=0), abs=2e-3
    )


@pytest.mark.parametrize(
    "peak",
    [(0.83, 0.17), (0.64, 0.07, 0.29), (0.02, 0.95, 0.03), (0.45, 0.05, 0.15, 0.35)],
)
def test_bayesian_search_outperforms_coarse_grid_in_30_trials(peak):
    batch_sizes = []

    def score(candidates: list[list[float]]) -> np.ndarray:
        batch_sizes.append(len(candidates))
        return -np.square(np.subtract(candidates, peak)).sum(axis=1)

    weights, scores = maximize(score, len(peak), n_trials=30, batch_trials=2, seed=1)
    assert np.abs(weights[scores.argmax()] - peak).max() < 0.03
    assert (
        (weights[0] == 1 / len(peak)).all()
        and weights.min() > 0
        and weights.sum(axis=1) == pytest.approx(1)
    )
    assert (
        len(np.unique(weights, axis=0)) == sum(batch_sizes) == 30
        and batch_sizes[0] <= 10
        and max(batch_sizes[1:]) == 2
    )


def test_first_trial_is_best_when_there_are_no_users(spark, empty_dir):
    trials = rows_of(
        hybrid_bayesian_search(spark, empty_dir, n_trials=9),
        "trial",
        "n_users",
        "score",
        "is_best",
    )
    assert trials == [(trial, 0, 0.0, trial == 1) for trial in range(1, 10)]
