import numpy as np
import pyarrow as pa
import pytest

from reelwright.functions.arrays import to_lists
from reelwright.models import retrieval


def test_logsumexp_batches_sessions_to_limit_catalogue_scans():
    rng, target_counts = np.random.default_rng(0), []
    states = rng.normal(0, 200, (500, 3))
    targets = rng.normal(size=(20_000, 3)).astype(np.float32)
    users = pa.table({"user_id": np.arange(500), "vector": to_lists(states)})
    movies = pa.table({"movie_id": np.arange(20_000), "vector": to_lists(targets)})

    def compute_logits(state_batch: np.ndarray, target_batch: np.ndarray) -> np.ndarray:
        target_counts.append(len(target_batch))
        return state_batch @ target_batch.T

    actual = pa.concat_tables(
        map(pa.table, retrieval._logsumexp_for_tile(users, movies, compute_logits))
    )
    assert actual["user_id"].to_pylist() == list(range(500))
    assert actual["log_mass"].to_pylist() == pytest.approx(
        np.logaddexp.reduce(states @ targets.T, axis=1), rel=1e-12
    )
    assert sum(target_counts) <= 2 * len(targets)
