import tracemalloc
from copy import deepcopy
from unittest.mock import Mock

import numpy as np

from reelwright.models import layers
from reelwright.models.learner import NETWORK, Shard
from reelwright.models.neural import RATING_LEARNER


def test_embedding_update_uses_scatter_add_only_for_duplicate_indices(monkeypatch):
    rng = np.random.default_rng(0)
    embeddings = rng.random((900, 8), np.float32)
    gradients = rng.random((200, 8), np.float32)
    indices = np.append(rng.integers(900, size=190), [7] * 10)
    expected = embeddings.copy()
    for index, gradient in zip(indices, gradients):
        expected[index] += gradient * np.float32(
            -0.1 / np.sqrt((indices == index).sum())
        )
    monkeypatch.setattr(layers, "add_rows", add_rows_spy := Mock(wraps=layers.add_rows))
    layers.update_embedding_rows(embeddings, indices, gradients, 0.1)
    assert np.array_equal(embeddings, expected)
    assert len(add_rows_spy.call_args.args[1]) == len(indices) - len(set(indices))


def test_run_pass_copies_shared_rows_once_and_returns_deltas():
    rng = np.random.default_rng(1)
    ids = {"user": np.arange(50), "movie": np.arange(40_000)}
    columns = {f"{table}_id": rng.choice(ids[table], 2000) for table in ids}
    columns |= {
        "target": rng.random(2000, np.float32),
        "is_held_out": np.zeros(2000, bool),
    }
    initial = {table: RATING_LEARNER.initial_rows(table, ids[table]) for table in ids}
    initial[NETWORK] = RATING_LEARNER.initial_network()
    is_shared = {table: np.arange(len(rows)) != 20 for table, rows in initial.items()}
    shard, trained = (Shard(columns, deepcopy(initial), is_shared) for _ in range(2))
    RATING_LEARNER.descend(trained, np.random.default_rng(2))

    tracemalloc.start()
    updates = RATING_LEARNER.run_pass(shard, np.random.default_rng(2))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for table, mask in is_shared.items():
        assert np.array_equal(
            updates[table][:, 1:], (trained.weights[table] - initial[table])[mask]
        )
        assert np.array_equal(
            shard.weights[table],
            np.where(mask[:, None], initial[table], trained.weights[table]),
        )
    assert peak_bytes < 1.5 * initial["movie"].nbytes
