from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from reelwright.models import recurrent
from reelwright.models.learner import NETWORK, Shard
from reelwright.models.recurrent import RecurrentLearner, RecurrentModel
from reelwright.models.training import Trainer
from tests.support import make_df, rows_of
from tests.test_training import numerical_gradient

LEARNER = RecurrentLearner(embedding_size=3, units=4, batch_size=32)


def make_shard(sequences: list[tuple[int, list[int]]]) -> Shard:
    """Build a shard of shuffled samples from user sequences, with random weights for a 20-movie catalogue."""
    rng, rows = np.random.default_rng(0), []
    for user, movies in sequences:
        for position in range(1, len(movies)):
            history = movies[max(0, position - 10) : position]
            rows.append(
                (
                    user,
                    movies[position],
                    history[:1] * (10 - len(history)) + history,
                    len(history),
                    False,
                )
            )
    rng.shuffle(rows)
    columns = dict(
        zip(
            ("user_id", "movie_id", "history", "length", "is_held_out"),
            map(np.array, zip(*rows)),
        )
    )
    shapes = {
        "watched": (20, 3),
        "target": (20, 4),
        NETWORK: LEARNER.layout.zeros().shape,
    }
    return Shard(
        columns,
        {table: rng.normal(0, 0.6, shape) for table, shape in shapes.items()},
        {},
    )


def test_epoch_uses_every_training_sample_and_encodes_shared_prefixes_once(monkeypatch):
    shard = make_shard(
        list(enumerate(np.random.default_rng(1).integers(20, size=(70, 11)).tolist()))
    )
    shard.columns["is_held_out"][::16] = True
    learn_from = RecurrentLearner.learn_from
    batches = []
    monkeypatch.setattr(
        RecurrentLearner,
        "learn_from",
        lambda *args: batches.append(args[2]) or learn_from(*args),
    )
    monkeypatch.setattr(
        recurrent, "_gated_layer", layer_spy := Mock(wraps=recurrent._gated_layer)
    )
    LEARNER.descend(shard, np.random.default_rng(2))
    assert sorted(np.concatenate(batches)) == list(
        np.flatnonzero(~shard.columns["is_held_out"])
    )
    assert {len(batch) for batch in batches[:-1]} == {32}
    assert sum(
        len(call.args[2]) for call in layer_spy.call_args_list
    ) / LEARNER.n_layers <= 10 * (70 + len(batches))


def test_shared_prefix_gradients_match_independently_encoded_histories():
    # Cover long and repeating sequences, and a user whose sequences diverge after a common prefix.
    shard = make_shard(
        [
            (0, list(range(14))),
            (1, [5] * 13),
            (2, [1, 2, 3, 4]),
            (2, [1, 7, 3, 4, 6]),
            (3, [1, 2]),
        ]
    )
    batch, run_ids = recurrent._shuffled_runs(
        shard, np.arange(len(shard.columns["length"])), np.random.default_rng(3)
    )
    assert len(set(run_ids)) < len(batch) / 2
    layers, gradients = (
        LEARNER.layout.views(shard.weights[NETWORK].copy()) for _ in range(2)
    )
    histories = [
        shard.columns["history"][row, -shard.columns["length"][row] :] for row in batch
    ]
    inputs = shard.weights["watched"][np.concatenate(histories)]
    lengths = shard.columns["length"][batch]
    targets = shard.weights["target"][shard.columns["movie_id"][batch]]

    def compute_total_loss() -> float:
        exp_logits = np.exp(LEARNER.encode(layers, inputs, lengths)[0] @ targets.T)
        return np.log1p(
            (exp_logits * (run_ids[:, None] != run_ids)).sum(axis=1)
            / exp_logits.diagonal()
        ).sum()

    LEARNER.learn_from(
        shard,
        batch,
        SimpleNamespace(layers=layers, gradients=gradients, step=lambda: None),
        run_ids,
    )
    for name, layer in layers.items():
        assert gradients[name] == pytest.approx(
            numerical_gradient(compute_total_loss, layer), abs=1e-6
        )


def test_single_overflow_sample_does_not_create_extra_shard(spark, monkeypatch):
    rows = [
        (user, (user + position) % 20, position, 2)
        for user in range(24 * 50 + 1)
        for position in (1, 2)
    ]
    steps = make_df(
        spark, "user_id bigint, movie_id bigint, place int, seq_length bigint", rows
    )
    fit, trainers = Trainer.fit_until_stalled, []
    monkeypatch.setattr(
        Trainer,
        "fit_until_stalled",
        lambda *args: trainers.append(args[0]) or fit(*args),
    )
    RecurrentModel.fit(
        steps,
        steps.select("movie_id").distinct(),
        LEARNER,
        max_passes=1,
        shard_samples=50,
    )
    shard_sizes = [
        size for _, size in rows_of(trainers[0].examples.groupBy("shard").count())
    ]
    assert (len(shard_sizes), sum(shard_sizes)) == (24, 24 * 50 + 1)
