"""A recurrent network that predicts a user's next movie from their most recently liked movies."""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.arrays import (
    iter_chunk_slices,
    flatten,
    log_sum_exp,
    sigmoid,
    to_lists,
    to_matrix,
)
from reelwright.functions.columns import to_aliased_columns, collect_sorted_list
from reelwright.models.base import Recommender
from reelwright.models.layers import (
    Adam,
    Layers,
    WeightLayout,
    update_embedding_rows,
    has_full_batches,
    network_batches,
)
from reelwright.models.learner import NETWORK, SgdLearner, Shard, init_random_rows
from reelwright.models.retrieval import (
    FACTOR_NORM,
    top_n_unseen_bounded,
    with_probabilities,
)
from reelwright.models.training import Metrics, Trainer
from reelwright.operators.cleaning import PAIR
from reelwright.operators.partitioning import (
    reshuffle_for_skew_join,
    repartition_by_key,
)
from reelwright.operators.sequences import (
    HISTORY_LENGTH,
    deduplicate_histories,
    sequence_steps,
    with_history,
)
from reelwright.runtime.scratch import materialize
from reelwright.settings import LIST_LENGTH, SEED

MAX_PASSES = 50
# Stop early once PATIENCE consecutive epochs fail to reduce the validation loss by MIN_GAIN.
PATIENCE, MIN_GAIN = 2, 0.01

_SAMPLES_PER_HELD_OUT = 16
# A sequence sample costs hundreds of times more to train on than a rating, so shards are smaller.
_SHARD_SAMPLES = 100_000
_CHUNK_SESSIONS = 512


@dataclass(frozen=True)
class RecurrentLearner(SgdLearner):
    """Stacked gated recurrent units (GRUs), trained to predict each history's target using in-batch negatives.

    Popular movies appear as negatives as often as they do as targets. The network therefore learns a movie's lift
    over its base rate given a history, and no task needs the full catalogue.

    Each of a user's earliest histories is a prefix of the next, forming a *run*. Encoding the longest history yields
    every hidden state of the run, so a batch encodes the run once and still gets exact gradients for every sample.
    """

    embedding_size: int = 128
    units: int = 256
    n_layers: int = 2
    batch_size: int = 256
    learning_rate: float = 0.001
    embedding_rate: float = 0.1
    seed: int = SEED

    tables: ClassVar = {"watched": ["history"], "target": ["movie_id"]}
    # An epoch's compute far outweighs its communication overhead, so each shard can have its own core.
    crew_shards: ClassVar = 1

    @property
    def layout(self) -> WeightLayout:
        shapes = {}
        for depth in range(self.n_layers):
            shapes[f"input_{depth}"] = (
                self.units if depth else self.embedding_size,
                3 * self.units,
            )
            shapes[f"state_{depth}"] = (self.units, 3 * self.units)
            shapes[f"bias_{depth}"] = (3 * self.units,)
        return WeightLayout(shapes)

    def initial_rows(self, table: str, ids: np.ndarray) -> np.ndarray:
        if table == "target":
            return np.zeros((len(ids), self.units), np.float32)
        return init_random_rows(
            self.seed, table, ids, self.embedding_size, deviation=0.3
        )

    def initial_network(self) -> np.ndarray:
        return self.layout.initial(self.seed)

    def descend(self, shard: Shard, rng: np.random.Generator) -> None:
        optimizer = Adam(self.layout, shard.weights[NETWORK], self.learning_rate)
        train_indices = np.flatnonzero(~shard.columns["is_held_out"])
        if not has_full_batches(len(train_indices), self.batch_size):
            # A single run could fill a smaller batch, leaving its samples with no negatives.
            for batch in network_batches(train_indices, self.batch_size, rng):
                self.learn_from(shard, batch, optimizer)
            return
        train_indices, runs = _shuffled_runs(shard, train_indices, rng)
        for chunk in iter_chunk_slices(len(train_indices), self.batch_size):
            self.learn_from(shard, train_indices[chunk], optimizer, runs[chunk])

    def updated_rows(self, shard: Shard, table: str) -> np.ndarray:
        rows = (
            shard.columns["movie_id"]
            if table == "target"
            else shard.columns["history"][:, -1]
        )
        return rows[~shard.columns["is_held_out"]]

    def measure(self, shard: Shard) -> dict[str, float]:
        layers = self.layout.views(shard.weights[NETWORK])
        held_out = np.flatnonzero(shard.columns["is_held_out"])
        loss = 0.0
        for chunk in iter_chunk_slices(len(held_out), self.batch_size):
            _, states, _ = self._read(shard, held_out[chunk], layers)
            logits = (
                states
                @ shard.weights["target"][shard.columns["movie_id"][held_out[chunk]]].T
            )
            loss += float((log_sum_exp(logits) - logits.diagonal()).sum())
        return {"n": len(held_out), "loss": loss}

    def encode(
        self,
        layers: Layers,
        inputs: np.ndarray,
        lengths: np.ndarray,
        output_indices: np.ndarray | None = None,
    ) -> tuple[np.ndarray, Callable]:
        """Return each session's final hidden state, given the concatenated embeddings of all sessions.

        If ``output_indices`` (distinct row indices into ``inputs``) is given, return the states at those rows instead.
        Also returns a backward function that takes the loss gradient with respect to those states, writes the
        layer gradients and returns the gradient with respect to the inputs.
        """
        # Right-align the sessions and sort longest first, so the active sessions at each timestep form a prefix.
        session_order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[session_order]
        sorted_lengths = lengths[session_order]
        step_indices = [
            ends[sorted_lengths >= offset] - offset
            for offset in range(lengths.max(), 0, -1)
        ]
        order = np.concatenate(step_indices)
        bounds = np.cumsum([0, *map(len, step_indices)])
        inverse_order = np.argsort(order)
        output_rows = inverse_order[
            np.cumsum(lengths) - 1 if output_indices is None else output_indices
        ]

        activations, backward_fns = inputs[order], []
        for depth in range(self.n_layers):
            activations, backward = _gated_layer(layers, depth, activations, bounds)
            backward_fns.append(backward)

        def backpropagate(output_grad: np.ndarray, gradients: Layers) -> np.ndarray:
            grad = np.zeros_like(activations)
            grad[output_rows] = output_grad
            for layer_backward in reversed(backward_fns):
                grad = layer_backward(grad, gradients)
            return grad[inverse_order]

        return activations[output_rows], backpropagate

    def learn_from(
        self,
        shard: Shard,
        batch: np.ndarray,
        optimizer: Adam,
        runs: np.ndarray | None = None,
    ) -> None:
        """Run one gradient step on the ``batch`` indices, optionally grouped into ``runs``, shortest history first."""
        input_rows, states, backpropagate = self._read(
            shard, batch, optimizer.layers, runs
        )
        targets = shard.columns["movie_id"][batch]
        target_embeddings = shard.weights["target"][targets]
        logits = states @ target_embeddings.T
        if runs is not None:
            # Mask other targets from the same run: they reflect user preference, not popularity, so are not negatives.
            logits[(runs[:, None] == runs) & ~np.eye(len(batch), dtype=bool)] = -np.inf
        logit_grad = np.exp(logits - log_sum_exp(logits)[:, None]) - np.eye(
            len(batch), dtype=np.float32
        )
        input_grad = backpropagate(logit_grad @ target_embeddings, optimizer.gradients)
        optimizer.step()
        update_embedding_rows(
            shard.weights["watched"], input_rows, input_grad, self.embedding_rate
        )
        update_embedding_rows(
            shard.weights["target"], targets, logit_grad.T @ states, self.embedding_rate
        )

    def _read(
        self,
        shard: Shard,
        batch: np.ndarray,
        layers: Layers,
        runs: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, Callable]:
        """Encode a batch of histories, once per run. Return the embedding row indices and the results of ``encode``."""
        is_longest = (
            np.ones(len(batch), bool)
            if runs is None
            else np.append(runs[1:] != runs[:-1], True)
        )
        padded = shard.columns["history"][batch[is_longest]]
        lengths = shard.columns["length"][batch]
        input_rows = padded[
            np.arange(padded.shape[1], 0, -1) <= lengths[is_longest, None]
        ]
        output_indices = np.cumsum(lengths * is_longest) + lengths * ~is_longest - 1
        return input_rows, *self.encode(
            layers,
            shard.weights["watched"][input_rows],
            lengths[is_longest],
            output_indices,
        )


@dataclass(frozen=True)
class RecurrentModel(Recommender):
    """``watched`` holds the input embeddings; ``targets`` holds each movie's log frequency and output weights."""

    watched: DataFrame
    targets: DataFrame
    network: DataFrame
    parameters: dict

    @classmethod
    def fit(
        cls,
        steps: DataFrame,
        movies: DataFrame,
        learner: RecurrentLearner = RecurrentLearner(),
        max_passes: int = MAX_PASSES,
        patience: int = PATIENCE,
        shard_samples: int = _SHARD_SAMPLES,
    ) -> Self:
        """Train on materialized ``sequence_steps`` to predict each history's next movie among distinct ``movies``.

        One sixteenth of the samples is held out for early stopping. The best weights are then trained for one
        final epoch on all samples. ``parameters`` records the validation loss of every earlier epoch.
        """
        # Padding is masked using the length column, so any movie in the history works as the pad value.
        padded_expr = f"concat(array_repeat(history[0], {HISTORY_LENGTH} - size(history)), history) AS history"
        held_out_expr = f"pmod(xxhash64({learner.seed}, user_id, place), {_SAMPLES_PER_HELD_OUT}) = 0 AS is_held_out"
        samples = materialize(
            with_history(steps).selectExpr(
                *PAIR, padded_expr, "size(history) AS length", held_out_expr
            )
        )
        trainer = Trainer(
            samples,
            [learner],
            "user_id",
            _balanced_shard_size(samples.count(), shard_samples),
        )
        best_weights, trials = trainer.fit_until_stalled(
            _mean_loss, max_passes - 1, patience, MIN_GAIN
        )
        weights = best_weights.trained(1, holds_out=False)
        best_weights.discard()
        input_embeddings, target_embeddings, network = weights.finish(
            watched="movie_id", target="movie_id", network="row_id"
        )

        # Additive smoothing of 0.5 gives a small probability to movies that never appear as a target.
        log_prior_expr = "array(float(ln(coalesce(count, 0) + 0.5)))"
        targets = (
            movies.join(samples.groupBy("movie_id").count(), "movie_id", "left")
            .join(target_embeddings, "movie_id", "left")
            .selectExpr(
                "movie_id",
                f"{log_prior_expr} || coalesce(vector, array_repeat(float(0), {learner.units})) AS vector",
            )
        )
        training_stats = {
            "passes": weights.n_passes,
            "held_out_losses": [trial.loss for trial in trials],
        }
        return cls(
            input_embeddings,
            materialize(targets),
            network,
            {"learner": asdict(learner), **training_stats},
        )

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return ``next_movies`` for users with a sequence of liked movies, using the probability as the score."""
        steps = materialize(sequence_steps(history.join(users, "user_id", "left_semi")))
        recommendations = self.next_movies(
            steps, history if exclude_seen else history.limit(0), n
        )
        return recommendations.withColumnRenamed("probability", "score")

    def next_movies(
        self,
        steps: DataFrame,
        seen: DataFrame,
        n: int = LIST_LENGTH,
        softmax: bool = True,
    ) -> DataFrame:
        """Return each sequence's top ``n`` next movies, excluding ``seen``, with their ``probability`` over all movies.

        A null movie in a sequence is padding. Users with identical recent histories and seen movies are deduplicated
        before scoring. The search prunes movies too rare to rank; only the softmax requires a full catalogue scan.
        ``softmax=False`` skips that scan and returns the same recommendations with the logit as ``score``.
        """
        representatives, histories = deduplicate_histories(steps, seen)
        learner = RecurrentLearner(**self.parameters["learner"])
        embedding_expr = (
            f"coalesce(vector, array_repeat(float(0), {learner.embedding_size}))"
        )
        sessions = (
            repartition_by_key(histories, "user_id")
            .selectExpr("user_id", "posexplode(history) AS (place, movie_id)")
            .join(self.watched, "movie_id", "left")
            .groupBy("user_id")
            .agg(
                *to_aliased_columns(inputs=collect_sorted_list(embedding_expr, "place"))
            )
        )
        encode = partial(
            _encode_sessions, learner=learner, layers=learner.layout.fetch(self.network)
        )
        states = materialize(
            sessions.mapInArrow(encode, "user_id bigint, vector array<double>")
        )
        recommendations = top_n_unseen_bounded(
            states.selectExpr("*", f"array(1D, {FACTOR_NORM}) AS point"),
            self.targets.selectExpr(
                "*", f"array(vector[0], {FACTOR_NORM}) AS point", "vector[0] AS promise"
            ),
            seen.select(*PAIR).distinct(),
            _logits,
            n,
        )
        if softmax:
            recommendations = with_probabilities(
                recommendations, states, self.targets, _logits
            )
        shared_recommendations = reshuffle_for_skew_join(
            recommendations.withColumnRenamed("user_id", "stand_in")
        )
        return representatives.join(shared_recommendations, "stand_in").select(
            *recommendations.columns
        )


def _balanced_shard_size(n_samples: int, shard_samples: int) -> int:
    """Return a shard size, at most 25% above ``shard_samples``, that gives 2^k or 3 * 2^k shards.

    A full shard takes about a minute, so an epoch over 25 shards would end with one straggler task and idle cores.
    These shard counts divide evenly across common core counts while keeping the model independent of cluster size.
    """
    n_shards = max(1, math.ceil(n_samples / shard_samples))
    power_of_two = 1 << (n_shards.bit_length() - 1)
    n_balanced_shards = min(
        2 * power_of_two,
        3 * power_of_two // 2,
        power_of_two,
        key=lambda n: abs(n - n_shards),
    )
    return max(1, math.ceil(n_samples / n_balanced_shards))


def _shuffled_runs(
    shard: Shard, indices: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Group examples into runs and shuffle the runs. Return the reordered example indices and their run IDs.

    Within a run, all histories belong to the same user and each is a strict prefix of the next.
    """
    users, padded, lengths = (
        shard.columns[name][indices] for name in ("user_id", "history", "length")
    )
    width = padded.shape[1]
    left_aligned = np.take_along_axis(
        padded, (np.arange(width) - lengths[:, None]) % width, axis=1
    )
    order = np.lexsort((lengths, left_aligned[:, 0], users))
    prev, curr = order[:-1], order[1:]
    prefix_matches = (left_aligned[prev] == left_aligned[curr]) | (
        np.arange(width) >= lengths[prev, None]
    )
    continues_run = (
        (users[prev] == users[curr])
        & (lengths[prev] < lengths[curr])
        & prefix_matches.all(axis=1)
    )
    runs = rng.permutation(len(order))[np.append(0, np.cumsum(~continues_run))]
    shuffled = np.argsort(runs, kind="stable")
    return indices[order[shuffled]], runs[shuffled]


def _gated_layer(
    layers: Layers, depth: int, inputs: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Run one GRU layer over timesteps delimited by ``bounds``. Return all hidden states and the backward function.

    Memory traffic costs about as much as the multiplications, so one buffer is reused for the gate pre-activations,
    then the activations and finally their gradients. As a result, the backward function can be called only once.
    """
    input_weights, recurrent_weights, bias = (
        layers[f"{prefix}_{depth}"] for prefix in ("input", "state", "bias")
    )
    units = len(recurrent_weights)
    gates = inputs @ input_weights
    prev_states, states = np.empty((2, len(inputs), units), inputs.dtype)
    cache, state = [], states[:0]
    for start, end in pairwise(bounds):
        step, n_active = slice(start, end), len(state)
        prev_states[step][:n_active], prev_states[step][n_active:] = state, 0
        recurrent_proj = state @ recurrent_weights
        step_gates = gates[step, :-units] + bias[:-units]
        step_gates[:n_active] += recurrent_proj[:, :-units]
        gates[step, :-units] = sigmoid(step_gates, out=step_gates)
        recurrent_proj = recurrent_proj[:, -units:].copy()
        candidate = gates[step, -units:] + bias[-units:]
        candidate[:n_active] += step_gates[:n_active, :units] * recurrent_proj
        state = np.subtract(
            prev_states[step], np.tanh(candidate, out=candidate), out=states[step]
        )
        state *= step_gates[:, units:]
        state += candidate
        cache.append((step, n_active, candidate, recurrent_proj))

    def backward(output_grad: np.ndarray, gradients: Layers) -> np.ndarray:
        recurrent_grad = 0
        for step, n_active, candidate, recurrent_proj in reversed(cache):
            reset_gate = gates[step, :units].copy()
            update_gate = gates[step, units:-units].copy()
            state_grad = output_grad[step] + recurrent_grad
            candidate_weight = 1 - update_gate
            gates[step, units:-units] = _scale(
                prev_states[step] - candidate, state_grad, update_gate, candidate_weight
            )
            candidate_grad = _scale(
                np.subtract(1, candidate * candidate, out=candidate),
                _scale(candidate_weight, state_grad),
            )
            gates[step, -units:], reset_gate = (
                candidate_grad * reset_gate,
                reset_gate[:n_active],
            )
            gates[step][:n_active, :units] = _scale(
                recurrent_proj, candidate_grad[:n_active], reset_gate, 1 - reset_gate
            )
            gates[step][n_active:, :units] = 0
            recurrent_grad = gates[step][:n_active] @ recurrent_weights.T
            recurrent_grad += _scale(state_grad, update_gate)[:n_active]
        np.matmul(prev_states.T, gates, out=gradients[f"state_{depth}"])
        for step, _, candidate_grad, _ in cache:
            gates[step, -units:] = candidate_grad
        np.matmul(inputs.T, gates, out=gradients[f"input_{depth}"])
        gates.sum(axis=0, out=gradients[f"bias_{depth}"])
        return gates @ input_weights.T

    return states, backward


def _scale(values: np.ndarray, *factors: np.ndarray) -> np.ndarray:
    """Multiply ``values`` by each factor in place."""
    for factor in factors:
        values *= factor
    return values


def _encode_sessions(
    batches: Iterator[pa.RecordBatch], learner: RecurrentLearner, layers: Layers
) -> Iterator[pa.RecordBatch]:
    """Encode sessions in double precision so that a history's probabilities do not depend on the rest of its batch."""
    layers = {name: layer.astype(np.float64) for name, layer in layers.items()}
    for batch in batches:
        for chunk in iter_chunk_slices(batch.num_rows, _CHUNK_SESSIONS):
            inputs, offsets = flatten(batch["inputs"][chunk])
            states, _ = learner.encode(
                layers, to_matrix(inputs).astype(np.float64), np.diff(offsets)
            )
            # Prepend a 1 so the dot product adds the target's log frequency as a bias term.
            vectors = np.column_stack([np.ones(len(states)), states])
            yield pa.record_batch(
                {"user_id": batch["user_id"][chunk], "vector": to_lists(vectors)}
            )


def _logits(states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return states @ targets.T


def _mean_loss(measures: Metrics) -> float:
    return measures["loss"] / max(1, measures["n"])
