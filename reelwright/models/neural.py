"""Neural collaborative filtering: an MLP with two hidden layers over concatenated user and movie embeddings."""

from dataclasses import asdict, dataclass
from functools import partial
from itertools import product
from typing import ClassVar, Literal, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from reelwright.functions.arrays import iter_chunk_slices, sigmoid
from reelwright.functions.columns import literal
from reelwright.models.base import RatingPredictor
from reelwright.models.layers import (
    Adam,
    Layers,
    WeightLayout,
    update_embedding_rows,
    network_batches,
)
from reelwright.models.learner import NETWORK, SgdLearner, Shard, init_random_rows
from reelwright.models.retrieval import GainBound, top_n_unseen, score_pairs
from reelwright.models.training import Metrics, Trainer, Weights
from reelwright.operators.cleaning import PAIR
from reelwright.operators.frames import union_tables
from reelwright.operators.partitioning import reshuffle_for_skew_join
from reelwright.operators.sampling import implicit_examples
from reelwright.runtime.scratch import materialize
from reelwright.settings import LIST_LENGTH, MIN_RATING, RATING_SPAN, SEED
from reelwright.similarity.routing import product_ceiling

# Cold-start prediction for a user or movie not seen in training.
DEFAULT_RATING = 2.5

# Compute activations for this many pairs at a time so they fit in the CPU cache.
_CHUNK_PAIRS = 1024
_CHUNK_USERS = 8


@dataclass(frozen=True)
class NeuralLearner(SgdLearner):
    """Fits a ``target`` in [0, 1] on the examples where ``is_held_out`` is false."""

    loss: Literal["cross_entropy", "squared"] = "cross_entropy"
    embedding_size: int = 64
    first_units: int = 128
    second_units: int = 64
    batch_size: int = 512
    learning_rate: float = 0.0001
    embedding_rate: float = 0.1
    # Most users have few examples, so their embeddings need stronger weight decay.
    user_decay: float = 0.5
    movie_decay: float = 0.01
    seed: int = SEED

    tables: ClassVar = {"user": ["user_id"], "movie": ["movie_id"]}

    @property
    def layout(self) -> WeightLayout:
        return WeightLayout(
            {
                "first": (2 * self.embedding_size, self.first_units),
                "first_bias": (self.first_units,),
                "second": (self.first_units, self.second_units),
                "second_bias": (self.second_units,),
                "output": (self.second_units, 1),
                "output_bias": (1,),
            }
        )

    def initial_rows(self, table: str, ids: np.ndarray) -> np.ndarray:
        return init_random_rows(
            self.seed, table, ids, self.embedding_size, deviation=0.01
        )

    def initial_network(self) -> np.ndarray:
        return self.layout.initial(self.seed)

    def descend(self, shard: Shard, rng: np.random.Generator) -> None:
        optimizer = Adam(self.layout, shard.weights[NETWORK], self.learning_rate)
        for batch in network_batches(
            np.flatnonzero(~shard.columns["is_held_out"]), self.batch_size, rng
        ):
            self.learn_from(shard, batch, optimizer)

    def updated_rows(self, shard: Shard, table: str) -> np.ndarray:
        return shard.columns[f"{table}_id"][~shard.columns["is_held_out"]]

    def measure(self, shard: Shard) -> dict[str, float]:
        layers = self.layout.views(shard.weights[NETWORK])
        is_held_out = shard.columns["is_held_out"]
        logits = [
            _forward(layers, self._inputs(shard, chunk))[-1]
            for chunk in iter_chunk_slices(len(is_held_out), _CHUNK_PAIRS)
        ]
        squared_errors = np.square(
            RATING_SPAN
            * (sigmoid(np.concatenate(logits))[:, 0] - shard.columns["target"])
        )
        return {
            "fitted_squares": squared_errors[~is_held_out].sum(),
            "held_out_squares": squared_errors[is_held_out].sum(),
        }

    def _inputs(self, shard: Shard, batch: np.ndarray | slice) -> np.ndarray:
        embeddings = [
            shard.weights[table].take(shard.columns[f"{table}_id"][batch], axis=0)
            for table in self.tables
        ]
        return np.concatenate(embeddings, axis=1)

    def learn_from(self, shard: Shard, batch: np.ndarray, optimizer: Adam) -> None:
        """Run one gradient step on the examples indexed by ``batch``."""
        inputs = self._inputs(shard, batch)
        hidden1, hidden2, logits = _forward(optimizer.layers, inputs)
        outputs = sigmoid(logits)
        grad = outputs - shard.columns["target"][batch, None]
        if self.loss == "squared":
            # Scale so that both losses have the same gradient at an output of 0.5.
            grad *= 4 * outputs * (1 - outputs)
        for name, layer_input in (
            ("output", hidden2),
            ("second", hidden1),
            ("first", inputs),
        ):
            np.matmul(layer_input.T, grad, out=optimizer.gradients[name])
            grad.sum(axis=0, out=optimizer.gradients[f"{name}_bias"])
            # Unlike @, dot is also fast for the single column of the output layer.
            grad = grad.dot(optimizer.layers[name].T)
            if layer_input is not inputs:
                grad *= layer_input > 0
        optimizer.step()
        inputs *= np.float32([self.user_decay, self.movie_decay]).repeat(
            self.embedding_size
        )
        grad += inputs
        for table, gradients in zip(
            self.tables,
            (grad[:, : self.embedding_size], grad[:, self.embedding_size :]),
        ):
            update_embedding_rows(
                shard.weights[table],
                shard.columns[f"{table}_id"][batch],
                gradients,
                self.embedding_rate,
            )


# Hyperparameters for explicit ratings rather than implicit feedback.
RATING_LEARNER = NeuralLearner(
    "squared",
    learning_rate=0.0002,
    embedding_rate=1.0,
    user_decay=0.003,
    movie_decay=0.003,
)


class Epoch(NamedTuple):
    """Metrics for one epoch of training with early stopping."""

    epoch: int
    n_fit: int
    n_validation: int
    train_mse: float
    validation_rmse: float
    improved: bool


@dataclass(frozen=True)
class NeuralModel(RatingPredictor):
    """A trained model: embeddings keyed by natural ID, network weights and the learner's ``parameters``."""

    users: DataFrame
    movies: DataFrame
    network: DataFrame
    parameters: dict

    @classmethod
    def fit_implicit(
        cls,
        ratings: DataFrame,
        passes: int = 30,
        learner: NeuralLearner = NeuralLearner(),
    ) -> Self:
        """Train on implicit feedback from materialized ratings and an equal number of unrated pairs."""
        labelled = implicit_examples(ratings, learner.seed)
        examples = materialize(
            labelled.selectExpr(*PAIR, "float(label) AS target", "false AS is_held_out")
        )
        return cls._from(
            Trainer(examples, [learner], group="user_id").fit(passes), learner
        )

    @classmethod
    def fit_until_stalled(
        cls,
        train: DataFrame,
        validation: DataFrame,
        max_passes: int = 100,
        patience: int = 10,
        min_gain: float = 0.001,
        learner: NeuralLearner = RATING_LEARNER,
    ) -> tuple[Self, list[Epoch]]:
        """Train on ratings until ``patience`` consecutive epochs fail to reduce validation RMSE by ``min_gain``.

        Validation is limited to users and movies in the training set. If no validation rows remain, early stopping
        uses training RMSE. Returns the model from the last epoch that improved, and the metrics for every epoch.
        """
        for column in PAIR:
            validation = validation.join(
                reshuffle_for_skew_join(train.select(column).distinct()),
                column,
                "left_semi",
            )
        target_expr = f"float((rating - {MIN_RATING}D) / {RATING_SPAN}D) AS target"
        splits = {False: train, True: validation}.items()
        examples = materialize(
            union_tables(
                ratings.selectExpr(
                    *PAIR, target_expr, f"{literal(is_held_out)} AS is_held_out"
                )
                for is_held_out, ratings in splits
            )
        )
        n_train, n_validation = examples.selectExpr(
            "count_if(NOT is_held_out)", "count_if(is_held_out)"
        ).first()

        def compute_rmse(metrics: Metrics) -> float:
            return (
                metrics["held_out_squares"] / n_validation
                if n_validation
                else metrics["fitted_squares"] / n_train
            ) ** 0.5

        best_weights, trials = Trainer(
            examples, [learner], "user_id"
        ).fit_until_stalled(compute_rmse, max_passes, patience, min_gain)
        return cls._from(best_weights, learner), [
            Epoch(
                epoch,
                n_train,
                n_validation,
                trial.measures["fitted_squares"] / n_train,
                trial.loss,
                trial.improved,
            )
            for epoch, trial in enumerate(trials, 1)
        ]

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return the top ``n`` movies per user, with scores scaled to the rating range. Unknown users get no rows."""
        known_users = self.users.join(users, "user_id", "left_semi")
        seen = history if exclude_seen else history.limit(0)
        layers = self.layers()
        recommendations = top_n_unseen(
            known_users,
            self.movies,
            seen,
            partial(score_all, layers),
            n,
            rise=make_logit_gain_bound(layers),
        )
        return recommendations.selectExpr(
            *PAIR, f"{_as_rating('score')} AS score", "rank"
        )

    def predict(self, pairs: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Predict ratings by rescaling the network output. Unknown users or movies get ``DEFAULT_RATING``."""
        embedding_size = self.parameters["embedding_size"]
        score_fn = partial(_score_rows, self.layers())
        return score_pairs(
            pairs, self.users, self.movies, embedding_size, score_fn
        ).selectExpr(
            *pairs.columns,
            f"if(known, {_as_rating('raw_score')}, {DEFAULT_RATING}D) AS prediction",
        )

    def layers(self) -> Layers:
        return NeuralLearner(**self.parameters).layout.fetch(self.network)

    @classmethod
    def _from(cls, weights: Weights, learner: NeuralLearner) -> Self:
        return cls(
            *weights.finish(user="user_id", movie="movie_id", network="row_id"),
            asdict(learner),
        )


def score_all(layers: Layers, users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Compute the logit for every user-movie pair.

    The first layer's pre-activation is the sum of a user and a movie projection, each computed once. Since
    relu(a + b) = max(a, -b) + b, terms that do not depend on the movie are folded into the next layer's bias.
    """
    user_weights, movie_weights = np.vsplit(layers["first"], 2)
    user_bias1 = users @ user_weights + layers["first_bias"]
    movie_projections = movies @ movie_weights
    user_bias2 = user_bias1 @ layers["second"] + layers["second_bias"]
    logits = np.empty((len(users), len(movies)), np.float32)
    n_columns = min(len(movies), _CHUNK_PAIRS // _CHUNK_USERS)
    for columns, rows in product(
        iter_chunk_slices(len(movies), n_columns),
        iter_chunk_slices(len(users), _CHUNK_PAIRS // n_columns),
    ):
        hidden1 = np.maximum(movie_projections[columns], -user_bias1[rows, None])
        hidden2 = (hidden1.reshape(-1, hidden1.shape[-1]) @ layers["second"]).reshape(
            *hidden1.shape[:2], -1
        )
        logits[rows, columns] = (
            np.maximum(hidden2, -user_bias2[rows, None], out=hidden2)
            @ layers["output"][:, 0]
        )
    return logits + (user_bias2 @ layers["output"] + layers["output_bias"])


def make_logit_gain_bound(layers: Layers) -> GainBound:
    """Return a function that bounds the increase in any user's logit for a given change in a movie embedding.

    A ReLU's slope is between 0 and 1, so the upper bound treats every path through the two hidden layers as active
    if it increases the logit, and as inactive otherwise.
    """
    movie_weights = np.vsplit(layers["first"], 2)[1]
    path_weights = layers["second"] * layers["output"].T
    lower = np.minimum(path_weights, 0).sum(axis=1)
    upper = np.maximum(path_weights, 0).sum(axis=1)
    return lambda deltas: product_ceiling(deltas @ movie_weights, lower, upper)


def _score_rows(layers: Layers, users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    return _forward(layers, np.hstack([users, movies]))[-1][:, 0]


def _forward(
    layers: Layers, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hidden1 = _bias_relu(inputs @ layers["first"], layers["first_bias"])
    hidden2 = _bias_relu(hidden1 @ layers["second"], layers["second_bias"])
    return hidden1, hidden2, hidden2 @ layers["output"] + layers["output_bias"]


def _bias_relu(x: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute ``relu(x + bias)`` in place. ``np.maximum`` is much faster with a zero vector than with a scalar."""
    x += bias
    return np.maximum(x, np.zeros(len(bias), x.dtype), out=x)


def _as_rating(logit: str) -> str:
    return f"{MIN_RATING}D + {RATING_SPAN}D / (1 + exp(-{logit}))"
