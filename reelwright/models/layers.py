"""Dense layers and gradient update utilities for the neural models."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelwright.functions.arrays import add_rows, iter_chunk_slices, to_matrix

# Number of weights per row when layers are stored and merged.
_ROW_WIDTH = 4096
_MIN_STEPS = 16
# Number of rows updated at a time, small enough to fit in the CPU cache.
_STEPPED_ROWS = 8

Layers = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class WeightLayout:
    """Maps a network's named parameter arrays to their positions in a single weight matrix."""

    shapes: Mapping[str, tuple[int, ...]]

    def zeros(self) -> np.ndarray:
        n_weights = sum(map(math.prod, self.shapes.values()))
        return np.zeros((math.ceil(n_weights / _ROW_WIDTH), _ROW_WIDTH), np.float32)

    def initial(self, seed: int) -> np.ndarray:
        """Initialize the network with variance-preserving (LeCun normal) weights and zero biases."""
        network = self.zeros()
        rng = np.random.default_rng(seed)
        for layer in self.views(network).values():
            if layer.ndim == 2:
                layer[:] = rng.normal(scale=len(layer) ** -0.5, size=layer.shape)
        return network

    def views(self, network: np.ndarray) -> Layers:
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        parts = np.split(network.reshape(-1), end_offsets)
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }

    def fetch(self, network: DataFrame) -> Layers:
        """Collect a stored network's layers to the driver, or zeros if untrained. The layout fixes their size."""
        rows = network.toArrow().sort_by("row_id")
        return self.views(to_matrix(rows["vector"]) if rows.num_rows else self.zeros())


class Adam:
    """The Adam optimiser. Populate ``gradients`` before each call to ``step``."""

    def __init__(self, layout: WeightLayout, network: np.ndarray, learning_rate: float):
        self._network = network
        self._learning_rate = learning_rate
        self._n_steps = 0
        self._gradient, self._mean, self._square = (layout.zeros() for _ in range(3))
        self.layers, self.gradients = layout.views(network), layout.views(
            self._gradient
        )

    def step(self) -> None:
        self._n_steps += 1
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.999**self._n_steps)
            / (1 - 0.9**self._n_steps)
        )
        for rows in iter_chunk_slices(len(self._network), _STEPPED_ROWS):
            gradient = self._gradient[rows]
            first_moment = self._mean[rows]
            second_moment = self._square[rows]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            self._network[rows] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def shuffled_batches(
    examples: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Shuffle the example indices and iterate over them once in mini-batches."""
    order = rng.permutation(examples)
    return (order[chunk] for chunk in iter_chunk_slices(len(order), batch_size))


def network_batches(
    examples: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Return ``shuffled_batches``, reducing the batch size for small shards.

    Layer weights are averaged across shards, so progress per pass depends on the number of steps each shard takes.
    With too few steps per shard, splitting the same data into more shards would slow convergence.
    """
    return shuffled_batches(
        examples, min(batch_size, math.ceil(len(examples) / _MIN_STEPS)), rng
    )


def has_full_batches(n_examples: int, batch_size: int) -> bool:
    """Return whether a shard is large enough for ``network_batches`` to use the full batch size."""
    return n_examples >= _MIN_STEPS * batch_size


def update_embedding_rows(
    embeddings: np.ndarray, rows: np.ndarray, gradients: np.ndarray, rate: float
) -> None:
    """Apply a gradient step in place, damping rows that occur often in the batch to prevent overshooting."""
    # Sorting (row, position) pairs packed into one integer is much faster than a stable argsort.
    packed = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    order, rows = packed & 0xFFFFFFFF, packed >> 32
    is_first = np.concatenate(([True], rows[1:] != rows[:-1]))
    group_ids = is_first.cumsum()
    updates = gradients.take(order, axis=0)
    updates *= (-rate / np.sqrt(np.bincount(group_ids)[group_ids])).astype(np.float32)[
        :, None
    ]
    # Whole-row assignment is several times faster than element-wise scatter-add, which only duplicate rows need.
    embeddings[rows[is_first]] = embeddings.take(
        rows[is_first], axis=0
    ) + updates.compress(is_first, axis=0)
    add_rows(embeddings, rows[~is_first], updates.compress(~is_first, axis=0))
