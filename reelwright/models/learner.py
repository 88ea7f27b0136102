"""Interfaces that models implement for sharded training."""

import math
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from reelwright.functions.arrays import iter_chunk_slices

# The table that holds a model's layers. Its size depends only on the architecture, and it is replicated to every shard.
NETWORK = "network"

_COPY_CHUNK_ROWS = 512


@dataclass
class Shard:
    """The examples and weights a task trains on. Id columns hold row indices into the ``weights`` matrices."""

    columns: dict[str, np.ndarray]
    weights: dict[str, np.ndarray]
    # Per-table mask of rows that other shards may also hold. The remaining rows have all their examples in this shard.
    is_shared: dict[str, np.ndarray]


class Learner(ABC):
    """Base class for the training logic that runs inside Spark tasks."""

    # Maps each embedding table to the example columns that hold its ids, as scalars or fixed-length lists.
    tables: ClassVar[Mapping[str, Sequence[str]]]
    # Maximum number of shards run sequentially in one Spark task, which pre-aggregates their output before the shuffle.
    crew_shards: ClassVar[int] = 8
    seed: int

    @abstractmethod
    def initial_rows(self, table: str, ids: np.ndarray) -> np.ndarray:
        """Return the initial vectors for ``ids``, which must be identical across shards."""

    def initial_network(self) -> np.ndarray | None:
        """Return the initial layer weights as a matrix, or None if the model has no layers."""
        return None

    @abstractmethod
    def run_pass(self, shard: Shard, rng: np.random.Generator) -> dict[str, np.ndarray]:
        """Update shard-local rows in place and return statistics for each shared row, to be summed across shards."""

    @abstractmethod
    def merge(self, table: str, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return a table's updated shared rows, given their statistics summed across shards."""

    def measure(self, shard: Shard) -> dict[str, float]:
        """Return additive evaluation metrics for the current weights on this shard."""
        return {}


class SgdLearner(Learner):
    """Stochastic gradient descent. Shard deltas are summed for rarely updated rows and averaged for frequent ones."""

    settling_updates: ClassVar[float] = 20

    @abstractmethod
    def descend(self, shard: Shard, rng: np.random.Generator) -> None:
        """Run one pass of gradient descent on all the shard's weights."""

    @abstractmethod
    def updated_rows(self, shard: Shard, table: str) -> np.ndarray:
        """Return the row index in ``table`` targeted by each update in a pass."""

    def run_pass(self, shard: Shard, rng: np.random.Generator) -> dict[str, np.ndarray]:
        # Shared rows make up most of a large shard, so copy them only once and reuse that buffer for the deltas.
        shared_rows = {
            table: np.flatnonzero(mask) for table, mask in shard.is_shared.items()
        }
        sums = {}
        for table, matrix in shard.weights.items():
            sums[table] = np.empty(
                (len(shared_rows[table]), 1 + matrix.shape[1]), matrix.dtype
            )
            sums[table][:, 0] = self._loads(shard, table)[shared_rows[table]]
            for chunk in iter_chunk_slices(len(shared_rows[table]), _COPY_CHUNK_ROWS):
                sums[table][chunk, 1:] = matrix.take(shared_rows[table][chunk], axis=0)
        self.descend(shard, rng)
        for table, matrix in shard.weights.items():
            for chunk in iter_chunk_slices(len(shared_rows[table]), _COPY_CHUNK_ROWS):
                rows = shared_rows[table][chunk]
                before = sums[table][chunk, 1:]
                after, matrix[rows] = matrix.take(rows, axis=0), before
                np.subtract(after, before, out=before)
        return sums

    def merge(self, table: str, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return rows + sums[:, 1:] / np.maximum(sums[:, :1], 1)

    def _loads(self, shard: Shard, table: str) -> np.ndarray:
        if table == NETWORK:
            return np.ones(len(shard.weights[table]), np.float32)
        n_updates = np.bincount(
            self.updated_rows(shard, table), minlength=len(shard.weights[table])
        )
        return -np.expm1(-n_updates / self.settling_updates).astype(np.float32)


def padded_batches(
    row_idx: np.ndarray, example_mask: np.ndarray | None = None, batch_size: int = 2048
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group examples by table row and yield (row indices, padded example indices, mask that is 0 for padding)."""
    selected = (
        np.arange(len(row_idx))
        if example_mask is None
        else np.flatnonzero(example_mask)
    )
    # Sorting (row, example) pairs packed into one integer is much faster than a stable argsort.
    sorted_examples = np.sort(row_idx[selected] << 32 | selected) & 0xFFFFFFFF
    counts = np.bincount(row_idx[selected])
    offsets = np.cumsum(counts) - counts
    # Each batch is padded to the length of its first row, so sort by descending example count to minimize padding.
    pending = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    while len(pending):
        positions = np.arange(counts[pending[0]])
        rows, pending = np.split(pending, [max(1, batch_size // len(positions))])
        valid_mask = positions < counts[rows, None]
        yield rows, sorted_examples[
            offsets[rows, None] + positions * valid_mask
        ], valid_mask.astype(np.float32)


def init_random_rows(
    seed: int, table: str, ids: np.ndarray, dim: int, deviation: float
) -> np.ndarray:
    """Generate uniform random vectors determined only by the seed, table and id."""
    salt = np.random.default_rng([seed, zlib.crc32(table.encode())]).integers(
        1 << 63, size=dim, dtype=np.uint64
    )
    rows = np.empty((len(ids), dim), np.float32)
    for chunk in iter_chunk_slices(len(ids), 1024):
        # The constants and shifts come from the SplitMix64 generator.
        bits = (
            ids[chunk].astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + salt
        )
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        rows[chunk] = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB) >> 40
    return (rows / 2**24 - 0.5) * (deviation * math.sqrt(12))
