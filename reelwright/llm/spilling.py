"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from reelwright.functions.arrays import iter_chunk_slices

NO_LIMIT = 2**63 - 1
_RUNS_PER_MERGE = 8


@dataclass(frozen=True)
class Workspace:
    """Scratch space that processes ``block`` items at a time and spills arrays over ``memory_bytes`` to ``folder``.

    Spill files are anonymous, so they are deleted when the array is released or the task dies. If
    ``folder`` is None, everything stays in memory.
    """

    folder: str | None
    memory_bytes: int = 4 << 20
    block: int = 1 << 15

    def blocks(self, length: int) -> Iterator[slice]:
        return iter_chunk_slices(length, self.block)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array for random access."""
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def concatenate(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more chunks, streaming them to disk sequentially if they need to spill."""
        chunks, buffered, n_bytes = iter(chunks), [], 0
        for chunk in chunks:
            buffered.append(chunk)
            n_bytes += chunk.nbytes
            if self.folder is not None and n_bytes > self.memory_bytes:
                with tempfile.TemporaryFile(dir=self.folder) as file:
                    file.writelines(
                        array.tobytes() for array in chain(buffered, chunks)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, chunk.dtype, "r")).reshape(
                        -1, *chunk.shape[1:]
                    )
        return np.concatenate(buffered)


class DiskQueue:
    """A priority queue of records, which are rows of 64-bit numbers with the key first. Ties pop in FIFO order.

    Sorted runs are kept from oldest to newest and merged eight at a time into longer runs that the workspace spills
    to disk. Records are pushed and popped in bulk (Bingmann, Keh and Sanders, "A bulk-parallel priority queue in
    external memory with STXXL", 2015), and runs are only read and written sequentially.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._runs: list[np.ndarray] = []
        self._times_merged: list[int] = []

    def push(self, records: np.ndarray) -> None:
        """Add a block of records."""
        if len(records):
            self._add(_sort_by_key(records), 0)

    def push_sorted(self, run: np.ndarray) -> None:
        """Add a presorted run of any length without copying it."""
        self._add(run, NO_LIMIT)

    def pop_below(self, limit: int) -> Iterator[np.ndarray]:
        """Pop records with keys below ``limit`` in sorted blocks. Only higher keys may be pushed during iteration."""
        return _merge_runs(self._runs, limit, self._space.block)

    def _add(self, run: np.ndarray, times_merged: int) -> None:
        self._runs.append(run)
        self._times_merged.append(times_merged)
        if self._times_merged[-_RUNS_PER_MERGE:] == [times_merged] * _RUNS_PER_MERGE:
            blocks = _merge_runs(
                self._runs[-_RUNS_PER_MERGE:], NO_LIMIT, self._space.block
            )
            del self._runs[-_RUNS_PER_MERGE:], self._times_merged[-_RUNS_PER_MERGE:]
            self._add(self._space.concatenate(blocks), times_merged + 1)


def _merge_runs(
    runs: list[np.ndarray], limit: int, block_size: int
) -> Iterator[np.ndarray]:
    """Merge records with keys below ``limit``, at most one block per run at a time. Consumes ``runs`` in place."""
    is_last = False
    while not is_last:
        counts = [run[:, 0].searchsorted(limit) for run in runs]
        is_last = max(counts, default=0) <= block_size
        if not is_last:
            cutoff_key, cutoff_run = min(
                (runs[run_index][block_size - 1, 0], run_index)
                for run_index, count in enumerate(counts)
                if count > block_size
            )
            sides = (
                "right" if run_index < cutoff_run else "left"
                for run_index in range(len(runs))
            )
            counts = [
                run[:, 0].searchsorted(cutoff_key, side)
                for run, side in zip(runs, sides)
            ]
            counts[cutoff_run] = block_size
        heads = []
        for run_index, count in enumerate(counts):
            if count:
                heads.append(runs[run_index][:count])
                runs[run_index] = runs[run_index][count:]
        if heads:
            yield heads[0] if len(heads) == 1 else _sort_by_key(np.concatenate(heads))


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(records[:, 0].argsort(kind="stable"), axis=0)
