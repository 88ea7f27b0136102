"""Batch processing of texts with lookups in persisted hash tables.

Tables with few shards on a mounted folder are memory-mapped by every task, which avoids a shuffle. With many shards, a
batch would open each one for a handful of hashes, and on remote storage it would download them all. In those cases the
hashes are shuffled instead: each is sent, once per batch, to the task that maps its shard, which returns its row. Each
file is opened once, so lookup cost is roughly independent of table size. Both strategies return the same rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.exchange import (
    BLOCK_SCHEMA,
    partition_records,
    gather,
    hash_to_shard,
)
from reelwright.llm.hash_arrays import HashTable
from reelwright.llm.kernels import argsort_hashes, is_run_start, split_batches
from reelwright.llm.shared_storage import (
    MAX_MEMORY_MAPS,
    MappedFiles,
    NumberedFiles,
    store,
)
from reelwright.operators.partitioning import group_round_robin
from reelwright.runtime.array_files import (
    map_arrays,
    mounted_path,
    publish_arrays,
    resolve_shared_dir,
    write_arrays,
)

MAX_MAPPED_SHARDS = 8192
# Above this shard count, memory-mapping is slow enough to justify running only a few tasks per core.
_MANY_SHARDS, _TASKS_PER_CORE = 256, 8


class PrefetchedLookup:
    """A ``HashTable`` substitute that serves prefetched results for the hashes requested by one batch."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray, values: np.ndarray):
        self._order = argsort_hashes(hashes)
        self._sorted = hashes[self._order]
        self._numbers = numbers
        self._values = values

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sort_order = argsort_hashes(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[sort_order] = self._order[self._sorted.searchsorted(hashes[sort_order])]
        return self._numbers[indices], self._values[indices]


Lookup = HashTable | PrefetchedLookup
BatchProcessor = Callable[[pa.RecordBatch, list[Lookup]], pa.RecordBatch]


class LookupStep(NamedTuple):
    """One round of lookups in ``tables``, given as (files, width) pairs.

    ``ask`` takes a batch and the lookups from earlier steps, and returns the hashes to request from each table.
    """

    tables: Sequence[tuple[NumberedFiles, int]]
    ask: Callable[[pa.RecordBatch, list[Lookup]], Sequence[np.ndarray]]


def count_parts(texts: DataFrame, part_bytes: int) -> int:
    """Return the number of ``part_bytes``-sized partitions needed for the ``text`` column, at least one."""
    return (
        texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // part_bytes + 1


def map_with_lookups(
    texts: DataFrame,
    folder: str,
    steps: Sequence[LookupStep],
    work: BatchProcessor,
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``work`` to batches of about ``batch_bytes`` of ``text``, passing it the lookup tables of all steps.

    The tables must be in ``folder`` and have the same shard count. ``work`` may look up only hashes the steps request.
    """
    n_shards = len(steps[0].tables[0][0])
    n_tables = sum(len(step.tables) for step in steps)
    if mounted_path(folder) and n_shards <= min(
        MAX_MAPPED_SHARDS, MAX_MEMORY_MAPS // n_tables
    ):
        if n_shards > _MANY_SHARDS:
            texts = texts.coalesce(
                _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
            )
        return texts.mapInArrow(
            partial(_map_with_local_lookups, folder, steps, work, batch_bytes), schema
        )

    n_batches = count_parts(texts, batch_bytes)
    staged_files = [NumberedFiles.new(n_batches) for _ in steps]
    tasks = _DistributedLookupTasks(
        folder,
        n_shards,
        steps,
        work,
        resolve_shared_dir(texts.sparkSession, "batches"),
        staged_files,
    )
    batched = store(
        texts.selectExpr(
            "*",
            f"int(pmod(xxhash64(monotonically_increasing_id()), {n_batches})) AS batch",
        )
    )
    rows = group_round_robin(batched, "batch", n_batches).applyInArrow(
        lambda batch: tasks.start(batch), BLOCK_SCHEMA
    )
    for n_done, step in enumerate(steps, 1):
        responses = gather(rows, n_shards, partial(tasks.answer, step), BLOCK_SCHEMA)
        rows = gather(
            responses,
            n_batches,
            partial(tasks.resume, n_done),
            BLOCK_SCHEMA if n_done < len(steps) else schema,
        )
    return rows


def _map_with_local_lookups(
    folder: str,
    steps: Sequence[LookupStep],
    work: BatchProcessor,
    batch_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = MappedFiles(folder)
    tables = [
        HashTable(files, *table_spec) for step in steps for table_spec in step.tables
    ]
    for batch in split_batches(batches, "text", batch_bytes):
        yield work(batch, tables)


@dataclass(frozen=True)
class _DistributedLookupTasks:
    """Tasks for shuffle-based lookups. Batches and their intermediate responses are staged in the ``parked`` files."""

    table_folder: str
    n_shards: int
    steps: Sequence[LookupStep]
    work: BatchProcessor
    parking_folder: str
    parked: list[NumberedFiles]

    def start(self, rows: pa.Table) -> pa.Table:
        number = rows["batch"][0].as_py()
        columns = {
            name: rows[name].combine_chunks()
            for name in rows.column_names
            if name != "batch"
        }
        self._park(0, number, **columns)
        return self._ask(self.steps[0], number, pa.record_batch(columns), [])

    def answer(self, step: LookupStep, _: int, requests: np.ndarray) -> pa.Table:
        """Serve lookup requests. Each response holds the hash, table index, row number plus one, and zero-padded values."""
        (hashes, table_ids, batch_ids), files = requests, MappedFiles(self.table_folder)
        results = np.zeros(
            (1 + max(width for _, width in step.tables), len(hashes)), np.int64
        )
        for table_id, (file_names, width) in enumerate(step.tables):
            request_indices = np.flatnonzero(table_ids == table_id)
            row_numbers, values = HashTable(files, file_names, width).look_up(
                hashes[request_indices]
            )
            results[0, request_indices], results[1 : 1 + width, request_indices] = (
                row_numbers + 1,
                values.T,
            )
        return pa.table(
            partition_records(
                [hashes, table_ids, *results], batch_ids, len(self.parked[0])
            )
        )

    def resume(self, n_done: int, number: int, responses: np.ndarray) -> pa.Table:
        columns, *prior_responses = (
            map_arrays(f"{self.parking_folder}/{files[number]}")
            for files in self.parked[:n_done]
        )
        all_responses = [
            *(np.stack(list(arrays.values())) for arrays in prior_responses),
            responses,
        ]
        lookups = [
            lookup
            for step, records in zip(self.steps, all_responses)
            for lookup in _split_results_by_table(step, records)
        ]
        if n_done == len(self.steps):
            return pa.table(self.work(pa.record_batch(columns), lookups))
        self._park(
            n_done, number, **{str(i): column for i, column in enumerate(responses)}
        )
        return self._ask(self.steps[n_done], number, pa.record_batch(columns), lookups)

    def _ask(
        self,
        step: LookupStep,
        number: int,
        batch: pa.RecordBatch,
        lookups: list[Lookup],
    ) -> pa.Table:
        distinct = [
            keys[is_run_start(keys)] for keys in map(np.sort, step.ask(batch, lookups))
        ]
        hashes = np.concatenate(distinct)
        table_ids = np.repeat(np.arange(len(distinct)), list(map(len, distinct)))
        requests = [hashes, table_ids, np.full(len(hashes), number)]
        return pa.table(
            partition_records(
                requests, hash_to_shard(hashes, self.n_shards), self.n_shards
            )
        )

    def _park(
        self, n_done: int, number: int, /, **arrays: np.ndarray | pa.Array
    ) -> None:
        publish_arrays(
            self.parking_folder,
            write_arrays(self.parking_folder, **arrays),
            self.parked[n_done][number],
        )


def _split_results_by_table(
    step: LookupStep, responses: np.ndarray
) -> Iterator[PrefetchedLookup]:
    for table_id, (_, width) in enumerate(step.tables):
        results = responses.compress(responses[1] == table_id, axis=1)
        yield PrefetchedLookup(
            results[0],
            results[2].view(np.int64) - 1,
            results[3 : 3 + width].view(np.int64).T,
        )
