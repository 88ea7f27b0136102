"""Training tasks: write a shard, train on it for one pass, and merge the updates to shared weight rows.

A ``task`` id identifies one shard of one learner. Each task stores the rows local to its shard and is the
``owner`` of one hash partition of the shared rows, so every row is stored once. Tasks exchange ``MESSAGE_SCHEMA``
records, each batching many rows for one table and one owner. A ``crew`` is a small group of tasks of one learner
whose updates (``reports``) are aggregated before they are sent.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.functions.arrays import iter_chunk_slices, to_lists, to_matrix
from reelwright.models.learner import NETWORK, Learner, Shard
from reelwright.runtime.array_files import map_arrays, publish_arrays, write_arrays

MESSAGE_SCHEMA = pa.schema(
    {
        "owner": "int32",
        "task": "int32",
        "table": "string",
        "ids": "binary",
        "numbers": "binary",
    }
)

_MESSAGE_BYTES = 1 << 20
_EXPORT_CHUNK_ROWS = 8192
_SUM_CHUNK_ROWS = 1024
# A task group is split in half if its shared rows exceed this memory limit.
_CREW_BYTES = 192 << 20


@dataclass(frozen=True)
class TrainingState:
    """Locations of the ``examples`` of non-empty (``filled``) shards and, after the first pass, their ``weights``."""

    learners: Sequence[Learner]
    n_shards: int
    examples: str
    filled: frozenset[int]
    weights: str | None = None
    owners: frozenset[int] = frozenset()

    @property
    def tasks(self) -> list[int]:
        return [
            task
            for task in range(self.n_shards * len(self.learners))
            if task % self.n_shards in self.filled
        ]

    def learner(self, task: int) -> Learner:
        return self.learners[task // self.n_shards]


def store_shard(
    learner: Learner, group: str | None, folder: str, examples: pa.Table
) -> pa.Table:
    """Write a shard's examples with ids encoded as row indices, and return the shard id."""
    shard_id, examples = examples["shard"][0].as_py(), examples.sort_by(
        "turn"
    ).drop_columns(["turn", "shard"])
    arrays = {
        name: (
            to_matrix(column).ravel()
            if pa.types.is_list(column.type)
            else np.asarray(column)
        )
        for name, column in zip(examples.column_names, examples.columns)
    }
    for table, id_columns in learner.tables.items():
        ids = np.unique(np.concatenate([arrays[name] for name in id_columns]))
        arrays |= {
            name: ids.searchsorted(arrays[name]).astype(np.int32) for name in id_columns
        }
        is_shared = np.full(len(ids), list(id_columns) != [group])
        is_shared[arrays[group][arrays["is_split"]] if group in id_columns else []] = (
            True
        )
        arrays |= {f"{table}.ids": ids, f"{table}.is_shared": is_shared}
    _write_arrays(folder, "shard", shard_id, arrays)
    return pa.table({"number": [shard_id]})


def ask_for_rows(state: TrainingState, task: int) -> Iterator[pa.RecordBatch]:
    """Request a shard's shared rows from their owners.

    A placeholder with a null table ensures that the task always receives at least one message.
    """
    yield _encode_message(task, task, None, np.empty(0), np.empty(0))
    _, ids, is_shared = _load_examples(state, task)
    for table in ids:
        shared_ids = ids[table][is_shared[table]]
        for owner, indices in _group_by_owner(state, task, shared_ids):
            yield _encode_message(owner, task, table, shared_ids[indices], np.empty(0))


def send_rows(state: TrainingState, requests: pa.Table) -> pa.Table:
    """Return the shared rows requested from one owner."""
    owner, responses = (
        requests["owner"][0].as_py(),
        requests.filter(requests["table"].is_null()).to_batches(),
    )
    stored = _read(state.weights, "shared", owner) if owner in state.owners else {}
    for table in _get_table_names(requests):
        for task, ids, _ in _decode_messages(requests, table):
            responses += _encode_messages(
                owner, task, table, ids, _lookup_rows(stored, table, ids)
            )
    return pa.Table.from_batches(
        [response.cast(MESSAGE_SCHEMA) for response in responses], MESSAGE_SCHEMA
    )


def run_pass(
    n_done: int,
    holds_out: bool,
    folder: str,
    state: TrainingState,
    task: int,
    sent: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Run one training pass, write the shard's local rows to ``folder`` and yield updates for its shared rows."""
    for update in _train_shard(n_done, holds_out, folder, state, task, sent):
        yield from _route_to_owners(state, task, *update)


def run_crew(
    n_done: int, holds_out: bool, folder: str, state: TrainingState, crew: list[int]
) -> Iterator[pa.RecordBatch]:
    """Run a training pass for each task in a group sequentially, aggregating their updates into one per row."""
    if len(crew) == 1:
        yield from run_pass(n_done, holds_out, folder, state, *crew)
        return
    learner = state.learner(crew[0])
    ids = _shared_ids(state, crew)
    totals = {}
    if (
        sum(
            len(ids[table]) * _initial_rows(learner, table, ids[table][:1]).nbytes
            for table in ids
        )
        > _CREW_BYTES
    ):
        for subgroup in (crew[: len(crew) // 2], crew[len(crew) // 2 :]):
            yield from run_crew(n_done, holds_out, folder, state, subgroup)
        return
    for task in crew:
        for table, row_ids, sums in _train_shard(
            n_done, holds_out, folder, state, task, None
        ):
            if table not in totals:
                totals[table] = np.zeros((len(ids[table]), sums.shape[1]), np.float32)
            for chunk in iter_chunk_slices(len(row_ids), _SUM_CHUNK_ROWS):
                totals[table][ids[table].searchsorted(row_ids[chunk])] += sums[chunk]
    for table, sums in totals.items():
        yield from _route_to_owners(state, crew[0], table, ids[table], sums)


def pool_reports(messages: pa.Table) -> pa.Table:
    """Pre-aggregate the updates that share a ``seat`` grouping key into one update per row."""
    group_key = messages["seat"][0].as_py()
    aggregated = []
    for owner in messages["owner"].unique().to_pylist():
        reports = messages.filter(pc.equal(messages["owner"], owner))
        for table in _get_table_names(reports):
            aggregated += _encode_messages(
                owner, group_key, table, *_sum_reports(reports, table)
            )
    return pa.Table.from_batches(aggregated, MESSAGE_SCHEMA)


def merge_reports(folder: str, state: TrainingState, reports: pa.Table) -> pa.Table:
    """Apply the summed updates to one owner's rows, write them to ``folder`` and return the owner id."""
    owner = reports["owner"][0].as_py()
    learner, arrays = state.learner(owner), {}
    previous = _read(state.weights, "shared", owner) if state.weights else None
    for table in _get_table_names(reports):
        ids, totals = _sum_reports(reports, table)
        rows = (
            previous[table].reshape(len(ids), -1)
            if previous
            else _initial_rows(learner, table, ids)
        )
        arrays |= {
            f"{table}.ids": ids,
            table: learner.merge(table, rows, totals).astype(rows.dtype, copy=False),
        }
    _write_arrays(folder, "shared", owner, arrays)
    return pa.table({"number": [owner]})


def measure_shard(
    state: TrainingState, task: int, sent: pa.Table | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's metrics as rows of ``learner`` index, ``measure`` name and ``total``."""
    metrics = state.learner(task).measure(_open(state, task, sent)[0])
    columns = [
        [task // state.n_shards] * len(metrics),
        list(metrics),
        list(map(float, metrics.values())),
    ]
    yield pa.record_batch(
        columns,
        schema=pa.schema({"learner": "int32", "measure": "string", "total": "float64"}),
    )


def export_rows(
    table: str, state: TrainingState, task: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``id`` and ``vector`` of each row of ``table`` stored by this task."""
    blocks = []
    if task % state.n_shards in state.filled:
        _, ids, is_shared = _load_examples(state, task)
        local_ids = ids[table][~is_shared[table]]
        stored = _read(state.weights, "own", task) if state.weights else None
        blocks.append(
            (
                local_ids,
                (
                    stored[table]
                    if stored
                    else _initial_rows(state.learner(task), table, local_ids)
                ),
            )
        )
    if task in state.owners and table in (
        stored := _read(state.weights, "shared", task)
    ):
        blocks.append((stored[f"{table}.ids"], stored[table]))
    for ids, rows in blocks:
        for chunk in iter_chunk_slices(len(ids), _EXPORT_CHUNK_ROWS):
            yield pa.record_batch(
                {
                    "id": ids[chunk],
                    "vector": to_lists(rows.reshape(len(ids), -1)[chunk]),
                }
            )


def _train_shard(
    n_done: int,
    holds_out: bool,
    folder: str,
    state: TrainingState,
    task: int,
    sent: pa.Table | None,
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Train a shard for one pass and write its local rows. Return (table, shared row ids, update sums) tuples."""
    learner, (shard, ids) = state.learner(task), _open(state, task, sent)
    if not holds_out:
        shard.columns["is_held_out"] = np.zeros_like(shard.columns["is_held_out"])
    reports = learner.run_pass(
        shard, np.random.default_rng([learner.seed, task % state.n_shards, n_done])
    )
    _write_arrays(
        folder,
        "own",
        task,
        {table: rows[~shard.is_shared[table]] for table, rows in shard.weights.items()},
    )
    return [
        (table, ids[table][shard.is_shared[table]], sums)
        for table, sums in reports.items()
    ]


def _route_to_owners(
    state: TrainingState, task: int, table: str, ids: np.ndarray, sums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for owner, indices in _group_by_owner(state, task, ids):
        yield from _encode_messages(
            owner, task, table, ids[indices], sums.take(indices, axis=0)
        )


def _shared_ids(state: TrainingState, crew: list[int]) -> dict[str, np.ndarray]:
    """Return the sorted, distinct ids of the shared rows used by a task group, keyed by table."""
    shards = [_load_examples(state, task)[1:] for task in crew]
    all_ids = {
        table: np.concatenate(
            [ids[table][is_shared[table]] for ids, is_shared in shards]
        )
        for table in shards[0][0]
    }
    return {
        table: np.sort(np.asarray(pc.unique(ids))) for table, ids in all_ids.items()
    }


def _load_examples(
    state: TrainingState, task: int
) -> tuple[dict[str, np.ndarray], ...]:
    """Load the columns of a task's shard, plus the row ids and shared-row mask of each table."""
    learner = state.learner(task)
    arrays = _read(state.examples, "shard", task % state.n_shards)
    ids = {table: arrays.pop(f"{table}.ids") for table in learner.tables}
    is_shared = {table: arrays.pop(f"{table}.is_shared") for table in learner.tables}
    n_examples = len(arrays.pop("is_split"))
    columns = {
        name: flat if len(flat) == n_examples else flat.reshape(n_examples, -1)
        for name, flat in arrays.items()
    }
    if (network := learner.initial_network()) is not None:
        ids[NETWORK], is_shared[NETWORK] = np.arange(len(network)), np.ones(
            len(network), bool
        )
    return columns, ids, is_shared


def _open(
    state: TrainingState, task: int, sent: pa.Table | None
) -> tuple[Shard, dict[str, np.ndarray]]:
    """Load a task's shard and row ids. Shared rows come from ``sent`` if given, otherwise from memory-mapped files."""
    columns, ids, is_shared = _load_examples(state, task)
    columns |= {
        name: columns[name].astype(np.int64)
        for names in state.learner(task).tables.values()
        for name in names
    }
    if not state.weights:
        weights = {
            table: _initial_rows(state.learner(task), table, ids[table])
            for table in ids
        }
        return Shard(columns, weights, is_shared), ids

    def iter_shared_rows(table: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if sent is not None:
            yield from (
                (ids[table].searchsorted(row_ids), rows)
                for _, row_ids, rows in _decode_messages(sent, table)
            )
            return
        shared_indices = np.flatnonzero(is_shared[table])
        for owner, indices in _group_by_owner(state, task, ids[table][shared_indices]):
            stored = _read(state.weights, "shared", owner)
            yield shared_indices[indices], _lookup_rows(
                stored, table, ids[table][shared_indices[indices]]
            )

    local_rows = _read(state.weights, "own", task)
    weights = {
        table: _assemble_matrix(
            local_rows[table], is_shared[table], iter_shared_rows(table)
        )
        for table in ids
    }
    return Shard(columns, weights, is_shared), ids


def _assemble_matrix(
    own: np.ndarray,
    is_shared: np.ndarray,
    shared: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Build a table's weight matrix from flattened local rows and (indices, values) blocks of shared rows."""
    blocks = list(shared)
    local_indices = np.flatnonzero(~is_shared)
    if len(local_indices):
        blocks.append((local_indices, own.reshape(len(local_indices), -1)))
    matrix = np.empty((len(is_shared), blocks[0][1].shape[1]), own.dtype)
    for indices, rows in blocks:
        matrix[indices] = rows
    return matrix


def _initial_rows(learner: Learner, table: str, ids: np.ndarray) -> np.ndarray:
    return (
        learner.initial_network()[ids]
        if table == NETWORK
        else learner.initial_rows(table, ids)
    )


def _lookup_rows(
    stored: dict[str, np.ndarray], table: str, ids: np.ndarray
) -> np.ndarray:
    stored_ids = stored[f"{table}.ids"]
    return (
        stored[table]
        .reshape(len(stored_ids), -1)
        .take(stored_ids.searchsorted(ids), axis=0)
    )


def _group_by_owner(
    state: TrainingState, task: int, ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition shared ids across the same learner's tasks and return (owner, indices into ``ids``) pairs."""
    partitions = (
        ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    ) * state.n_shards >> 32
    order = np.argsort(
        partitions.astype(np.min_scalar_type(state.n_shards)), kind="stable"
    )
    shard_ids, offsets = np.unique(partitions[order], return_index=True)
    return zip(
        (task - task % state.n_shards + shard_ids).tolist(),
        np.split(order, offsets[1:]),
    )


def _sum_reports(reports: pa.Table, table: str) -> tuple[np.ndarray, np.ndarray]:
    """Sum one table's updates by row id and return the sorted ids with their totals."""
    decoded = list(_decode_messages(reports, table))
    ids = np.unique(np.concatenate([row_ids for _, row_ids, _ in decoded]))
    totals = np.zeros((len(ids), decoded[0][2].shape[1]), np.float32)
    for _, row_ids, sums in decoded:
        totals[ids.searchsorted(row_ids)] += sums
    return ids, totals


def _get_table_names(messages: pa.Table) -> list[str]:
    return messages["table"].drop_null().unique().to_pylist()


def _decode_messages(
    messages: pa.Table, table: str
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (task, ids, matrix) for each message about ``table``, ordered by task."""
    tasks = messages["task"].to_pylist()
    tables = messages["table"].to_pylist()
    for index in sorted(
        (index for index, name in enumerate(tables) if name == table),
        key=tasks.__getitem__,
    ):
        ids = np.frombuffer(messages["ids"][index].as_py(), np.int64)
        values = np.frombuffer(messages["numbers"][index].as_buffer(), np.float32)
        yield tasks[index], ids, values.reshape(len(ids), -1)


def _encode_messages(
    owner: int, task: int, table: str, ids: np.ndarray, matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunk_slices(len(ids), _MESSAGE_BYTES // matrix[0].nbytes):
        yield _encode_message(owner, task, table, ids[chunk], matrix[chunk])


def _encode_message(
    owner: int, task: int, table: str | None, ids: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    payload = (
        np.asarray(ids, np.int64).tobytes(),
        np.asarray(matrix, np.float32).tobytes(),
    )
    return pa.record_batch(
        [[value] for value in (owner, task, table, *payload)], schema=MESSAGE_SCHEMA
    )


def _write_arrays(
    folder: str, kind: str, number: int, arrays: dict[str, np.ndarray]
) -> None:
    staged_file = write_arrays(
        folder, **{name: values.ravel() for name, values in arrays.items()}
    )
    publish_arrays(folder, staged_file, f"{kind}-{number}.arrow")


def _read(folder: str, kind: str, number: int) -> dict[str, np.ndarray]:
    return {
        name: np.asarray(values)
        for name, values in map_arrays(f"{folder}/{kind}-{number}.arrow").items()
    }
