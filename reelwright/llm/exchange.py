"""Shuffle large numbers of small records, such as n-grams or band keys, as compressed blocks.

Spark adds about a microsecond and twenty bytes of overhead per shuffled row, which dominates for small records.
Each task therefore packs records with the same destination shard into one row. Records are columns of non-negative
integers. With more shards than ``FAN_OUT``, the shuffle runs in multiple hops to keep blocks large.
Each hop leaves a copy on disk, so the largest datasets are staged in a ``Spool`` and shuffled one part at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from reelwright.llm.kernels import (
    as_bytes,
    argsort_hashes,
    is_in_multirow_run,
    is_run_start,
    approximate_argsort,
    hash_rows,
    sizes_to_offsets,
)
from reelwright.llm.shared_storage import LOW_DISK_USAGE_CONFIG
from reelwright.operators.partitioning import group_round_robin
from reelwright.runtime.scratch import temporary_folder
from reelwright.runtime.session import with_settings

BLOCK_SCHEMA = "target int, n_records bigint, widths binary, planes binary"
EMPTY_BLOCKS = pa.schema(
    {"target": "int32", "n_records": "int64", "widths": "binary", "planes": "binary"}
).empty_table()
FAN_OUT = 256
RECORDS_PER_SHARD = 1_000_000
_SPOOL_PARTS = 8

ShardProcessor = Callable[[int, np.ndarray], pa.Table]


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards by taking the high 64 bits of ``hash * n_shards``."""
    return ((hashes >> 32) * n_shards + ((hashes & 0xFFFFFFFF) * n_shards >> 32)) >> 32


def partition_records(
    columns: Sequence[np.ndarray], shard_ids: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack records into ``BLOCK_SCHEMA`` rows that ``gather`` routes to the given shards."""
    return _pack_blocks([shard_ids, *columns], _compute_hop_strides(n_shards)[0])


def gather(
    blocks: DataFrame, n_shards: int, work: ShardProcessor, schema: str
) -> DataFrame:
    """Shuffle blocks and call ``work(shard, columns)`` on each non-empty shard's records, in no particular order."""
    return _process_shards(
        blocks, n_shards, n_shards, "spark_partition_id()", work, schema
    )


def gather_in_parts(
    blocks: DataFrame, n_shards: int, work: ShardProcessor, schema: str
) -> Iterable[DataFrame]:
    """Run ``gather`` without storing two copies of all blocks. Materialize each part before requesting the next."""
    if n_shards <= FAN_OUT:
        return [gather(blocks, n_shards, work, schema)]
    return Spool(blocks.sparkSession, [blocks], BLOCK_SCHEMA, n_shards).gather(
        work, schema
    )


class Spool:
    """A Parquet staging area for DataFrames. Rows with a ``target`` are blocks, partitioned by shard range."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Iterable[DataFrame],
        schema: str,
        n_shards: int,
    ):
        stride = _compute_hop_strides(n_shards)[0]
        targets_per_part = (
            n_shards if stride == 1 else math.ceil(n_shards / stride / _SPOOL_PARTS)
        )
        self._folder = temporary_folder(spark, "spool")
        self._n_shards = n_shards
        self._part_shards = targets_per_part * stride
        for df in tables:
            with with_settings(spark, LOW_DISK_USAGE_CONFIG):
                staged_df = df.selectExpr(
                    "*", f"int(nvl(target div {targets_per_part}, -1)) AS part"
                )
                staged_df.write.parquet(
                    self._folder.path, mode="append", partitionBy="part"
                )
        self._rows = spark.read.schema(f"{schema}, part int").parquet(self._folder.path)

    def other_rows(self) -> DataFrame:
        """Return the staged rows that are not blocks."""
        return self._rows.filter("part = -1").drop("part")

    def gather(self, work: ShardProcessor, schema: str) -> Iterator[DataFrame]:
        """Run ``gather`` part by part (single use). Materialize each part before advancing deletes its blocks."""
        for part in range(math.ceil(self._n_shards / self._part_shards)):
            blocks = self._rows.filter(f"part = {part}").select(
                "target", "n_records", "widths", "planes"
            )
            # Staged blocks are immutable, so each block's content hash can serve as its sender ID.
            yield _process_shards(
                blocks,
                self._n_shards,
                self._part_shards,
                "xxhash64(planes)",
                work,
                schema,
            )
            self._folder.remove_partition(part)


def find_duplicate_key_records(
    df: DataFrame,
    make_records: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[np.ndarray]]],
    names: Sequence[str],
    n_expected: float,
) -> DataFrame:
    """Build records from ``df`` and return those whose key (the first column, a 64-bit hash) occurs more than once.

    A key is sent to its hash shard once per million records that a task produces. Its remaining records are known
    duplicates and are spread across all shards to avoid skew from hot keys. Routing depends on row order, so the
    input must be materialized or sorted for task retries to be deterministic.
    """
    n_shards = max(1, math.ceil(n_expected / RECORDS_PER_SHARD))

    def route_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _buffer_records(make_records(batches)):
            records = records.take(argsort_hashes(records[0]), axis=1)
            is_first = is_run_start(records[0])
            routing_keys = records[0].copy()
            routing_keys[~is_first] = hash_rows(records[:, ~is_first])
            yield partition_records(
                [*records, is_in_multirow_run(is_first)],
                hash_to_shard(routing_keys, n_shards),
                n_shards,
            )

    def select_duplicates(_: int, columns: np.ndarray) -> pa.Table:
        records = columns[:-1]
        duplicate_flags = columns[-1]
        order = argsort_hashes(records[0])
        duplicate_indices = order[
            is_in_multirow_run(is_run_start(records[0][order]))
            | (duplicate_flags[order] > 0)
        ]
        return pa.table(
            list(records.take(duplicate_indices, axis=1).view(np.int64)), list(names)
        )

    schema = ", ".join(f"{name} bigint" for name in names)
    return gather(
        df.mapInArrow(route_records, BLOCK_SCHEMA), n_shards, select_duplicates, schema
    )


def _buffer_records(parts: Iterable[Sequence[np.ndarray]]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for columns in parts:
        buffer.append(
            np.stack([column.astype(np.uint64, copy=False) for column in columns])
        )
        n_buffered += len(columns[0])
        if n_buffered >= RECORDS_PER_SHARD:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _compute_hop_strides(n_shards: int) -> list[int]:
    """Return the number of consecutive shards per target for each hop. All hops use the same fan-out."""
    n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_shards)
    fan_out = next(width for width in count(1) if width**n_hops >= n_shards)
    return [fan_out**hop for hop in reversed(range(n_hops))]


def _process_shards(
    blocks: DataFrame,
    n_shards: int,
    n_tasks: int,
    sender_expr: str,
    work: ShardProcessor,
    schema: str,
) -> DataFrame:
    """Shuffle blocks that span at most ``n_tasks`` consecutive shards and apply ``work`` to each shard."""
    for stride, next_stride in pairwise(_compute_hop_strides(n_shards)):
        blocks = _forward_blocks(
            blocks, n_shards, n_tasks, sender_expr, stride, next_stride
        )

    def process_shard(table: pa.Table) -> pa.Table:
        return work(table["target"][0].as_py(), _unpack_blocks(table)[1:])

    return group_round_robin(blocks, "target", n_tasks).applyInArrow(
        process_shard, schema
    )


def _forward_blocks(
    blocks: DataFrame,
    n_shards: int,
    n_tasks: int,
    sender_expr: str,
    stride: int,
    next_stride: int,
) -> DataFrame:
    """Run one hop: spread each target's blocks over as many tasks as it has shards and repack them for the next hop.

    Blocks are assigned by sender, so a retried sender delivers the same records even if it packs them differently.
    """

    def repack(table: pa.Table) -> pa.Table:
        return pa.table(_pack_blocks(_unpack_blocks(table), next_stride))

    relay_expr = f"int(target * {stride} + pmod({sender_expr}, least({stride}, {n_shards} - target * {stride}))) AS relay"
    return group_round_robin(
        blocks.selectExpr("*", relay_expr), "relay", n_tasks
    ).applyInArrow(repack, BLOCK_SCHEMA)


def _pack_blocks(columns: Sequence[np.ndarray], stride: int) -> pa.RecordBatch:
    """Split the columns into byte planes and compress each plane of a block separately.

    Record order within a block does not matter, so records are sorted by their first column, which is delta-encoded.
    """
    shard_ids, keys, *value_columns = (
        column.astype("<u8", copy=False) for column in columns
    )
    widths = bytes(
        (int(column.max(initial=1)).bit_length() + 7) // 8
        for column in (shard_ids, keys, *value_columns)
    )
    order = approximate_argsort(
        shard_ids // stride << 56 | keys << 8 * (8 - widths[1]) >> 8
    )
    sorted_columns = [
        shard_ids[order],
        np.diff(keys[order], prepend=np.uint64(0)),
        *(column[order] for column in value_columns),
    ]
    targets = sorted_columns[0] // stride
    block_starts = np.flatnonzero(is_run_start(targets))
    sorted_columns[1][block_starts] = keys[order[block_starts]]
    byte_views = (column.view(np.uint8).reshape(-1, 8).T for column in sorted_columns)
    planes = np.vstack([view[:width].copy() for view, width in zip(byte_views, widths)])

    offsets = np.append(block_starts, len(order))
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = [
        _compress(compressor, planes[:, start:end]) for start, end in pairwise(offsets)
    ]
    fields = [
        targets[block_starts].astype(np.int32),
        np.diff(offsets),
        [widths] * len(compressed),
        compressed,
    ]
    return pa.record_batch(fields, ["target", "n_records", "widths", "planes"])


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    stream = compressor.compressobj(size=planes.size)
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def _unpack_blocks(blocks: pa.Table) -> np.ndarray:
    offsets = sizes_to_offsets(np.asarray(blocks["n_records"]))
    block_widths = as_bytes(blocks["widths"])
    buffer = np.zeros((len(block_widths[0]), offsets[-1], 8), np.uint8)
    columns = buffer.view("<u8")[:, :, 0]
    decompressor = zstandard.ZstdDecompressor()
    for (start, end), widths, compressed in zip(
        pairwise(offsets), block_widths, as_bytes(blocks["planes"])
    ):
        planes = iter(
            np.frombuffer(decompressor.decompress(compressed), np.uint8).reshape(
                -1, end - start
            )
        )
        for column_idx, width in enumerate(widths):
            for byte_idx in range(width):
                buffer[column_idx, start:end, byte_idx] = next(planes)
        columns[1, start:end] = (
            columns[1, start:end].cumsum() & (1 << 8 * widths[1]) - 1
        )
    return columns
