"""Cogroup probes (query rows) with blocks of searched rows into tiles of bounded size.

Both sides have a ``block`` column. Each block's probes are salted into lanes and the block is
replicated once per lane, so neither a hot block nor a huge table can overload a task. A kernel
receives one tile as two Arrow tables and returns a few rows per probe rather than all pairs.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.functions.columns import to_aliased_columns
from reelwright.operators.partitioning import MAX_TASKS, group_round_robin
from reelwright.runtime.parking import OffloadedColumnReader
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently

# Maximum number of searched rows and of probes, respectively, per task.
SHARD_ROWS = 65_536
LANE_ROWS = 16_384

Kernel = Callable[[pa.Table, pa.Table], Iterable[Mapping[str, Any]]]


def hash_blocks(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Assign rows to blocks of roughly equal size by hashing ``key``."""
    return df.selectExpr("*", f"pmod(xxhash64('block', {key}), {n_blocks}) AS block")


def replicate_to_blocks(probes: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate every probe once per block."""
    return probes.selectExpr("*", f"explode(sequence(0L, {n_blocks - 1}L)) AS block")


def count_blocks(n_rows: int, block_rows: int) -> int:
    """Return the number of blocks needed for ``n_rows``, with a minimum of one."""
    return max(1, math.ceil(n_rows / block_rows))


def with_offloaded_columns(
    kernel: Kernel,
    probe_reader: OffloadedColumnReader,
    block_reader: OffloadedColumnReader,
) -> Kernel:
    """Wrap a kernel so that the offloaded columns of both sides are restored before it runs."""
    return lambda probes, block: kernel(
        probe_reader.restore(probes), block_reader.restore(block)
    )


def scan(
    probes: DataFrame,
    searched: DataFrame,
    kernel: Kernel,
    schema: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Compare every probe against every shard of a materialized table. The first column of each side is its key."""
    n_probes, n_searched = run_concurrently(
        probes.sparkSession, probes.count, searched.count
    )
    n_blocks = count_blocks(n_searched, shard_rows)
    shards = hash_blocks(searched, searched.columns[0], n_blocks)
    return run_balanced_tiles(
        replicate_to_blocks(probes, n_blocks),
        probes.columns[0],
        n_probes,
        shards,
        n_blocks,
        kernel,
        schema,
    )


def run_balanced_tiles(
    probes: DataFrame,
    key: str,
    probes_per_block: int,
    blocks: DataFrame,
    n_blocks: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run a kernel on each tile. Blocks must be numbered from 0 and have at most ``probes_per_block`` probes."""
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    n_lanes = max(
        count_blocks(probes_per_block, LANE_ROWS), math.ceil(parallelism / n_blocks)
    )
    first_tile = f"int(block * {n_lanes})"
    left = probes.selectExpr(
        "*", f"{first_tile} + int(pmod(xxhash64({key}), {n_lanes})) AS tile"
    )
    right = blocks.selectExpr(
        "*", f"explode(sequence({first_tile}, {first_tile} + {n_lanes - 1})) AS tile"
    )
    tiles = (
        group_round_robin(_realias_columns(df), "tile", n_blocks * n_lanes)
        for df in (left, right)
    )
    return _apply_kernel(*tiles, kernel, schema)


def meet_unevenly(
    visits: DataFrame, probes: DataFrame, blocks: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run a kernel on each tile, salting each block according to its probe count to handle skew.

    Each row of ``visits`` assigns a probe to a ``block``. The join key is the first column of ``probes``.
    """
    key = probes.columns[0]
    visits = materialize(visits)
    lane_counts = materialize(
        visits.groupBy("block").agg(
            *to_aliased_columns(n_lanes=f"ceil(count(*) / {LANE_ROWS})", n="count(*)")
        )
    )
    salted = visits.join(lane_counts, "block").selectExpr(
        *visits.columns, f"pmod(xxhash64({key}), n_lanes) AS lane"
    )
    replicated = blocks.join(lane_counts, "block").selectExpr(
        *blocks.columns, "explode(sequence(0L, n_lanes - 1)) AS lane"
    )
    n_visits = lane_counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    tiles = (
        _group_by_tile(df, ["block", "lane"], n_visits)
        for df in (salted.join(probes, key), replicated)
    )
    return _apply_kernel(*tiles, kernel, schema)


def run_copartitioned_tiles(
    probes: DataFrame, blocks: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run a kernel per block on materialized probes and searched rows partitioned into the same small blocks."""
    n_probes = probes.count()
    return _apply_kernel(
        *(_group_by_tile(df, ["block"], n_probes) for df in (probes, blocks)),
        kernel,
        schema,
    )


def _group_by_tile(
    df: DataFrame, tile_columns: list[str], n_probes: int
) -> GroupedData:
    # Tiles are small in bytes but expensive to score, so set the partition count instead of leaving it to AQE.
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        count_blocks(n_probes, LANE_ROWS),
    )
    return (
        _realias_columns(df)
        .repartition(min(n_tasks, MAX_TASKS), *tile_columns)
        .groupBy(*tile_columns)
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references, since both sides often derive from the same table."""
    return df.toDF(*df.columns)


def _apply_kernel(
    probes: GroupedData, blocks: GroupedData, kernel: Kernel, schema: str
) -> DataFrame:
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def run_tile(tile_probes: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            kernel(tile_probes, block)
            if tile_probes.num_rows and block.num_rows
            else ()
        )
        return pa.concat_tables(
            [
                arrow_schema.empty_table(),
                *(pa.table(batch, arrow_schema) for batch in batches),
            ]
        )

    return probes.cogroup(blocks).applyInArrow(run_tile, result_schema)
