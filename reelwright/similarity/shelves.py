"""File-backed search for probes that may need to scan many blocks.

A shuffle would replicate each probe per block, and each block per probe partition. Instead, every block is written
once to the shared directory, and a bounded range of blocks forms a *shard*. A tile pairs a probe partition with one
shard's manifest entries. It reads blocks one at a time, on demand, and returns one merged list of hits per probe.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.arrays import (
    TIE_MARGIN,
    top_k_sparse,
    to_contiguous_array,
    to_lists,
    to_matrix,
)
from reelwright.runtime.array_files import map_arrays, resolve_shared_dir, write_arrays
from reelwright.runtime.scratch import materialize
from reelwright.similarity.tiles import (
    Kernel,
    count_blocks,
    hash_blocks,
    run_balanced_tiles,
    replicate_to_blocks,
)

BLOCKS_PER_SHARD = 128

_MANIFEST_SCHEMA = "box bigint, file string, low array<double>, high array<double>"

# Takes a tile's probes and its shard's manifest entries; returns each probe's score upper bound for every entry.
BlockUpperBoundsFn = Callable[[pa.Table, list[dict]], Iterable[np.ndarray]]


def write_block_files(blocks: DataFrame) -> DataFrame:
    """Write each ``block`` of rows to a ``file``, and return a materialized manifest with one entry per file.

    In the manifest, ``box`` is the block id and ``block`` is the shard id. If the rows have a ``point`` column,
    ``low`` and ``high`` are the corners of its bounding box.
    """
    output_dir = resolve_shared_dir(blocks.sparkSession, "blocks")
    manifest = blocks.groupBy("block").applyInArrow(
        lambda rows: _write_block(output_dir, rows), _MANIFEST_SCHEMA
    )
    return materialize(manifest.selectExpr("*", f"box div {BLOCKS_PER_SHARD} AS block"))


def scan_shards(
    probes: DataFrame, searched: DataFrame, n_blocks: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Run all materialized probes against every shard of a table's ``hash_blocks``. Each side's first column is its key."""
    manifest = write_block_files(hash_blocks(searched, searched.columns[0], n_blocks))
    n_shards = count_blocks(n_blocks, BLOCKS_PER_SHARD)
    key = probes.columns[0]
    return run_balanced_tiles(
        replicate_to_blocks(probes, n_shards),
        key,
        probes.count(),
        manifest,
        n_shards,
        kernel,
        schema,
    )


def bounding_box_corners(entries: DataFrame) -> DataFrame:
    """Return corner points that span each shard's bounding box, for routing probes to shards."""
    return entries.selectExpr("block", "explode(array(low, high)) AS point")


def read_block(entry: dict) -> pa.Table:
    return pa.table(map_arrays(entry["file"]))


def search_shelf(
    probes: pa.Table,
    shelf: pa.Table,
    kernel: Kernel,
    columns: Sequence[str],
    k: int,
    ceilings: BlockUpperBoundsFn | None = None,
) -> Iterator[dict]:
    """Yield each probe's top ``k`` hits in a shard that meet its ``floor``, raising that threshold as blocks are searched.

    ``kernel`` does the same for a single block. Its output ``columns`` are the probe key, the matched id and the score.
    Merging sorts entire hit lists, so hits are buffered when there are no upper bounds (``ceilings``) to prune blocks.
    """
    key = columns[0]
    entries = shelf.sort_by("box").to_pylist()
    thresholds = np.asarray(probes["floor"]).copy()
    ids = np.zeros((len(thresholds), k), np.int64)
    scores = np.full((len(thresholds), k), -np.inf)
    payload = probes.select(
        [name for name in probes.column_names if name not in (key, "floor", "point")]
    )
    pending_hits, flush_size = [], 0 if ceilings else ids.size // 2
    for entry, upper_bounds in zip(
        entries, ceilings(probes, entries) if ceilings else repeat(np.inf)
    ):
        active_rows = np.flatnonzero(upper_bounds >= thresholds - TIE_MARGIN)
        if len(active_rows):
            active_probes = (
                payload.take(active_rows)
                .append_column(key, [active_rows])
                .append_column("floor", [thresholds[active_rows]])
            )
            pending_hits += kernel(active_probes, read_block(entry))
        if pending_hits and (
            entry is entries[-1]
            or sum(len(batch[key]) for batch in pending_hits) >= flush_size
        ):
            keep_best(
                ids,
                scores,
                thresholds,
                [
                    np.concatenate([batch[name] for batch in pending_hits])
                    for name in columns
                ],
            )
            pending_hits = []
    rows, ranks = np.nonzero(scores > -np.inf)
    yield dict(
        zip(columns, (probes[key].take(rows), ids[rows, ranks], scores[rows, ranks]))
    )


def keep_best(
    ids: np.ndarray, scores: np.ndarray, floors: np.ndarray, hits: Sequence[np.ndarray]
) -> None:
    """Merge hits into the probes' top-k lists in place, and raise the threshold of each probe whose list is full."""
    updated_rows = np.unique(hits[0])
    rows, ranks = np.nonzero(scores[updated_rows] > -np.inf)
    existing_hits = (
        updated_rows[rows],
        ids[updated_rows[rows], ranks],
        scores[updated_rows[rows], ranks],
    )
    rows, top_ids, top_scores = top_k_sparse(
        *map(np.concatenate, zip(existing_hits, hits)), ids.shape[1], floors
    )
    ranks = np.arange(len(rows)) - rows.searchsorted(rows)
    ids[rows, ranks], scores[rows, ranks] = top_ids, top_scores
    np.maximum(floors, scores[:, -1], out=floors)


def _write_block(folder: str, rows: pa.Table) -> pa.Table:
    points = (
        to_matrix(rows["point"]) if "point" in rows.column_names else np.zeros((1, 0))
    )
    columns = {
        name: to_contiguous_array(rows[name])
        for name in rows.column_names
        if name not in ("block", "point")
    }
    bounding_box = {
        "low": to_lists(points.min(axis=0)[None]),
        "high": to_lists(points.max(axis=0)[None]),
    }
    return pa.table(
        {
            "box": rows["block"][:1],
            "file": [f"{folder}/{write_arrays(folder, **columns)}"],
            **bounding_box,
        }
    )
