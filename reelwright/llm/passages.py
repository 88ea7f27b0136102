"""Remove passages that occur more than once in a corpus, using suffix arrays.

A single suffix array cannot span a cluster, so the text is first partitioned so that identical windows land in the
same shard. Identical windows have the same anchor, so windows with a unique anchor are filtered out up front.
Each anchor is initially routed by the first document containing it, which keeps duplicates together in long segments.
Segments with a skewed routing key are repartitioned by anchor, and finally by the whole window. Each shard then
builds a suffix array over its distinct segments, where adjacent suffixes with a long common prefix mark repeats.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import flatten, owners
from reelwright.functions.columns import to_aliased_columns
from reelwright.llm.anchors import find_anchor_runs
from reelwright.llm.corpus import ROW_KEY, select_keyed_texts
from reelwright.llm.exchange import find_duplicate_key_records
from reelwright.llm.induced_sorting import build_suffix_array
from reelwright.llm.kernels import (
    byte_view,
    from_byte_view,
    is_run_start,
    split_batches,
    sizes_to_offsets,
)
from reelwright.llm.shared_storage import store
from reelwright.llm.spilling import Workspace
from reelwright.operators.frames import union_tables
from reelwright.operators.partitioning import group_round_robin, reshuffle_for_skew_join
from reelwright.runtime.array_files import mounted_path, resolve_shared_dir

# A segment is a contiguous byte range of a document, beginning at offset ``start``.
_SEGMENT_KEY = [*ROW_KEY, "start"]
_SEGMENT_SCHEMA = "_id bigint, _digest bigint, start bigint, route bigint, bytes binary"
_REPEAT_SCHEMA = "route bigint, digest bigint, first bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<first: bigint, end: bigint>>, kept binary"
_SEPARATOR, _FIRST_BYTE = 1, 2
_BATCH_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = 3 << 20,
    memory_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 text length ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``window`` bytes that also occurs at another position, in the
    same document or another. All occurrences are removed, and matches never cross document boundaries. Spans are
    maximal, sorted byte ranges from ``first`` to ``end`` (exclusive). A span boundary may split a character, so
    ``kept`` is binary; ``text`` is its decoded form, with U+FFFD replacing partial characters. Null text is treated
    as empty, and duplicate rows count as repeats of each other. Empty input returns no rows.

    Each shard holds about ``shard_bytes`` of text. Suffix sorting spills arrays larger than ``memory_bytes`` to disk,
    provided that the shared directory is on a mounted file system.
    """
    texts = select_keyed_texts(docs).selectExpr(
        "doc_id", *ROW_KEY, "binary(text) AS bytes"
    )
    doc_segments = texts.filter(f"length(bytes) >= {window}").selectExpr(
        *ROW_KEY, "0L AS start", "bytes"
    )
    segments, distinct_segments = _partition_segments(doc_segments, window, shard_bytes)

    workspace = Workspace(
        mounted_path(resolve_shared_dir(docs.sparkSession, "suffix-sorting")),
        memory_bytes,
    )
    n_shards = max(
        1,
        math.ceil((distinct_segments.agg(F.sum("size")).first()[0] or 0) / shard_bytes),
    )

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeats(batches, window, workspace)

    sharded = distinct_segments.withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(route), {n_shards}))")
    )
    repeats = store(
        group_round_robin(sharded, "shard", n_shards).applyInArrow(
            find_shard_repeats, _REPEAT_SCHEMA
        )
    )
    span = "struct(start + first AS first, start + end AS end)"
    spans = (
        segments.join(repeats, ["route", "digest"])
        .groupBy(*ROW_KEY)
        .agg(*to_aliased_columns(spans=f"collect_set({span})"))
    )
    texts_with_spans = texts.join(spans, ROW_KEY, "left").withColumn(
        "spans", F.expr("sort_array(nvl(spans, array()))")
    )
    result = texts_with_spans.drop(*ROW_KEY).mapInArrow(_remove_spans, _RESULT_SCHEMA)
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _partition_segments(
    segments: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate segments with their locations, and their distinct contents with a ``copies`` count."""
    candidate_dfs, distinct_dfs = [], []
    for gram, route_by_doc in (
        (math.ceil(window / 2), True),
        (math.ceil(window / 2), False),
        (window, False),
    ):
        candidates = _find_candidate_segments(segments, window, gram, route_by_doc)
        candidates = store(candidates.withColumn("digest", F.xxhash64("bytes")))
        counts = candidates.groupBy("route", "digest", "bytes").agg(
            *to_aliased_columns(copies="count(*)")
        )
        contents = store(counts.withColumn("size", F.length("bytes")))
        skewed_routes = store(
            contents.groupBy("route")
            .agg(*to_aliased_columns(load="sum(size)"))
            .filter(f"load > {shard_bytes // 2}")
        )
        if (gram == window and not route_by_doc) or skewed_routes.isEmpty():
            return union_tables([*candidate_dfs, candidates]), union_tables(
                [*distinct_dfs, contents]
            )
        candidate_dfs.append(candidates.join(skewed_routes, "route", "left_anti"))
        distinct_dfs.append(contents.join(skewed_routes, "route", "left_anti"))
        segments = store(
            candidates.join(skewed_routes, "route", "left_semi").select(
                *_SEGMENT_KEY, "bytes"
            )
        )


def _find_candidate_segments(
    segments: DataFrame, window: int, gram: int, route_by_doc: bool
) -> DataFrame:
    """Extract the windows whose anchor occurs more than once. Identical windows get the same ``route``."""
    n_runs = (
        2
        * (segments.agg(F.sum(F.length("bytes"))).first()[0] or 0)
        / (window - gram + 2)
    )
    column_names = ["anchor", *_SEGMENT_KEY, "first", "n_windows"]
    sorted_segments = segments.sortWithinPartitions(*_SEGMENT_KEY)
    runs = find_duplicate_key_records(
        sorted_segments,
        partial(_emit_anchor_records, window, gram),
        column_names,
        n_runs,
    )
    if route_by_doc:
        runs = store(runs)
        runs = runs.join(
            reshuffle_for_skew_join(
                runs.groupBy("anchor").agg(F.min("_digest").alias("route"))
            ),
            "anchor",
        )
    else:
        runs = runs.withColumnRenamed("anchor", "route")
    segment_runs = runs.groupBy(*_SEGMENT_KEY).agg(
        *to_aliased_columns(
            runs="sort_array(collect_set(struct(first, n_windows, route)))"
        )
    )
    return segments.join(segment_runs, _SEGMENT_KEY).mapInArrow(
        partial(_extract_segments, window, route_by_doc), _SEGMENT_SCHEMA
    )


def _emit_anchor_records(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Emit one record per run of windows, or two if it may repeat internally, so its anchor counts as a duplicate."""
    for batch in split_batches(batches, "bytes", _BATCH_BYTES):
        runs = find_anchor_runs(*byte_view(batch["bytes"]), window, gram)
        keys = [np.asarray(batch[name])[runs.owner] for name in _SEGMENT_KEY]
        yield [
            column.repeat(1 + runs.recurs)
            for column in (runs.anchor, *keys, runs.first, runs.n_windows)
        ]


def _extract_segments(
    window: int, join_runs: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes", _BATCH_BYTES // 8):
        data, text_offsets = byte_view(batch["bytes"])
        runs, run_offsets = flatten(batch["runs"])
        (run_starts, n_windows, routes), row_idx = map(
            np.asarray, runs.flatten()
        ), owners(run_offsets)
        cumulative_gaps = run_starts - sizes_to_offsets(n_windows)[:-1]
        is_segment_start = (
            is_run_start(row_idx, routes, cumulative_gaps)
            if join_runs
            else np.ones(len(row_idx), bool)
        )
        starts = (text_offsets[row_idx] + run_starts)[is_segment_start]
        ends = (text_offsets[row_idx] + run_starts + n_windows + window - 1)[
            np.roll(is_segment_start, -1)
        ]
        rows = batch.select(_SEGMENT_KEY).take(row_idx[is_segment_start])
        segments = pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )
        columns = {
            "start": np.asarray(rows["start"]) + run_starts[is_segment_start],
            "route": routes[is_segment_start],
            "bytes": segments,
        }
        yield pa.record_batch({**{name: rows[name] for name in ROW_KEY}, **columns})


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows in one shard's distinct segments."""
    segment_metadata = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "bytes", _BATCH_BYTES):
            data, starts = byte_view(batch["bytes"])
            segment_metadata.append(
                np.array(
                    [batch[name] for name in ("route", "digest", "copies", "size")]
                )
            )
            yield np.insert(data + np.uint16(_FIRST_BYTE), starts[1:], _SEPARATOR)

    text = workspace.concatenate(chain(iter_symbols(), [np.zeros(1, np.uint16)]))
    routes, digests, copies, sizes = np.hstack(segment_metadata)
    starts = sizes_to_offsets(sizes + 1)
    suffix_array, lcp = build_suffix_array(text, _FIRST_BYTE + 256, window, workspace)

    has_duplicate = workspace.zeros(len(text), bool)
    for block in workspace.blocks(len(text)):
        ranks = block.start + np.flatnonzero(lcp[block] == window)
        has_duplicate[suffix_array[ranks]] = has_duplicate[suffix_array[ranks - 1]] = (
            True
        )
    for block in workspace.blocks(starts[-1]):
        positions = np.arange(block.start, block.stop)
        segment_idx = starts.searchsorted(positions, "right") - 1
        offsets = positions - starts[segment_idx]
        is_repeated = (has_duplicate[block] | (copies[segment_idx] > 1)) & (
            offsets + window <= sizes[segment_idx]
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        columns = [
            routes[segment_idx[run_starts]],
            digests[segment_idx[run_starts]],
            offsets[run_starts],
            offsets[run_ends - 1] + window,
        ]
        yield pa.record_batch(columns, ["route", "digest", "first", "end"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove their bytes. Spans must be sorted."""
    for batch in split_batches(batches, "bytes", _BATCH_BYTES):
        data, text_offsets = byte_view(batch["bytes"])
        spans, span_offsets = flatten(batch["spans"])
        row_idx = owners(span_offsets)
        starts, ends = (
            np.asarray(column) + text_offsets[row_idx] for column in spans.flatten()
        )
        running_max_end = np.maximum.accumulate(ends)
        is_span_start = is_run_start(row_idx) | (starts > np.roll(running_max_end, 1))
        starts, ends, row_idx = (
            starts[is_span_start],
            running_max_end[np.roll(is_span_start, -1)],
            row_idx[is_span_start],
        )

        bounds = [0, *np.stack((starts, ends), axis=1).ravel().tolist(), len(data)]
        kept_bytes = np.concatenate(
            [data[start:end] for start, end in list(pairwise(bounds))[::2]]
        )
        span_offsets = row_idx.searchsorted(np.arange(len(text_offsets))).astype(
            np.int32
        )
        removed_spans = pa.StructArray.from_arrays(
            [starts - text_offsets[row_idx], ends - text_offsets[row_idx]],
            ["first", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(text_offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
                "kept": from_byte_view(
                    kept_bytes,
                    text_offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ).cast(pa.binary()),
            }
        )
