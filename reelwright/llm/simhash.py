"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance counters.

Two fingerprints that differ in at most ``r`` bits agree on at least one of any ``r + 1`` disjoint bit sets, so
only fingerprints that share a bucket for one of those sets are compared. Oversized buckets are split
recursively on their remaining bits. This preserves every edge and bounds the size of every bucket, whether
the bucket is large because of corpus size or because of skew from one large cluster of near-duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import concat_ranges
from reelwright.functions.columns import lookup, to_aliased_columns
from reelwright.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
)
from reelwright.llm.corpus import ROW_KEY, select_keyed_rows, select_keyed_texts
from reelwright.llm.kernels import (
    as_bytes,
    digests,
    is_run_start,
    iter_bounded_slices,
    sizes_to_offsets,
)
from reelwright.llm.shared_storage import store
from reelwright.operators.frames import union_tables
from reelwright.operators.partitioning import (
    reshuffle_for_skew_join,
    repartition_by_key,
)

BITS = 64
_ALL_LANES = np.uint64(2**BITS - 1)
_SHINGLES_PER_CHUNK = 1 << 16
_COMPARISONS_PER_CHUNK = 1 << 15
_PLANES_BETWEEN_CHECKS = 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 4096
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of documents whose fingerprints differ in at most ``radius`` bits.
    Text that is null or has no words gets fingerprint zero and is grouped as usual. Duplicate rows are
    preserved; ``component_id`` is null only if every id in the component is null. ``bucket_rows`` affects the
    query plan but not the result. Empty input returns no rows. Each task holds one text's words at a time.
    """
    grouped, representatives = _build_groups(docs, shingle_words, radius, bucket_rows)
    return grouped.join(
        reshuffle_for_skew_join(representatives.select("component", "component_id")),
        "component",
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 4096
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicate_groups`` group, choosing one with the smallest id."""
    _, representatives = _build_groups(docs, shingle_words, radius, bucket_rows)
    return (
        select_keyed_rows(docs)
        .join(representatives.select("key.*"), ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, including
    duplicates, after lowercasing A-Z. A text shorter than ``shingle_words`` is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return compute_fingerprints(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within Hamming distance ``radius``."""
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must lie between 0 and {BITS - 1}")
    rows, masks, buckets = fingerprints.selectExpr("fingerprint", "0L AS mask"), [0], []
    while masks:
        refined_masks = lookup(
            {mask: _refine_masks(mask, radius) for mask in masks}, "mask"
        )
        rows = rows.selectExpr(
            "fingerprint", f"explode({refined_masks}) AS mask"
        ).selectExpr("*", "fingerprint & mask AS bits")
        bucket_sizes = rows.groupBy("mask", "bits").count()
        oversized = store(
            bucket_sizes.filter(
                f"count > {bucket_rows} AND bit_count(~mask) > {radius}"
            )
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        buckets.append(
            rows.join(oversized, ["mask", "bits"], "left_anti") if masks else rows
        )
        if masks:
            rows = store(rows.join(oversized, ["mask", "bits"], "left_semi"))
    sorted_rows = repartition_by_key(
        union_tables(buckets), "mask", "bits"
    ).sortWithinPartitions("mask", "bits", "fingerprint")
    return sorted_rows.mapInArrow(partial(_find_bucket_edges, radius), EDGE_SCHEMA)


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected ``lanes`` of its block of 64 fingerprints, all lanes in parallel.

    Returns the indices of the probes with a match within the radius, and a bitmask of their matching lanes.
    Distances are bit-sliced counters with one word per binary digit, initialized to overflow exactly when
    the radius is exceeded. A block is pruned once all its lanes have overflowed.
    """
    n_digits = max(1, radius.bit_length())
    initial_count = (1 << n_digits) - 1 - radius
    digits = [
        np.full(len(probes), _ALL_LANES * (initial_count >> digit & 1))
        for digit in range(n_digits)
    ]
    probe_indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        # Add two planes with a carry-save adder so that only its carry propagates.
        partial_sum = first_diff ^ second_diff
        digits[0], carry = (
            digits[0] ^ partial_sum,
            first_diff & second_diff | digits[0] & partial_sum,
        )
        for digit in range(1, n_digits):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            probe_indices, probes, blocks, lanes, *digits = (
                array[active]
                for array in (probe_indices, probes, blocks, lanes, *digits)
            )
            if not len(active):
                break
    return probe_indices, lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``l`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 k + l``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _build_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows labeled with their ``component``, and the smallest id and row key of each component."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    rows = store(select_keyed_texts(docs).select("doc_id", *ROW_KEY, fingerprint))
    edges = find_near_duplicate_edges(
        store(rows.select("fingerprint").distinct()), radius, bucket_rows
    )
    components = store(connected_components(edges)).toDF("fingerprint", "component")
    grouped = store(
        rows.join(components, "fingerprint", "left").withColumn(
            "component", F.nvl("component", "fingerprint")
        )
    )
    representatives = grouped.groupBy("component").agg(
        *to_aliased_columns(component_id="min(doc_id)", key="min(struct(_id, _digest))")
    )
    return grouped, representatives


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while chunk := list(islice(shingles, _SHINGLES_PER_CHUNK)):
        bit_counts += _unpack_bits(digests(chunk)).sum(axis=0, dtype=np.int32)
        n_shingles += len(chunk)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Distribute a mask's unset bits round-robin across ``radius + 1`` copies of it. Masks are signed, as in Spark."""
    unset_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket, buffering the last bucket of each batch until it is complete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            (buffered, [batch["fingerprint"], batch["mask"], batch["bits"]])
        )
        bucket_offsets = np.flatnonzero(is_run_start(*rows[1:]))
        yield from _compare_buckets(
            rows[0, : bucket_offsets[-1]], bucket_offsets, radius
        )
        buffered = rows[:, bucket_offsets[-1] :]
    yield from _compare_buckets(buffered[0], np.array([0, buffered.shape[1]]), radius)


def _compare_buckets(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint with the later fingerprints in its bucket, block by block."""
    unsigned = fingerprints.view(np.uint64)
    planes = to_bit_planes(unsigned)
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    probe_rows = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    first_blocks = (probe_rows + 1) // BITS
    n_blocks = (bucket_ends[probe_rows] - 1) // BITS - first_blocks + 1
    for chunk in iter_bounded_slices(
        sizes_to_offsets(n_blocks), _COMPARISONS_PER_CHUNK
    ):
        rows = np.repeat(probe_rows[chunk], n_blocks[chunk])
        blocks = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        lanes = _lane_mask_from(rows + 1 - blocks * BITS) & ~_lane_mask_from(
            bucket_ends[rows] - blocks * BITS
        )
        probe_indices, lanes = match_lanes_within_radius(
            planes, unsigned[rows], blocks, lanes, radius
        )
        matches, lane = np.nonzero(_unpack_bits(lanes))
        yield find_spanning_edges(
            fingerprints[rows[probe_indices[matches]]],
            fingerprints[blocks[probe_indices[matches]] * BITS + lane],
        )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << first_lane.clip(0, BITS - 1).astype(np.uint64),
        0,
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)
