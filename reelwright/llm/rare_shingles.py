"""Lossless prefix filtering for near-duplicate detection among highly overlapping lines, such as templated text.

Each line's shingles are sorted in a global order, rarest first. Two lines with Jaccard similarity ``t`` share at least
a fraction ``t`` of the longer line's shingles and ``2t / (1 + t)`` of the shorter line's, so each has at least that
many shingles from their first common one onward (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Template shingles sort last, so they only pair up lines with little other content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.columns import literal
from reelwright.llm.kernels import split_batches
from reelwright.llm.minhash import LineSimilarity
from reelwright.llm.shared_storage import store

_BATCH_BYTES = 1 << 18
_ROUNDING_TOLERANCE = 1e-6


def bucket_by_rare_shingles(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Assign each ``node`` of the materialized lines to a ``bucket`` for each of its rarest shared shingles.

    Every near-duplicate pair shares a bucket in which ``leads`` is true for at least one of the two lines.
    """
    shingles = lines.mapInArrow(
        partial(_extract_shingles, similarity),
        "node bigint, size bigint, bucket bigint",
    )
    shared_shingles = store(shingles.groupBy("bucket").count().filter("count > 1"))
    n_left_expr = (
        "row_number() OVER (PARTITION BY node ORDER BY count DESC, bucket) AS n_left"
    )
    in_probe_prefix, in_index_prefix = (
        f"n_left >= {literal(min_overlap_ratio)} * size - {literal(_ROUNDING_TOLERANCE)}"
        for min_overlap_ratio in (
            similarity.threshold,
            2 * similarity.threshold / (1 + similarity.threshold),
        )
    )
    ranked = shingles.join(shared_shingles, "bucket").selectExpr("*", n_left_expr)
    return ranked.filter(in_probe_prefix).selectExpr(
        "bucket", "node", f"{in_index_prefix} AS leads"
    )


def _extract_shingles(
    similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "line", _BATCH_BYTES):
        row_idx, hashes = similarity.shingle_sets(batch["line"])
        columns = [
            batch["node"].take(row_idx),
            np.bincount(row_idx)[row_idx],
            hashes.astype(np.int64),
        ]
        yield pa.record_batch(columns, ["node", "size", "bucket"])
