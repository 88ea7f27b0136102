"""Route each probe only to the blocks that could improve on its current matches.

Each block is summarized by the bounding box of its rows' ``point`` arrays, and consecutive blocks are
grouped into a hierarchy of larger boxes. Probes traverse it top-down, one join per level, pruning any
box whose upper bound is below their score threshold (``floor``).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.arrays import TIE_MARGIN, to_matrix
from reelwright.functions.columns import to_aliased_columns
from reelwright.runtime.scratch import materialize
from reelwright.similarity.tiles import meet_unevenly

FAN_OUT = 256

# Takes the probes' points and a box's lower and upper corners; returns an upper bound per probe.
UpperBoundFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def product_ceiling(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each point's dot product with any vector in the box."""
    return np.maximum(points, 0) @ high + np.minimum(points, 0) @ low


def cosine_ceiling(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a tighter upper bound for boxes of unit vectors, using each normalized point's distance to the box."""
    norms = np.linalg.norm(points, axis=1)
    directions = points / np.where(norms > 0, norms, 1)[:, None]
    deltas = directions - np.clip(directions, low, high)
    return np.minimum(
        norms * (1 - np.square(deltas).sum(axis=1) / 2),
        product_ceiling(points, low, high),
    )


def route(
    probes: DataFrame,
    blocks: DataFrame,
    n_dims: int,
    ceiling: UpperBoundFn,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return candidate (key, block) pairs for materialized (key, point, floor) probes with ``n_dims`` dimensions."""
    key = probes.columns[0]
    levels = [
        _build_bounding_boxes(
            blocks.selectExpr("block", "point AS low", "point AS high"), n_dims, fan_out
        )
    ]
    max_block_id = levels[0].selectExpr("coalesce(max(box), 0)").first()[0]
    while max_block_id >= fan_out ** len(levels):
        levels.append(_build_bounding_boxes(levels[-1], n_dims, fan_out))

    kernel = partial(_find_candidate_boxes, key=key, ceiling=ceiling)
    candidate_blocks = probes.selectExpr(key, "0L AS block")
    for boxes in reversed(levels):
        candidate_blocks = meet_unevenly(
            candidate_blocks, probes, boxes, kernel, f"{key} bigint, block bigint"
        )
    return candidate_blocks


def _build_bounding_boxes(children: DataFrame, n_dims: int, fan_out: int) -> DataFrame:
    """Compute one bounding ``box`` per block of children and assign it to a parent ``block`` on the next level."""
    min_exprs = ", ".join(f"min(low[{axis}])" for axis in range(n_dims))
    max_exprs = ", ".join(f"max(high[{axis}])" for axis in range(n_dims))
    boxes = children.groupBy(*to_aliased_columns(box="block")).agg(
        *to_aliased_columns(low=f"array({min_exprs})", high=f"array({max_exprs})")
    )
    return materialize(boxes.selectExpr("*", f"box div {fan_out} AS block"))


def _find_candidate_boxes(
    probes: pa.Table, boxes: pa.Table, key: str, ceiling: UpperBoundFn
) -> Iterator[dict]:
    points = to_matrix(probes["point"])
    thresholds = np.asarray(probes["floor"])
    corners = zip(to_matrix(boxes["low"]), to_matrix(boxes["high"]))
    box_rows, probe_rows = np.nonzero(
        [ceiling(points, low, high) >= thresholds - TIE_MARGIN for low, high in corners]
    )
    yield {key: probes[key].take(probe_rows), "block": boxes["box"].take(box_rows)}
