"""Connected components using distributed union-find."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels import mix64
from reelwright.llm.shared_storage import store

EDGE_SCHEMA = "left bigint, right bigint"
_FOREST_SCHEMA = "node bigint, root bigint, priority bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of an ``EDGE_SCHEMA`` edge list with its ``component``, an arbitrary representative node.

    In each round, tasks run union-find on their local edges. A node seen by several tasks is assigned the root
    with the lowest priority value, and edges that still connect different roots form the next round's graph.
    Priorities follow a new pseudorandom order every round, which shrinks even a long chain by a constant factor
    (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018).
    Each task holds at most roughly ``links_per_task`` edges, regardless of node degree.
    """
    round_labels, n_edges = [], math.inf
    while n_edges:
        forest = store(
            edges.mapInArrow(
                partial(_build_partition_forests, len(round_labels), links_per_task),
                _FOREST_SCHEMA,
            )
        )
        if n_edges <= links_per_task:
            round_labels.append(forest.selectExpr("node", "root AS component"))
            break
        parents = store(
            forest.groupBy("node").agg(F.min_by("root", "priority").alias("component"))
        )
        round_labels.append(parents)
        contracted_edges = (
            forest.filter("node != root")
            .join(parents.toDF("node", "left"), "node")
            .join(parents.toDF("root", "right"), "root")
        )
        remaining_edges = store(
            contracted_edges.filter("left != right").select("left", "right").distinct()
        )
        n_edges = remaining_edges.count()
        edges = remaining_edges.repartition(max(1, math.ceil(n_edges / links_per_task)))
    return reduce(_relabel_components, reversed(round_labels))


def find_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an ``EDGE_SCHEMA`` batch that preserves connectivity with one edge from each non-root node to its root."""
    nodes, endpoint_indices = np.unique(
        np.concatenate((left, right)), return_inverse=True
    )
    roots = nodes[union_find(len(nodes), *np.split(endpoint_indices, 2))]
    return pa.record_batch(
        {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
    )


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node in ``0 .. n_nodes - 1``, return the smallest node in its component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _build_partition_forests(
    round_no: int, links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= links_per_task:
            yield _build_forest(pa.Table.from_batches(buffer), round_no)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_forest(pa.Table.from_batches(buffer), round_no)


def _build_forest(edges: pa.Table, round_no: int) -> pa.RecordBatch:
    endpoints = np.concatenate((edges["left"], edges["right"]))
    hashes = mix64(mix64(endpoints) + round_no).view(np.int64)
    priorities, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = union_find(len(first_indices), *np.split(inverse, 2))
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "merged_into"), "component", "left")
    return joined.selectExpr("node", "coalesce(merged_into, component) AS component")
