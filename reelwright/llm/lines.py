"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are collapsed first. The distinct lines are then bucketed by MinHash band (LSH), candidate pairs in
each bucket are verified with exact Jaccard similarity, and union-find merges the edges into connected components.

Oversized buckets are split into tiles. Each band assigns lines to tiles differently, so within-tile comparisons
already connect a large cluster of near-duplicates. Only the lines left outside a bucket's main component (outer
lines) are then compared across tiles. Templated lines share bands without being near-duplicates, so nearly all remain
outer lines; they are bucketed by their rarest shingles instead. A near-duplicate pair in a bucket is therefore
skipped only if it is already connected.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import flatten
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
)
from reelwright.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    row_key,
    text_or_empty,
)
from reelwright.llm.exchange import find_duplicate_key_records
from reelwright.llm.kernels import byte_view, iter_bounded_slices, split_batches
from reelwright.llm.minhash import LineSimilarity
from reelwright.llm.rare_shingles import bucket_by_rare_shingles
from reelwright.llm.shared_storage import store

_BATCH_BYTES = 1 << 18
_SMALL_CELLS_PER_TILE = 8
# Counting shingles is not worth the cost when the outer lines fit in this many tiles.
_FEW_TILES = 2
# Approximate fraction of bands in which a line that nearly matches many others lands in an oversized bucket.
_CROWDED_SHARE = 0.4
# The low bits of a bucket id encode its band.
_BAND_MASK = np.uint64(63)


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_lines: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` for each row.

    Texts are split on line feeds. Each connected component of near-duplicates keeps only its first line, ordered
    by ``doc_id`` (nulls last) and then line number. Lines without words are always kept. A null text stays null
    and has no lines. Rows with the same id and text are treated as one document and get the same result.
    ``tile_lines`` affects the execution plan but not the result. Empty input returns no rows. Each text is split
    in one piece, using memory proportional to its length.
    """
    exploded = select_keyed_texts(docs).select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    non_blank = exploded.filter(F.col("line").rlike(WORD_PATTERN))
    first_occurrences = non_blank.groupBy("line").agg(
        F.min(F.struct(*ROW_KEY, "line_no")).alias("first")
    )
    lines = store(first_occurrences.withColumn("node", F.monotonically_increasing_id()))

    clustered = store(
        find_line_components(lines, similarity, tile_lines).join(
            lines.drop("line"), "node"
        )
    )
    earliest = (
        clustered.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first")
    )
    retained = (
        lines.join(clustered, "node", "left_anti")
        .select("first")
        .union(earliest)
        .select("first.*")
    )
    return _rebuild_texts(
        docs, retained.groupBy(*ROW_KEY).agg(F.collect_list("line_no").alias("staying"))
    )


def find_line_components(
    lines: DataFrame, similarity: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Return the ``component`` of each distinct ``line``, identified by ``node``, that has a near-duplicate."""
    texts = lines.select("node", "line")
    n_keys = lines.count() * similarity.n_bands
    members = store(
        find_duplicate_key_records(
            texts, partial(_compute_band_keys, similarity), ["bucket", "node"], n_keys
        )
    )
    oversized = store(members.groupBy("bucket").count().filter(f"count > {tile_lines}"))
    tile_expr = f"pmod(xxhash64(bucket, node), ceil(nvl(count, 1) / {tile_lines}))"
    tiles = members.join(oversized, "bucket", "left").selectExpr(
        "bucket", f"{tile_expr} AS cell", "node"
    )
    components = store(
        connected_components(_find_verified_edges(tiles, lines, similarity, tile_lines))
    )
    if oversized.isEmpty():
        return components

    oversized_members = _with_components(
        members.join(oversized, "bucket", "left_semi"), components
    ).withColumn("leads", F.lit(True))
    tile_plans = _plan_tiles(oversized_members, tile_lines)
    edge_dfs = []
    templated = _find_templated_buckets(
        oversized_members, tile_plans, lines, similarity
    )
    if not templated.isEmpty():
        templated_lines = store(
            texts.join(
                oversized_members.join(templated, "bucket", "left_semi"),
                "node",
                "left_semi",
            )
        )
        cells = cells_by_rare_shingles(
            templated_lines, components, similarity, tile_lines
        )
        edge_dfs.append(
            _find_verified_edges(
                cells, templated_lines, similarity, tile_lines, are_bands=False
            )
        )
    cross_tile_cells = _build_cross_tile_cells(
        oversized_members, tile_plans.join(templated, "bucket", "left_anti")
    )
    if not cross_tile_cells.isEmpty():
        edge_dfs.append(
            _find_verified_edges(cross_tile_cells, lines, similarity, tile_lines)
        )
    return (
        connected_components(reduce(DataFrame.union, [*edge_dfs, components]))
        if edge_dfs
        else components
    )


def cells_by_rare_shingles(
    lines: DataFrame, components: DataFrame, similarity: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Assign ``bucket`` and ``cell`` to each ``node`` so that near-duplicates in different components share a cell."""
    members = _with_components(bucket_by_rare_shingles(lines, similarity), components)
    return _build_cross_tile_cells(members, _plan_tiles(members, tile_lines))


def _compute_band_keys(
    similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    band_ids = np.arange(similarity.n_bands, dtype=np.uint64)[:, None] & _BAND_MASK
    for batch in split_batches(batches, "line", _BATCH_BYTES):
        buckets = similarity.band_keys(batch["line"]) & ~_BAND_MASK | band_ids
        yield [buckets.ravel(), np.tile(batch["node"], similarity.n_bands)]


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return store(
        members.join(components, "node", "left").withColumn(
            "component", F.nvl("component", "node")
        )
    )


def _plan_tiles(members: DataFrame, tile_lines: int) -> DataFrame:
    """Compute the inner and outer tile counts for each bucket that still has pairs to compare.

    Inner lines need not be compared with each other. They are the larger of two sets: the ``main`` component, or
    the lines where ``leads`` is false (flagged by ``by_role``). A bucket that fits in one tile has no inner lines.
    """
    sizes = members.groupBy("bucket", "component").agg(
        *to_aliased_columns(n="count(*)", n_led="count_if(NOT leads)")
    )
    agg_exprs = to_aliased_columns(
        main="max(struct(n, component)).component",
        by_role="sum(n_led) > max(n)",
        n_settled="greatest(sum(n_led), max(n))",
        n_lines="sum(n)",
    )
    return store(
        sizes.groupBy("bucket")
        .agg(*agg_exprs)
        .filter("n_settled < n_lines")
        .selectExpr(
            "* EXCEPT (n_settled, n_lines)",
            f"if(n_lines > {tile_lines}, ceil(n_settled / {tile_lines}), 0) AS n_inner",
            f"ceil((n_lines - n_settled) / {tile_lines}) AS n_outer",
        )
    )


def _build_cross_tile_cells(members: DataFrame, tile_plans: DataFrame) -> DataFrame:
    """Tile each bucket's outer and inner lines separately. Each cell pairs an outer tile with any tile of the bucket."""
    hash_expr = "xxhash64(bucket, node)"
    is_inner = "n_inner > 0 AND if(by_role, NOT leads, component = main)"
    tile_pairs = members.join(tile_plans, "bucket").selectExpr(
        "bucket",
        "node",
        f"if({is_inner}, n_outer + pmod({hash_expr}, n_inner), pmod({hash_expr}, n_outer)) AS tile",
        f"explode(sequence(0, n_outer - 1 + if({is_inner}, 0, n_inner))) AS partner",
    )
    cell_expr = "shiftleft(least(tile, partner), 32) + greatest(tile, partner) AS cell"
    return store(tile_pairs.selectExpr("bucket", "node", cell_expr))


def _find_templated_buckets(
    members: DataFrame,
    tile_plans: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Find buckets whose lines would be replicated to more tiles, across all bands, than they have rare shingles."""
    candidates = tile_plans.filter(f"n_outer > {_FEW_TILES}").select(
        "bucket", "n_outer"
    )
    if candidates.isEmpty():
        return candidates
    lengths = members.join(candidates, "bucket").join(
        lines.selectExpr("node", "length(line) AS n_chars"), "node"
    )
    n_rare_expr = f"{literal(1 - similarity.threshold)} * avg(n_chars)"
    costs = lengths.groupBy("bucket", "n_outer").agg(
        *to_aliased_columns(n_rare=n_rare_expr)
    )
    return store(
        costs.filter(
            f"n_outer * {literal(_CROWDED_SHARE * similarity.n_bands)} > n_rare"
        )
    )


def _find_verified_edges(
    members: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
    tile_lines: int,
    are_bands: bool = True,
) -> DataFrame:
    """Compare the lines within each ``cell`` of a ``bucket`` and return edges that connect near-duplicates.

    Largely the same lines collide in many bands, so identical cells are deduplicated and small cells with the same
    minimum node are merged. A line has at most one such cell per band, which limits a merged group to a few tiles.
    Two lines in a group are linked only if their ``bands`` bitmasks overlap, so merging does not affect the result.
    If ``are_bands`` is false, near-duplicates are checked for a shared band key, so the result does not depend on how
    the candidates were generated either.
    """
    cells = members.groupBy("bucket", "cell").agg(
        *to_aliased_columns(nodes="sort_array(collect_list(node))")
    )
    digest_expr = f"if(size(nodes) <= {tile_lines // _SMALL_CELLS_PER_TILE}, 0, xxhash64(nodes)) AS digest"
    group_members = (
        cells.selectExpr(
            "bucket", "nodes[0] AS lowest", digest_expr, "explode(nodes) AS node"
        )
        .groupBy("lowest", "digest", "node")
        .agg(
            *to_aliased_columns(
                bands=f"bit_or(shiftleft(1L, int(bucket & {_BAND_MASK})))"
            )
        )
    )
    member_lines = group_members.join(lines, "node")
    groups = member_lines.groupBy("lowest", "digest").agg(
        *to_aliased_columns(members="collect_list(struct(node, bands, line))")
    )
    return groups.select("members").mapInArrow(
        partial(_compare_lines, similarity, are_bands), EDGE_SCHEMA
    )


def _compare_lines(
    similarity: LineSimilarity, are_bands: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = flatten(batch["members"])
        nodes, band_masks = (
            np.asarray(members.field(name)) for name in ("node", "bands")
        )
        lines = members.field("line")
        for chunk in iter_bounded_slices(byte_view(lines)[1][offsets], _BATCH_BYTES):
            start = offsets[chunk.start]
            end = offsets[chunk.stop]
            left, right = similarity.similar_pairs(
                lines[start:end], offsets[chunk.start : chunk.stop + 1] - start
            )
            shares_band = band_masks[start + left] & band_masks[start + right] != 0
            if len(left) and not are_bands:
                keys = similarity.band_keys(lines[start:end]) & ~_BAND_MASK
                shares_band = reduce(
                    np.logical_or, (band[left] == band[right] for band in keys)
                )
            yield find_spanning_edges(
                nodes[start + left[shares_band]], nodes[start + right[shares_band]]
            )


def _rebuild_texts(docs: DataFrame, retained: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id",
        F.isnull("text").alias("is_null"),
        text_or_empty().alias("text"),
        *row_key(),
    )
    split_docs = keyed_docs.join(retained, ROW_KEY, "left").withColumn(
        "lines", F.split("text", "\n")
    )
    blank_lines_expr = f"filter(sequence(0, size(lines) - 1), line_no -> lines[line_no] NOT RLIKE {literal(WORD_PATTERN)})"
    return split_docs.withColumn(
        "kept", F.expr(f"sort_array(nvl(staying, array()) || {blank_lines_expr})")
    ).selectExpr(
        "doc_id",
        "if(is_null, 0L, size(lines)) AS n_lines",
        "bigint(size(lines) - size(kept)) AS n_removed",
        r"if(is_null, NULL, array_join(transform(kept, line_no -> lines[line_no]), '\n')) AS text",
    )
