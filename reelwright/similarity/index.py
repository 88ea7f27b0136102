"""Indexed top-k cosine search over sparse vectors, for corpora too large for a full scan per probe.

The most frequent features become coordinate axes; all others are considered rare. The corpus is indexed twice:

* along a space-filling curve over the axes, for matches that share no rare feature, and
* as one posting list per rare feature, for matches that do.

Both indexes are partitioned into blocks. A probe first searches the blocks most likely to contain good matches: its
own curve block, and the first posting block of its highest-weight rare features. The k-th best score there becomes
its threshold (``floor``). Only blocks whose upper bound is below it are then pruned, so no true match is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from reelwright.functions.arrays import TIE_MARGIN, to_blobs, to_lists, to_matrix
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.operators.frames import union_tables
from reelwright.operators.ranking import number_rows, top_overall, top_per_group
from reelwright.runtime.parking import OffloadedColumnReader, offload_columns
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.similarity.postings import SparseRows
from reelwright.similarity.routing import cosine_ceiling, route
from reelwright.similarity.shelves import (
    bounding_box_corners,
    search_shelf,
    write_block_files,
)
from reelwright.similarity.sparse import (
    HIT_COLUMNS,
    HITS_SCHEMA,
    top_k_hits,
    best_matches,
)
from reelwright.similarity.tiles import (
    SHARD_ROWS,
    with_offloaded_columns,
    count_blocks,
    run_copartitioned_tiles,
    meet_unevenly,
)

N_AXES = 32

_CURVE_BITS = 14
_INITIAL_POSTING_LISTS = 3


def indexed_search(
    probes: DataFrame, corpus: DataFrame, k: int, block_rows: int, slack: float = 0.0
) -> DataFrame:
    """Return each probe's top ``k`` matches that score at or above its ``floor``.

    A ``slack`` above 0 makes the search approximate: a match may be missed, but only if its cosine
    distance is at least ``1 - slack`` times that of the last match returned.
    """
    kernel = partial(best_matches, k=k)
    frequencies = materialize(
        corpus.selectExpr("explode(features) AS feature").groupBy("feature").count()
    )
    top_features = top_overall(frequencies, ["-count", "feature"], N_AXES)
    axes = top_features.toArrow().sort_by("rank")["feature"].combine_chunks()

    curve_probes, curve_corpus = _partition_by_curve(probes, corpus, axes, block_rows)
    top_hits = materialize(
        run_copartitioned_tiles(
            curve_probes.drop("point"), curve_corpus.drop("point"), kernel, HITS_SCHEMA
        )
    )
    curve_probes = _update_score_thresholds(curve_probes, top_hits, k, slack)
    posting_hits = []
    if len(axes) == N_AXES:
        index = _InvertedIndex(
            probes,
            corpus,
            materialize(frequencies.join(top_features, "feature", "left_anti")),
            block_rows,
        )
        search_blocks = _make_posting_searcher(probes, corpus, index.entries, k)
        initial_blocks = index.likeliest_visits()
        top_hits = top_k_hits(
            union_tables([top_hits, search_blocks(initial_blocks, curve_probes)]), k
        )
        curve_probes = _update_score_thresholds(curve_probes, top_hits, k, slack)
        remaining_blocks = index.promising_visits(curve_probes).join(
            initial_blocks, ["movie_id", "block"], "left_anti"
        )
        posting_hits.append(search_blocks(remaining_blocks, curve_probes))

    return top_k_hits(
        union_tables(
            [
                top_hits,
                _search_curve(curve_probes, curve_corpus, len(axes) + 1, k),
                *posting_hits,
            ]
        ),
        k,
    )


def impact_ordered_search(
    probes: DataFrame,
    corpus: DataFrame,
    k: int,
    min_contribution: float = 0.25,
    block_rows: int = 512,
) -> DataFrame:
    """Run an approximate search for long sparse vectors, using posting lists sorted by descending weight.

    A probe first searches the first posting block of its highest-weight features, and the k-th best score becomes its
    threshold. It then scans every list, with no length limit, while that feature alone could contribute the fraction
    ``min_contribution`` of the threshold. It therefore misses only matches whose similarity comes from many low-weight
    features. The fraction is reduced for probes that have only low-weight features.
    """
    explode_expr = "inline(arrays_zip(features, weights)) AS (feature, weight)"
    postings = number_rows(
        corpus.selectExpr("movie_id", explode_expr),
        ["feature", "-abs(weight)", "movie_id"],
        "place",
    )
    postings = postings.selectExpr("*", f"place div {block_rows} AS block")
    search_blocks = _make_posting_searcher(probes, corpus, postings, k)
    block_bounds = materialize(
        postings.groupBy("feature", "block").agg(
            *to_aliased_columns(heaviest="max(abs(weight))")
        )
    )
    first_blocks = materialize(
        block_bounds.groupBy("feature").agg(*to_aliased_columns(block="min(block)"))
    )

    probe_features = probes.selectExpr("movie_id", explode_expr)
    top_features = top_per_group(
        probe_features,
        ["movie_id"],
        ["-abs(weight)", "feature"],
        _INITIAL_POSTING_LISTS,
    )
    initial_blocks = materialize(
        top_features.join(first_blocks, "feature")
        .select("movie_id", "block")
        .distinct()
    )
    top_hits = top_k_hits(search_blocks(initial_blocks, probes), k)
    updated_probes = _update_score_thresholds(probes, top_hits, k, slack=0.0)
    fraction_expr = f"least({literal(min_contribution)}, pow(array_max(weights), 2) / {literal(min_contribution)})"
    probe_cutoffs = updated_probes.selectExpr(
        "movie_id", f"floor * {fraction_expr} AS needed", "features", "weights"
    )
    feature_blocks = probe_cutoffs.selectExpr("movie_id", "needed", explode_expr).join(
        block_bounds, "feature"
    )
    candidate_blocks = feature_blocks.filter("abs(weight) * heaviest >= needed")
    remaining_blocks = candidate_blocks.select("movie_id", "block").subtract(
        initial_blocks
    )
    return top_k_hits(
        union_tables([top_hits, search_blocks(remaining_blocks, updated_probes)]), k
    )


def _make_posting_searcher(
    probes: DataFrame, corpus: DataFrame, postings: DataFrame, k: int
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function that returns the hits for (probe, posting block) pairs, given the current thresholds.

    A vector is stored in one block per feature and searches about as many, so both sides are offloaded.
    """
    offload_tasks = (partial(_offload_vectors, df) for df in (probes, corpus))
    (probe_refs, probe_reader), (corpus_refs, corpus_reader) = run_concurrently(
        probes.sparkSession, *offload_tasks
    )
    blocks = materialize(
        postings.select("movie_id", "block").join(corpus_refs, "movie_id").distinct()
    )
    kernel = with_offloaded_columns(
        partial(best_matches, k=k), probe_reader, corpus_reader
    )

    def search_blocks(candidate_blocks: DataFrame, thresholds: DataFrame) -> DataFrame:
        return meet_unevenly(
            candidate_blocks,
            thresholds.select("movie_id", "floor").join(probe_refs, "movie_id"),
            blocks,
            kernel,
            HITS_SCHEMA,
        )

    return search_blocks


def _offload_vectors(vectors: DataFrame) -> tuple[DataFrame, OffloadedColumnReader]:
    # Keep the file count low, since even a small tile reads a few rows from every file.
    coalesced = vectors.coalesce(count_blocks(vectors.count(), 2 * SHARD_ROWS))
    return offload_columns(
        coalesced.select("movie_id", "features", "weights"), "features", "weights"
    )


def _search_curve(
    curve_probes: DataFrame, curve_corpus: DataFrame, n_dims: int, k: int
) -> DataFrame:
    """Search the remaining curve blocks. Probes are routed by shard, since each may need many blocks."""
    manifest = write_block_files(curve_corpus)
    candidate_shards = route(
        curve_probes.selectExpr("movie_id", "point", "aim AS floor"),
        bounding_box_corners(manifest),
        n_dims,
        cosine_ceiling,
    )
    kernel = partial(
        search_shelf,
        kernel=partial(best_matches, k=k),
        columns=HIT_COLUMNS,
        k=k,
        ceilings=_candidate_upper_bounds,
    )
    return meet_unevenly(
        candidate_shards,
        curve_probes.withColumnRenamed("block", "home"),
        manifest,
        kernel,
        HITS_SCHEMA,
    )


def _candidate_upper_bounds(
    probes: pa.Table, entries: list[dict]
) -> Iterator[np.ndarray]:
    """Yield each block's upper bound per probe, or -inf if already searched or below the probe's ``aim``."""
    points = to_matrix(probes["point"])
    pruning_thresholds = np.asarray(probes["aim"])
    home_blocks = np.asarray(probes["home"])
    for entry in entries:
        upper_bounds = cosine_ceiling(
            points, np.array(entry["low"]), np.array(entry["high"])
        )
        yield np.where(
            (upper_bounds >= pruning_thresholds - TIE_MARGIN)
            & (home_blocks != entry["box"]),
            upper_bounds,
            -np.inf,
        )


def _update_score_thresholds(
    probes: DataFrame, top_hits: DataFrame, k: int, slack: float
) -> DataFrame:
    """Raise each probe's ``floor`` to its k-th best score so far, and set ``aim``, its block pruning threshold."""
    kth_scores = top_hits.groupBy("movie_id").agg(
        *to_aliased_columns(kth=f"if(count(*) = {k}, min(similarity), NULL)")
    )
    joined = probes.drop("aim").join(kth_scores, "movie_id", "left")
    pruning_threshold_expr = f"greatest(floor, kth + {literal(slack)} * (1 - kth))"
    return materialize(
        joined.selectExpr(
            "* EXCEPT (floor, kth)",
            "greatest(floor, kth) AS floor",
            f"{pruning_threshold_expr} AS aim",
        )
    )


def _partition_by_curve(
    probes: DataFrame, corpus: DataFrame, axes: pa.Array, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and the corpus with each row's projected ``point`` and curve ``block``."""
    combined = union_tables([probes, corpus])
    schema = (
        StructType(list(combined.schema))
        .add("point", ArrayType(DoubleType()))
        .add("spot", BinaryType())
    )
    projected = combined.mapInArrow(partial(_project_onto_curve, axes=axes), schema)
    partitioned = number_rows(
        projected, ["spot", "movie_id", "floor"], "place"
    ).selectExpr("* EXCEPT (spot, place)", f"place div {2 * block_rows} AS block")
    return partitioned.filter("floor IS NOT NULL"), partitioned.filter(
        "floor IS NULL"
    ).drop("floor")


def _project_onto_curve(
    batches: Iterator[pa.RecordBatch], axes: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = SparseRows(batch, axes).dense(np.ones(len(axes), bool))
        norms = np.linalg.norm(points, axis=1)
        is_probe = np.asarray(batch["floor"].is_valid())
        # An extra axis holds the norm of the rare features, which makes corpus points unit vectors.
        residuals = np.where(is_probe, 0, np.sqrt(np.maximum(1 - norms**2, 0)))
        # Position each probe at its ideal match: the same direction, with no weight on rare features.
        coordinates = (
            np.abs(points) / np.where(is_probe & (norms > 0), norms, 1)[:, None]
        )
        quantized = (coordinates * (2**_CURVE_BITS - 1)).astype(np.uint16)
        bits = [
            coordinates > 0,
            *((quantized >> bit) & 1 == 1 for bit in reversed(range(_CURVE_BITS))),
        ]
        curve_keys = np.packbits(np.column_stack([norms > 0, *bits]), axis=1)
        batch = batch.append_column(
            "point", to_lists(np.column_stack([points, residuals]))
        )
        yield batch.append_column("spot", to_blobs(curve_keys))


class _InvertedIndex:
    """Posting lists of the rare features, partitioned into blocks.

    A vector's suffix norm (``tail``) at a feature is its norm excluding all rarer features. If the rarest feature
    two vectors share is f, their similarity is bounded by the product of their suffix norms at f. Lists are
    sorted by descending suffix norm, so a probe only needs to scan the start of a long list.
    """

    def __init__(
        self, probes: DataFrame, corpus: DataFrame, rare: DataFrame, block_rows: int
    ):
        postings = number_rows(
            self._tails(corpus, rare), ["feature", "-tail", "movie_id"], "place"
        )
        postings = postings.selectExpr("*", f"place div {block_rows} AS block")
        self.entries = postings
        self._spans = materialize(
            postings.groupBy("feature", "block").agg(
                *to_aliased_columns(longest_tail="max(tail)")
            )
        )
        self._asked = materialize(self._tails(probes, rare))

    def likeliest_visits(self) -> DataFrame:
        first_blocks = materialize(
            self._spans.groupBy("feature").agg(*to_aliased_columns(block="min(block)"))
        )
        top_features = top_per_group(
            self._asked, ["movie_id"], ["-abs(weight)", "-tail"], _INITIAL_POSTING_LISTS
        )
        return materialize(
            top_features.join(first_blocks, "feature")
            .select("movie_id", "block")
            .distinct()
        )

    def promising_visits(self, probes: DataFrame) -> DataFrame:
        probe_features = self._asked.join(
            probes.selectExpr("movie_id", f"aim - {literal(TIE_MARGIN)} AS aim"),
            "movie_id",
        )
        candidate_blocks = (
            probe_features.filter("tail >= aim")
            .join(self._spans, "feature")
            .filter("tail * longest_tail >= aim")
        )
        return candidate_blocks.select("movie_id", "block").distinct()

    @staticmethod
    def _tails(vectors: DataFrame, rare: DataFrame) -> DataFrame:
        exploded = vectors.selectExpr(
            "movie_id", "inline(arrays_zip(features, weights)) AS (feature, weight)"
        )
        rarer_window = "PARTITION BY movie_id ORDER BY count, feature ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        # The epsilon keeps the upper bound valid despite rounding errors.
        suffix_norm_expr = f"sqrt(greatest(1 - coalesce(sum(weight * weight) OVER ({rarer_window}), 0D), 0D) + 1e-14)"
        return exploded.join(rare, "feature").selectExpr(
            "movie_id", "feature", "weight", f"{suffix_norm_expr} AS tail"
        )
