from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from reelwright.functions.arrays import top_k_dense, flatten
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.similarity import index, neighbours, overlaps, sparse, tiles
from reelwright.similarity.index import indexed_search, impact_ordered_search
from reelwright.similarity.postings import SparseRows, candidate_pairs
from reelwright.similarity.routing import cosine_ceiling, product_ceiling, route
from tests.support import arrow_table, assert_ranked, assert_same_rows, make_df, rows_of

SEARCHES = {
    "scanned": partial(neighbours.exact_search, shard_rows=200),
    "indexed": partial(indexed_search, block_rows=12),
}


def make_edge_case_matrix(seed: int, n_rows: int, n_features: int) -> np.ndarray:
    """Build sparse unit rows with common and rare features, some negative or empty, and one third duplicates."""
    rng = np.random.default_rng(seed)
    is_present = (
        rng.random((n_rows, n_features)) < 0.9 / np.arange(1, n_features + 1) ** 0.8
    )
    matrix = is_present * rng.choice([1, 1, 1, 2, 0.3, -0.5], (n_rows, n_features))
    matrix[2::3], matrix[[4, 40]] = matrix[0], 0
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def materialize_vectors(spark, matrix: np.ndarray):
    rows = [
        (i, [f"f{j}" for j in np.flatnonzero(row)], row[row != 0].tolist())
        for i, row in enumerate(matrix)
    ]
    return materialize(
        make_df(
            spark,
            "movie_id bigint, features array<string>, weights array<double>",
            rows,
        )
    )


def brute_force(cosines: np.ndarray, k: int, threshold: float) -> list[tuple]:
    rows = []
    for movie, scores in enumerate(cosines):
        ranked_ids = [
            j
            for j in np.argsort(-scores.round(9), kind="stable")
            if scores[j].round(9) >= threshold
        ]
        rows += [
            (movie, int(j), float(scores[j]), rank)
            for rank, j in enumerate(ranked_ids[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("n_columns", [1, 4, 30, 500])
def test_top_k_dense_breaks_ties_by_lowest_column_index(n_columns):
    scores = np.random.default_rng(0).integers(0, 9, (20, n_columns)) / 8
    scores[:, ::2] += 1e-12
    rows, columns = top_k_dense(scores, 5, np.full(20, 0.25))
    assert list(zip(rows, columns)) == [row[:2] for row in brute_force(scores, 5, 0.25)]


@pytest.mark.parametrize("search", SEARCHES)
@pytest.mark.parametrize(
    ("n_features", "threshold"),
    [(9, neighbours.ANY_SIMILARITY), (150, neighbours.MIN_SIMILARITY_INCLUSIVE)],
)
def test_nearest_movies_match_brute_force(spark, search, n_features, threshold):
    matrix = make_edge_case_matrix(1, 420, n_features)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    actual = neighbours.nearest_movies(
        materialize_vectors(spark, matrix), 6, threshold, SEARCHES[search]
    )
    assert_same_rows(actual, brute_force(cosines, 6, threshold))


def test_sharded_search_is_exact_for_queries_outside_corpus(spark, monkeypatch):
    monkeypatch.setattr(tiles, "LANE_ROWS", 40)
    queries = make_edge_case_matrix(2, 90, 160)
    corpus = make_edge_case_matrix(3, 400, 160)
    search = partial(neighbours.exact_search, shard_rows=64)
    actual = neighbours.find_nearest_in_corpus(
        materialize_vectors(spark, queries),
        materialize_vectors(spark, corpus),
        4,
        0.1,
        search,
    )
    assert_same_rows(actual, brute_force(queries @ corpus.T, 4, 0.1))


def test_statistics_aggregate_across_shards_and_duplicate_vectors(spark):
    matrix = make_edge_case_matrix(4, 200, 60)
    match_scores = (cosines := matrix @ matrix.T)[cosines.round(9) >= 0.1]
    expected = (
        200,
        len(match_scores),
        len(match_scores) / 200**2,
        *map(float, (match_scores.mean(), match_scores.min(), match_scores.max())),
    )
    assert_same_rows(
        neighbours.similarity_statistics(
            materialize_vectors(spark, matrix), 0.1, shard_rows=40
        ),
        [expected],
    )


@pytest.mark.parametrize(
    ("n_features", "threshold"), [(9, 0.1), (60, 0.1), (60, 0.5), (60, 1.0)]
)
def test_statistics_over_many_shards_count_each_pair_once(
    spark, monkeypatch, n_features, threshold
):
    monkeypatch.setattr(
        neighbours, "scan", Mock(side_effect=AssertionError("every shard was visited"))
    )
    matrix = make_edge_case_matrix(6, 300, n_features)
    match_scores = (cosines := matrix @ matrix.T)[cosines.round(9) >= threshold]
    expected = (
        300,
        len(match_scores),
        len(match_scores) / 300**2,
        *map(float, (match_scores.mean(), match_scores.min(), match_scores.max())),
    )
    assert_same_rows(
        neighbours.similarity_statistics(
            materialize_vectors(spark, matrix), threshold, shard_rows=9
        ),
        [expected],
    )


def test_low_weight_common_feature_causes_no_extra_shard_lookups(spark, monkeypatch):
    monkeypatch.setattr(
        overlaps, "meet_unevenly", join_spy := Mock(wraps=tiles.meet_unevenly)
    )
    # Each group of four vectors has a unique feature, and all vectors share one low-weight feature.
    matrix = np.column_stack(
        [np.eye(100).repeat(4, axis=0), np.linspace(0.15, 0.3, 400)]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert (
        neighbours.similarity_statistics(
            materialize_vectors(spark, matrix), 0.1, shard_rows=8
        )
        .first()
        .n_pairs
        == 1600
    )
    assert join_spy.call_args.args[0].count() == 400


@pytest.mark.parametrize("ceiling", [product_ceiling, cosine_ceiling])
def test_scores_never_exceed_upper_bounds(ceiling):
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, 0.3, (50, 6)) * [1, -1, 1, 0, 1, 1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = rng.normal(size=(2000, 6)) * rng.integers(0, 2, (2000, 6))
    assert np.all(
        ceiling(queries, vectors.min(axis=0), vectors.max(axis=0))
        >= (queries @ vectors.T).max(axis=1) - 1e-12
    )


def test_multilevel_routing_selects_only_nearby_blocks(spark):
    def make_unit_vector(degrees: float) -> list[float]:
        return [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]

    blocks = make_df(
        spark,
        "block bigint, point array<double>",
        [(angle // 3, make_unit_vector(angle)) for angle in range(180)],
    )
    queries = [
        (angle, make_unit_vector(angle), make_unit_vector(2.5)[0])
        for angle in (1, 91, 270)
    ]
    queries = materialize(
        make_df(spark, "id bigint, point array<double>, floor double", queries)
    )
    routes = route(queries, blocks, 2, cosine_ceiling, fan_out=4)
    assert rows_of(routes) == [(1, 0), (1, 1), (91, 29), (91, 30), (91, 31)]


def test_posting_lists_prune_most_pairs_without_false_negatives(
    spark, medium_dir, monkeypatch
):
    vectors = (
        InputTables(spark, medium_dir)
        .text_vectors.selectExpr("*", "0.1D AS floor")
        .toArrow()
        .sort_by("movie_id")
    )
    sparse_rows = SparseRows(vectors, flatten(vectors["features"])[0].unique())
    matrix = sparse_rows.dense(sparse_rows.per_column > 0)
    cosines = matrix @ matrix.T
    rows, columns, scores = map(
        np.concatenate,
        zip(*candidate_pairs(sparse_rows, sparse_rows, np.full(len(matrix), 0.1))),
    )
    assert set(zip(rows, columns)) >= set(zip(*np.nonzero(cosines >= 0.1)))
    assert (
        scores == pytest.approx(cosines[rows, columns])
        and len(scores) < 0.1 * cosines.size
    )

    monkeypatch.setattr(sparse, "_FIRST_PART_ROWS", 16)
    (actual,), ids = (
        sparse.best_matches(vectors, vectors, 3),
        vectors["movie_id"].to_pylist(),
    )
    expected = [
        (ids[row], ids[column]) for row, column, *_ in brute_force(cosines, 3, 0.1)
    ]
    assert list(zip(actual["movie_id"], actual["neighbour_id"])) == expected


def test_slack_bounds_approximate_search_error(spark):
    matrix = np.abs(make_edge_case_matrix(5, 900, 8)) + np.random.default_rng(5).random(
        (900, 8)
    ) * [1, 1, 1, 0, 0, 0, 0, 0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    search = partial(indexed_search, block_rows=32, slack=0.5)
    actual = neighbours.nearest_movies(
        materialize_vectors(spark, matrix), 5, neighbours.ANY_SIMILARITY, search
    )
    neighbour_ids = assert_ranked(actual, "movie_id", "neighbour_id", "similarity")
    n_true_positives = 0
    for movie, distances in enumerate(1 - matrix @ matrix.T):
        assert len(neighbour_ids[movie]) == 5
        assert (
            np.delete(distances, [movie, *neighbour_ids[movie]]).min()
            >= 0.5 * distances[neighbour_ids[movie]].max() - 1e-9
        )
        n_true_positives += np.sum(
            distances[neighbour_ids[movie]] <= np.sort(distances)[5] + 1e-9
        )
    assert n_true_positives >= 0.9 * 5 * 900


def with_tile_logging(kernel, log_path: str):
    """Wrap the kernel to append each call's query and block row counts to a log file."""

    def wrapper(queries, block, *args):
        with open(log_path, "a") as log_file:
            log_file.write(f"{queries.num_rows} {block.num_rows}\n")
        return kernel(queries, block, *args)

    return wrapper


def test_statistics_score_each_unordered_pair_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        neighbours,
        "pair_totals",
        with_tile_logging(sparse.pair_totals, str(tmp_path / "sizes")),
    )
    matrix = np.unique(make_edge_case_matrix(8, 300, 60), axis=0)
    stats = neighbours.similarity_statistics(
        materialize_vectors(spark, matrix), 0.1, shard_rows=100
    ).first()
    assert stats.n_pairs == ((matrix @ matrix.T).round(9) >= 0.1).sum()
    assert np.loadtxt(tmp_path / "sizes").prod(axis=1).sum() < 0.6 * len(matrix) ** 2


def test_multi_shard_scan_returns_global_top_k_per_query(spark):
    matrix = np.random.default_rng(9).random((120, 20))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = materialize_vectors(spark, matrix)
    hits = neighbours.exact_search(
        vectors.selectExpr("*", "0.1D AS floor"), vectors, 3, shard_rows=24
    )
    assert_same_rows(hits, [row[:3] for row in brute_force(matrix @ matrix.T, 3, 0.1)])


def test_large_tile_with_high_feature_overlap_skips_pruning(monkeypatch):
    monkeypatch.setattr(
        sparse,
        "candidate_pairs",
        Mock(side_effect=AssertionError("the slower way was taken")),
    )
    rng = np.random.default_rng(7)
    matrix = (rng.random((1100, 400)) < 0.03) * rng.random((1100, 400))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [
        (i, np.flatnonzero(row).tolist(), row[row > 0].tolist(), 0.1)
        for i, row in enumerate(matrix)
    ]
    vectors = arrow_table(
        "movie_id bigint, features array<int>, weights array<double>, floor double",
        rows,
    )
    (actual,), cosines = sparse.best_matches(vectors, vectors, 3), matrix @ matrix.T
    assert np.array_equal(
        actual["neighbour_id"].reshape(-1, 3), np.argsort(-cosines)[:, :3]
    )
    assert (
        sum(
            len(scores)
            for *_, scores in sparse.find_similar_pairs(vectors, vectors, 0.1)
        )
        == (cosines >= 0.1).sum()
    )


def test_query_spanning_most_blocks_is_shuffled_once_per_block_group(
    spark, monkeypatch
):
    monkeypatch.setattr(
        index, "meet_unevenly", join_spy := Mock(wraps=tiles.meet_unevenly)
    )
    matrix = np.random.default_rng(10).normal(size=(300, 12))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = materialize_vectors(spark, matrix)
    hits = indexed_search(
        vectors.selectExpr("*", "0.1D AS floor"), vectors, 4, block_rows=2
    )
    assert_same_rows(hits, [row[:3] for row in brute_force(matrix @ matrix.T, 4, 0.1)])
    assert join_spy.call_args.args[0].count() <= 2 * 300


def test_posting_list_lookups_do_not_shuffle_vectors(spark, monkeypatch):
    monkeypatch.setattr(
        index, "meet_unevenly", join_spy := Mock(wraps=tiles.meet_unevenly)
    )
    vectors = materialize_vectors(spark, np.eye(10).repeat(2, axis=0))
    hits = impact_ordered_search(
        vectors.selectExpr("*", "0.1D AS floor"), vectors, 2, block_rows=3
    )
    assert rows_of(hits) == [
        (movie, movie // 2 * 2 + offset, 1.0)
        for movie in range(20)
        for offset in (0, 1)
    ]
    shuffled_dtypes = {
        dtype
        for call in join_spy.call_args_list
        for df in call.args[:3]
        for _, dtype in df.dtypes
    }
    assert shuffled_dtypes == {"bigint", "double"}
