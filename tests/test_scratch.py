"""Test that long-running jobs delete the scratch files of completed steps."""

import time
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reelwright.jobs.promotion import evaluate_and_promote
from reelwright.models.base import lists_of
from reelwright.models.content import NeighbourRecommender
from reelwright.models.hybrids import WeightedHybrid
from reelwright.models.persistence import save_models
from reelwright.operators.exploration import movie_totals
from reelwright.runtime.array_files import mounted_path, resolve_shared_dir
from reelwright.runtime.scratch import scratch_scope
from reelwright.sources.store import Store
from tests.support import make_df, rows_of

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
NEIGHBOURS_SCHEMA = "movie_id bigint, neighbour_id bigint, similarity double, rank int"


@pytest.fixture
def scratch(spark) -> Path:
    return Path(mounted_path(resolve_shared_dir(spark, "probe"))).parent


def list_scratch_vector_paths(scratch: Path) -> set[Path]:
    """Return the scratch directory's Arrow files and any Parquet files that have a vector column."""
    parquet_paths = {
        path
        for path in scratch.rglob("*.parquet")
        if path.is_file() and "vector" in pq.read_schema(path).names
    }
    return parquet_paths | set(scratch.rglob("*.arrow"))


@pytest.fixture
def large_tables(monkeypatch) -> None:
    monkeypatch.setattr("reelwright.runtime.scratch.MAX_ROWS_AT_ONCE", 1)


@pytest.fixture
def own_scratch(spark) -> Iterator[Path]:
    with scratch_scope(spark):
        yield Path(mounted_path(resolve_shared_dir(spark, "probe"))).parent


def test_generating_recommendations_leaves_only_outputs_in_scratch(spark, scratch):
    ratings = make_df(spark, RATINGS_SCHEMA, [(7, 1, 5.0)])
    initial_paths = set(scratch.iterdir())
    model = NeighbourRecommender(
        make_df(spark, NEIGHBOURS_SCHEMA, [(1, 2, 0.5, 1)]), movie_totals(ratings)
    )
    recs = lists_of({"a": model, "b": model}, ratings.select("user_id"), ratings, 3)
    assert len(set(scratch.iterdir()) - initial_paths) == 2
    assert rows_of(recs) == [("a", 7, 2, 0.5, 1), ("b", 7, 2, 0.5, 1)]


def test_promotion_cleans_up_evaluated_recommendations(spark, scratch, tmp_path):
    store = Store(spark, tmp_path)
    model = NeighbourRecommender(make_df(spark, NEIGHBOURS_SCHEMA, [(1, 2, 0.5, 1)]))
    with store.release() as release:
        save_models(release, make_df(spark, RATINGS_SCHEMA, [(7, 1, 5.0)]), text=model)
    initial_paths = set(scratch.iterdir())
    assert (
        evaluate_and_promote(store, 1, make_df(spark, RATINGS_SCHEMA, [(7, 2, 5.0)]))
        .first()
        .f1
        == 1
    )
    assert set(scratch.iterdir()) == initial_paths


def test_hybrid_tuning_cleans_up_candidates(spark, own_scratch):
    schema = (
        "model_name string, user_id bigint, movie_id bigint, score double, rank int"
    )
    rows = [("a", 7, movie, 1.0, movie) for movie in range(1, 7)] + [
        ("b", 7, 9, 1.0, 1)
    ]
    recs = make_df(spark, schema, rows)
    validation = make_df(spark, RATINGS_SCHEMA, [(7, 9, 5.0)])
    hybrid = WeightedHybrid.tuned(
        dict.fromkeys("ab"), recs, validation, [{"a": 8, "b": 1}, {"a": 1, "b": 8}]
    )
    assert hybrid.weights == {"a": 0.1, "b": 0.8}
    assert not list(own_scratch.rglob("*.parquet"))


def test_hybrid_prediction_cleans_up_intermediate_vectors(
    spark, own_scratch, large_tables
):
    history = make_df(spark, RATINGS_SCHEMA, [(7, 2, 4.0)])
    pairs = make_df(spark, RATINGS_SCHEMA, [(7, 1, 5.0)])
    model = NeighbourRecommender(make_df(spark, NEIGHBOURS_SCHEMA, [(1, 2, 0.5, 1)]))
    predictions = WeightedHybrid.evenly({"a": model, "b": model}).estimates(
        pairs, history
    )
    assert rows_of(predictions) == [("a", 7, 1, 4.0), ("b", 7, 1, 4.0)]
    assert not list_scratch_vector_paths(own_scratch)


def test_models_recommend_sequentially_when_history_is_large(
    spark, own_scratch, large_tables
):
    ratings = make_df(spark, RATINGS_SCHEMA, [(7, 1, 5.0)])
    active_scope_counts = []

    class SpyRecommender(NeighbourRecommender):
        def recommend(self, *args):
            time.sleep(0.3)
            active_scope_counts.append(len(list(own_scratch.glob("scope-*"))))
            return super().recommend(*args)

    model = SpyRecommender(make_df(spark, NEIGHBOURS_SCHEMA, [(1, 2, 0.5, 1)]))
    assert (
        lists_of(
            {"a": model, "b": model}, ratings.select("user_id"), ratings, 3
        ).count()
        == 2
    )
    assert active_scope_counts == [1, 1]
