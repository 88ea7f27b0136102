from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from reelwright.errors import EmptyLoadError, MissingColumnsError, MissingInputError
from reelwright.jobs import refresh
from reelwright.jobs.full_load import STAR_TABLES, etl_full_load
from reelwright.jobs.refresh import compact_store, daily_refresh
from reelwright.operators.dimensions import resolve_facts
from reelwright.operators.quality import quality_report
from reelwright.plans import loading, statistics
from reelwright.sources.store import Store
from tests.odd_tables import YEAR_2025, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    write_input_tables,
    expected_result,
    folder_bytes,
    rows_of,
    read_run_records,
)

MOVIES = [(1, "One (2001)", "Drama"), (2, "Two", "Western")]
RATINGS = [
    (10, 1, 1, 4.0, 100),
    (11, 2, 1, 3.0, 100),
    (12, 3, 1, 2.0, 100),
    (13, 4, 1, 9.0, 100),
    (14, 5, 2, 1.0, 100),
    (15, 6, 3, 5.0, 100),
    (16, 7, 1, 2.5, YEAR_2025 + 60),
]


def read_star_tables(spark, store_dir) -> dict[str, list]:
    store = Store(spark, store_dir)
    return {name: rows_of(store.table(name)) for name in STAR_TABLES}


def loadable_ratings(data_dir: str) -> list[tuple]:
    movie_ids = {
        movie
        for (movie,) in rows_of(expected_result("clean_movies", data_dir), "movie_id")
    }
    return [
        row[:4]
        for row in rows_of(expected_result("clean_ratings", data_dir))
        if row[1] in movie_ids
    ]


def assert_one_to_one(pairs: list[tuple]) -> None:
    natural_keys, surrogate_keys = map(set, zip(*pairs))
    assert len(natural_keys) == len(surrogate_keys) == len(set(pairs))
    assert min(surrogate_keys) > 0


def test_rating_facts_match_clean_ratings_of_known_movies(spark, odd_dir, tmp_path):
    facts = loading.load_rating_facts(spark, odd_dir, tmp_path).toArrow()
    assert rows_of(
        facts, "user_id", "movie_id", "rating", "rated_at"
    ) == loadable_ratings(odd_dir)
    assert_one_to_one(rows_of(facts, "user_id", "user_key"))
    assert_one_to_one(rows_of(facts, "movie_id", "movie_key"))
    n_skipped = Store(spark, tmp_path).document("fact_load")["skipped_ratings"]
    assert (
        n_skipped
        == expected_result("clean_ratings", odd_dir).num_rows - facts.num_rows
        > 0
    )


def test_genre_bridge_matches_normalized_genres(spark, odd_dir):
    bridge = loading.load_genre_bridge(spark, odd_dir).toArrow()
    assert rows_of(bridge, "movie_id", "genre") == rows_of(
        expected_result("genre_links", odd_dir), "movie_id", "genre"
    )
    assert_one_to_one(rows_of(bridge, "genre", "genre_key"))
    assert_one_to_one(rows_of(bridge, "movie_id", "movie_key"))


def test_full_load_is_idempotent_and_store_is_queryable(spark, odd_dir, tmp_path):
    etl_full_load(spark, odd_dir, tmp_path)
    initial_tables = read_star_tables(spark, tmp_path)
    etl_full_load(spark, odd_dir, tmp_path)
    assert read_star_tables(spark, tmp_path) == initial_tables
    assert [run["status"] for run in read_run_records(tmp_path, "full_load")] == [
        "completed"
    ] * 2
    assert_same_rows(
        Store(spark, tmp_path).table("quality_report"),
        expected_result("data_quality_report", odd_dir),
    )
    assert_same_rows(
        statistics.genre_statistics(spark, tmp_path),
        expected_result("genre_statistics", odd_dir),
    )
    assert_same_rows(
        Store(spark, tmp_path).table("genre_statistics"),
        expected_result("genre_statistics", odd_dir),
    )


def test_failed_loads_are_recorded_and_publish_nothing(spark, empty_dir, tmp_path):
    with pytest.raises(EmptyLoadError):
        etl_full_load(spark, empty_dir, tmp_path, strict=True)
    with pytest.raises(MissingInputError):
        etl_full_load(spark, tmp_path / "nowhere", tmp_path)
    runs = read_run_records(tmp_path, "full_load")
    assert [(run["status"], run["errors"][0].split(":")[0]) for run in runs] == [
        ("failed", "EmptyLoadError"),
        ("failed", "MissingInputError"),
    ]
    assert "ratings" not in Store(spark, tmp_path)


def test_refresh_applies_upserts_and_deletes_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    store_dir = tmp_path / "store"
    as_of = datetime(2025, 1, 2, tzinfo=UTC)
    etl_full_load(
        spark,
        write_input_tables(tmp_path / "first", ratings=RATINGS, movies=MOVIES),
        store_dir,
    )
    initial_tables = read_star_tables(spark, store_dir)
    updates = [
        (20, 1, 1, 4.5, 50),
        (21, 2, 1, None, 200),
        (2, 3, 1, 5.0, 200),
        (3, 4, 1, 5.0, 200),
        (22, 0, 1, 1.5, 200),
    ]
    batch_dir = write_input_tables(
        tmp_path / "second",
        ratings=updates,
        movies=[(2, " ", None), (3, "Three", "Action")],
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "store_contents", lambda release: 1 / 0)
        daily_refresh(spark, batch_dir, store_dir, as_of)
    assert read_star_tables(spark, store_dir) == initial_tables

    assert rows_of(
        daily_refresh(spark, batch_dir, store_dir, as_of), "user_id", "action", "rating"
    ) == [
        (0, "inserted", 1.5),
        (1, "updated", 4.5),
        (2, "deleted", None),
        (3, "unchanged", 2.0),
        (5, "deleted", None),
        (6, "inserted", 5.0),
        (7, "inserted", 2.5),
    ]
    merged = read_star_tables(spark, store_dir)
    assert merged["users"] == [(0, 6), (1, 1), (3, 3), (5, 4), (6, 5), (7, 7)]
    assert merged["genres"] == [("Action", 3), ("Drama", 1)]
    assert [fact[:3] for fact in merged["ratings"]] == [
        (1, 1, 4.5),
        (3, 1, 2.0),
        (5, 3, 5.0),
        (6, 1, 1.5),
        (7, 1, 2.5),
    ]

    assert set(
        rows_of(daily_refresh(spark, batch_dir, store_dir, as_of), "action")
    ) == {("unchanged",)}
    assert read_star_tables(spark, store_dir) == merged
    assert [run["status"] for run in read_run_records(store_dir, "daily_refresh")] == [
        "failed",
        "completed",
        "completed",
    ]


def test_incremental_refresh_matches_full_load(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    first_batch, second_batch = (
        {name: tables[name][offset::2] for name in ("ratings", "movies")}
        for offset in (0, 1)
    )
    etl_full_load(
        spark,
        write_input_tables(tmp_path / "first", **tables | first_batch),
        tmp_path / "store",
    )
    daily_refresh(
        spark,
        write_input_tables(tmp_path / "second", **second_batch),
        tmp_path / "store",
    )
    store = Store(spark, tmp_path / "store")
    facts_df = resolve_facts(*map(store.table, ("ratings", "users", "movies")))
    assert rows_of(
        facts_df, "user_id", "movie_id", "rating", "rated_at"
    ) == loadable_ratings(odd_dir)
    assert store.table("ratings").count() == facts_df.count()
    assert_same_rows(
        store.table("clean_ratings"), expected_result("clean_ratings", odd_dir)
    )
    assert_same_rows(
        loading.normalize_genres(spark, store.root),
        expected_result("normalize_genres", odd_dir),
    )
    assert rows_of(store.table("users"), "user_id") == rows_of(
        expected_result("user_features", odd_dir), "user_id"
    )

    assert_same_rows(
        store.table("genre_statistics"), expected_result("genre_statistics", odd_dir)
    )
    summary_df = store.table("refresh_summary")
    assert_same_rows(
        summary_df, expected_result("etl_full_load", odd_dir).select(summary_df.columns)
    )
    assert_same_rows(
        store.table("quality_report"),
        quality_report(*map(store.table, ("rating_lines", "movie_lines"))),
    )


def test_small_refresh_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    history = [(user, user, 1, 4.0, 100) for user in range(200)] + [
        (200, 7, 2, 3.0, YEAR_2025 + 60)
    ]
    etl_full_load(
        spark,
        write_input_tables(tmp_path / "first", ratings=history, movies=MOVIES),
        tmp_path / "store",
    )
    buckets_read = []
    original_load = DataFrameReader.load

    def load_spy(reader, paths, *args, **options):
        buckets_read.extend(Path(path).parts[-3::2] for path in paths)
        return original_load(reader, paths, *args, **options)

    old_paths = Store(spark, tmp_path / "store").live_paths()
    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    batch_dir = write_input_tables(tmp_path / "second", ratings=[(300, 7, 1, 1.0, 200)])
    daily_refresh(
        spark, batch_dir, tmp_path / "store", datetime(2025, 1, 2, tzinfo=UTC)
    )
    assert (
        len(
            {
                bucket
                for table, bucket in buckets_read
                if table in ("rating_lines", "clean_ratings")
            }
        )
        == 1
    )

    store = Store(spark, tmp_path / "store")
    assert all(
        len(set(store.paths(name)) - old_paths) == 1
        for name in ("rating_lines", "clean_ratings", "ratings")
    )
    assert rows_of(
        store.table("clean_ratings").filter("user_id = 7"), "movie_id", "rating"
    ) == [(1, 1.0), (2, 3.0)]
    assert store.table("refresh_summary").first().n_ratings == 201
    assert (
        store.table("quality_report")
        .filter("dataset = 'ratings'")
        .first()
        .future_removed
        == 0
    )


def test_refresh_write_volume_is_independent_of_store_size(spark, tmp_path):
    updates = [
        (10**6 + user, user, 1, 4.5 if user % 10 else None, 200) for user in range(100)
    ]
    batch_dir = write_input_tables(tmp_path / "delivery", ratings=updates)
    bytes_written = []
    for n_users in (2_000, 200_000):
        history = [
            (user, user, 1, 4.0, user + YEAR_2025 * (user % 50 == 49))
            for user in range(n_users)
        ]
        store_dir = tmp_path / f"store-{n_users}"
        etl_full_load(
            spark,
            write_input_tables(tmp_path / str(n_users), ratings=history, movies=MOVIES),
            store_dir,
        )
        initial_bytes = folder_bytes(store_dir)
        daily_refresh(spark, batch_dir, store_dir)
        bytes_written.append(folder_bytes(store_dir) - initial_bytes)
    assert (
        bytes_written[1] == pytest.approx(bytes_written[0], rel=0.05)
        and bytes_written[1] < 0.02 * initial_bytes
    )

    uncompacted_store = Store(spark, store_dir)
    assert ("clean_ratings", 2) in rows_of(compact_store(spark, store_dir))
    for store in (uncompacted_store, Store(spark, store_dir)):
        assert rows_of(store.table("clean_ratings").groupBy("rating").count()) == [
            (4.5, 90),
            (4.0, 196_000 - 98),
        ]
        assert store.table("early_lines").count() == 4000 - 2


def test_single_table_loads_preserve_surrogate_keys_after_refresh(spark, tmp_path):
    movies = [(20, "Twenty", "Western")]
    ratings = [(1, 5, 20, 4.0, 100)]
    initial_dir = write_input_tables(tmp_path / "first", movies=movies, ratings=ratings)
    batch = {"movies": [(10, "Ten", "Action")], "ratings": [(2, 2, 10, 3.0, 100)]}
    full_dir = write_input_tables(
        tmp_path / "all",
        movies=movies + batch["movies"],
        ratings=ratings + batch["ratings"],
    )
    etl_full_load(spark, initial_dir, tmp_path / "store")
    daily_refresh(
        spark, write_input_tables(tmp_path / "second", **batch), tmp_path / "store"
    )
    refreshed_tables = read_star_tables(spark, tmp_path / "store")

    loads = [
        (loading.load_genre_bridge, full_dir),
        (loading.load_genre_bridge, initial_dir),
    ]
    for load, data_dir in [*loads, (loading.load_rating_facts, full_dir)]:
        load(spark, data_dir, tmp_path / "store")
        assert read_star_tables(spark, tmp_path / "store") == refreshed_tables


def test_refresh_requires_loaded_store_and_line_no_column(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInputError):
        daily_refresh(spark, odd_dir, tmp_path / "store")
    (tmp_path / "ratings.csv").write_text("user_id,movie_id,rating,ts_epoch\n1,1,4,5\n")
    with pytest.raises(MissingColumnsError, match="line_no"):
        daily_refresh(spark, tmp_path, tmp_path / "store")
    assert [
        run["status"] for run in read_run_records(tmp_path / "store", "daily_refresh")
    ] == ["failed", "failed"]
