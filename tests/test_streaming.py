import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reelwright.sources.store import Store
from reelwright.sources.tables import stream_table
from reelwright.streaming.documents import stream_enrichment
from reelwright.streaming.ratings import (
    merge_popularity,
    stream_movie_popularity,
    stream_ratings_upsert,
)
from reelwright.streaming.sink import merge_stream
from tests.odd_tables import FETCHED_AT, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    write_input_tables,
    expected_result,
    folder_bytes,
    rows_of,
    write_rows,
)


def write_stream_files(source_dir, table: str, *batches: list[tuple]) -> str:
    for rows in batches:
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*.parquet')))}.parquet",
            table,
            rows,
        )
    return str(source_dir)


def test_streamed_ratings_match_batch_result_after_restart(spark, odd_dir, tmp_path):
    rows = make_edge_case_tables()["ratings"]
    for batches in ([rows[::3], rows[1::3]], [rows[2::3] + rows[:50]]):
        result_df = stream_ratings_upsert(
            spark,
            write_stream_files(tmp_path / "in", "ratings", *batches),
            tmp_path / "out",
            1,
        )
    assert_same_rows(result_df, expected_result("clean_ratings", odd_dir))


def test_small_upsert_into_large_table_has_low_write_amplification(spark, tmp_path):
    output_sizes = []
    for first_line, n_users in [(0, 100_000), (10**6, 100)]:
        rows = [(first_line + user, user, 1, 4.0, user) for user in range(n_users)]
        result_df = stream_ratings_upsert(
            spark,
            write_stream_files(tmp_path / "in", "ratings", rows),
            tmp_path / "out",
        )
        output_sizes.append(folder_bytes(tmp_path / "out"))
    assert output_sizes[1] < 1.03 * output_sizes[0]
    assert result_df.selectExpr("count(*)", "count_if(line_no >= 1000000)").first() == (
        100_000,
        100,
    )


def test_late_record_does_not_restore_deleted_rating(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        stream_movie_popularity(spark, tmp_path / "in", tmp_path / "out").count() == 0
    )
    for line_no, rating, expected in [
        (5, 4.0, [(1, 1, 4.0, None)]),
        (7, 0.0, []),
        (6, 3.0, []),
    ]:
        source_dir = write_stream_files(
            tmp_path / "in", "ratings", [(line_no, 1, 1, rating, 9)]
        )
        assert (
            rows_of(stream_movie_popularity(spark, source_dir, tmp_path / "out"))
            == expected
        )


def test_batch_replay_after_crash_is_idempotent(spark, odd_dir, tmp_path):
    rows = make_edge_case_tables()["ratings"]
    source_dir = write_stream_files(tmp_path / "in", "ratings", rows[::2], rows[1::2])

    def publish_then_crash(release, batch_df):
        with release.store.release() as inner_release:
            merge_popularity(inner_release, batch_df)
        raise RuntimeError("stopped before the progress was recorded")

    stream = stream_table(spark, source_dir, "ratings", 1)
    with pytest.raises(StreamingQueryException):
        merge_stream(
            stream, Store(spark, tmp_path / "out"), publish_then_crash
        ).awaitTermination()
    assert "movie_popularity" in Store(spark, tmp_path / "out")

    means = rows_of(expected_result("movie_means", odd_dir))
    expected = [
        (movie, n, mean, mean * math.log(1 + n) if n >= 50 else None)
        for movie, n, mean in means
    ]
    assert_same_rows(
        stream_movie_popularity(spark, source_dir, tmp_path / "out", 1), expected
    )


def test_streamed_documents_match_batch_result(spark, odd_dir, tmp_path):
    responses = make_edge_case_tables()["movie_details"]
    source_dir = write_stream_files(
        tmp_path / "in", "movie_details", responses[30:], responses[:40]
    )
    result_df = stream_enrichment(spark, odd_dir, source_dir, files_per_batch=1).drop(
        "fetched_at"
    )
    assert_same_rows(
        result_df, expected_result("enrich_movies", odd_dir).select(result_df.columns)
    )


def test_newer_invalid_document_deletes_movie_and_late_data_does_not_restore_it(
    spark, tmp_path
):
    static_dir = write_input_tables(
        tmp_path / "static", movies=[(1, "A", None)], search_hits=[(1, 1, 7, "A")]
    )
    steps = [
        (0, '{"overview": "first"}', [("first",)]),
        (2, '{"genres": [{}]}', []),
        (1, '{"overview": "late"}', []),
    ]
    for days, payload, expected in steps:
        source_dir = write_stream_files(
            tmp_path / "in",
            "movie_details",
            [(7, FETCHED_AT + timedelta(days), 200, payload)],
        )
        assert (
            rows_of(
                stream_enrichment(spark, static_dir, source_dir, tmp_path / "out"),
                "overview",
            )
            == expected
        )
