from datetime import UTC, datetime

import pytest

from reelwright.errors import QualityGateError
from reelwright.operators import cleaning, enrichment, genres, quality
from reelwright.plans import loading
from tests.odd_tables import FETCHED_AT, YEAR_2025
from tests.support import write_input_tables, make_df, rows_of, run_sql

LINES = [
    (1, 1, 1, 4.0, 900),
    (2, 1, 1, 2.25, 100),
    (3, 2, 1, 3.0, 100),
    (4, 2, 1, 6.0, 200),
    (5, 3, 1, float("nan"), 100),
    (6, None, None, 3.0, 100),
    (7, 4, 2**40, 0.5, YEAR_2025),
    (8, 5, 1, 5.0, YEAR_2025 + 1),
]


def test_deduplication_uses_last_line_even_if_older_or_invalid(spark):
    assert rows_of(cleaning.clean_ratings(make_df(spark, "ratings", LINES))) == [
        (1, 1, 2.25, datetime.fromtimestamp(100, UTC), 2),
        (4, 2**40, 0.5, datetime(2025, 1, 1, tzinfo=UTC), 7),
    ]


def test_quality_report_counts_each_step_and_low_retention_fails_gate(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, ratings=LINES, movies=[(1, "A (2000)", None), (2, " ", None)]
    )
    report_df = loading.data_quality_report(spark, data_dir)
    columns = (
        "dataset",
        "retention",
        "duplicates_removed",
        "invalid_removed",
        "missing_cells",
        "future_removed",
    )
    assert rows_of(report_df, *columns)[1:] == [
        ("overall", 0.3, None, None, None, None),
        ("ratings", 0.25, 2, 2, 2, 1),
    ]
    with pytest.raises(QualityGateError, match="0.3"):
        quality.require_quality(report_df)


def test_as_of_time_is_read_from_session_config(spark, tmp_path, configure):
    configure({"spark.reelwright.asOf": "2026-01-01"})
    assert rows_of(
        loading.clean_ratings(spark, write_input_tables(tmp_path, ratings=LINES)),
        "user_id",
    ) == [(1,), (4,), (5,)]


def test_release_year_is_parsed_only_from_title_suffix(spark):
    titles = ["Dawn (1995) ", "(2001) Dusk", "Twice (1990) (2040)", "", None]
    movies_df = make_df(
        spark, "movies", [(index, title, "A| |A") for index, title in enumerate(titles)]
    )
    columns = ("movie_id", "clean_title", "release_year", "genre_count", "year_suspect")
    assert rows_of(cleaning.clean_movies(movies_df), *columns) == [
        (0, "Dawn", 1995, 2, False),
        (1, "(2001) Dusk", None, 2, False),
        (2, "Twice (1990)", 2040, 2, True),
    ]


def test_normalize_genres_maps_aliases_once_and_deduplicates_in_order(spark):
    texts = ["Action|SCI-FI| scifi |suspense", "kids|fairy tale||Odd", None]
    movies_df = cleaning.clean_movies(
        make_df(
            spark, "movies", [(index, "T", text) for index, text in enumerate(texts)]
        )
    )
    aliases_df = make_df(
        spark,
        "genre_aliases",
        [("kids", "Family"), ("fairy tale", "kids"), ("action", None)],
    )
    assert rows_of(
        genres.normalize_genres(movies_df, aliases_df), "movie_id", "genres_list"
    ) == [
        (0, ["Action", "Science Fiction", "Thriller"]),
        (1, ["Family", "kids", "", "Odd"]),
        (2, ["Unknown"]),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    fetches_df = make_df(
        spark, "movie_details", [(1, FETCHED_AT, 200, '{"runtime": 1, "runtime": 2}')]
    )
    assert rows_of(enrichment.get_latest_documents(fetches_df), "runtime") == [(2,)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_overview_is_close_to_exact_statistics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    overview = loading.approx_dataset_overview(spark, data_dir).first()
    query = f"""
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id)),
            avg((ts_epoch < {overview.cut_epoch})::INTEGER), avg((ts_epoch <= {overview.cut_epoch})::INTEGER)
        FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""
    ((n_rows, *distinct_counts, fraction_before, fraction_at_or_before),) = rows_of(
        run_sql(query, data_dir)
    )
    assert overview.n_rows == n_rows
    assert list(overview[1:4]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert fraction_before <= 0.801 and fraction_at_or_before >= 0.799


def test_approx_overview_handles_empty_input(spark, empty_dir):
    assert rows_of(loading.approx_dataset_overview(spark, empty_dir)) == [
        (0, 0, 0, 0, None, None)
    ]
