from reelwright.plans.statistics import genre_pattern_statistics
from tests.support import write_input_tables, rows_of

MOVIES = [
    (1, "A", "Musical"),
    (2, "B", "Music|Musical"),
    (3, "C", "Music"),
    (4, "D", "C++ (é$)|Drama"),
    (5, "E", "C"),
]
RATINGS = [(1, 1, 1, 1.0, 9), (2, 1, 2, 4.0, 9), (3, 2, 2, 4.0, 9)]


def get_pattern_stats(spark, folder, patterns, n_commonest=0) -> dict:
    # Override the default alias, which maps 'Music' to 'Musical'.
    data_dir = write_input_tables(
        folder, movies=MOVIES, ratings=RATINGS, genre_aliases=[("music", "Music")]
    )
    rows = rows_of(genre_pattern_statistics(spark, data_dir, patterns, n_commonest))
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def test_substrings_match_only_in_contains_mode_and_movies_count_once(spark, tmp_path):
    stats = get_pattern_stats(
        spark, tmp_path, ["Music", "Music", "music", "Music.Musical", "Mus|Drama"]
    )
    assert stats["Music", "whole"] == (["Music"], 2, 2, 4.0)
    assert stats["Music", "contains"] == (["Music", "Musical"], 3, 3, 3.0)
    assert (
        stats["music", "contains"]
        == stats["Music.Musical", "contains"]
        == ([], 0, 0, None)
    )
    assert stats["Mus|Drama", "whole"] == (["Drama"], 1, 0, None)


def test_most_common_genres_are_regex_escaped(spark, tmp_path):
    stats = get_pattern_stats(spark, tmp_path, ["Music"], n_commonest=4)
    assert {pattern for pattern, _ in stats} == {"Music", "Musical", "C", "C++ (é$)"}
    assert (
        stats["C++ (é$)", "whole"]
        == stats["C++ (é$)", "contains"]
        == (["C++ (é$)"], 1, 0, None)
    )


def test_empty_pattern_list_returns_no_rows(spark, tmp_path):
    assert get_pattern_stats(spark, tmp_path, []) == {}
