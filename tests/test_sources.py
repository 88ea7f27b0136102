import csv
import random
from unittest.mock import Mock

import pytest

from reelwright.errors import MissingColumnsError, MissingInputError, ReelwrightError
from reelwright.sources import csv_records
from reelwright.sources.csv_files import write_csv
from reelwright.sources.tables import read_delivery, read_table
from tests.support import assert_same_rows, write_input_tables, make_df, rows_of


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic tags built from random sequences of CSV special characters.
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "😀",
        "\u00a0",
        "null",
        "'",
    ]
    tags = [
        (index, 2**63 - 1, "".join(rng.choices(tokens, k=rng.randint(1, 6))), -index)
        for index in range(3000)
    ]
    tags += [(None, None, None, None), (1, 1, "long " * 100_000, 1)]
    write_csv(make_df(spark, "movie_tags", tags), f"{tmp_path}/movie_tags.csv")
    assert_same_rows(read_table(spark, tmp_path, "movie_tags"), tags)


def test_large_csv_without_multiline_fields_is_read_in_parallel(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    movies = [
        (movie_id, f'The "{movie_id}", part 2', "A|B" if movie_id % 2 else None)
        for movie_id in range(1000)
    ]
    write_csv(make_df(spark, "movies", movies).coalesce(1), f"{tmp_path}/movies.csv")
    movies_df = read_table(spark, tmp_path, "movies")
    assert rows_of(movies_df) == movies
    assert movies_df.selectExpr("spark_partition_id()").distinct().count() > 4


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_csv_with_multiline_fields_is_read_in_parallel(
    spark, tmp_path, configure, monkeypatch, ending
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    # Synthetic tags built from random sequences of CSV special characters.
    rng = random.Random(2)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "#",
        "a",
        "é",
        "😀",
        "\uffff",
        "\ufffe",
        "1,2,x,3",
    ]
    tags = [
        (index, 1, "".join(rng.choices(tokens, k=rng.randint(1, 8))), -index)
        for index in range(2000)
    ]
    # One field spans entire splits with lines that look like records, and another contains the header.
    header = ["userId", "movieId", "tag", "timestamp"]
    tags[700:700] = [
        (1, 1, "7,8,tag,9\n" * 1500, 1),
        (2, 2, f"\n{','.join(header)}\n", 2),
        (None,) * 4,
    ] * 2
    (table_dir := tmp_path / "movie_tags.csv").mkdir()
    for name, rows in [("a.csv", tags[:1500]), ("b.csv", tags[1500:]), ("c.csv", [])]:
        with open(table_dir / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=ending).writerows([header, *rows])

    monkeypatch.setattr(
        csv_records,
        "materialize",
        materialize_spy := Mock(wraps=csv_records.materialize),
    )
    assert_same_rows(read_table(spark, tmp_path, "movie_tags"), tags)
    splits = materialize_spy.call_args.args[0]
    assert splits.count() > 15 and splits.filter("begins_within").count() > 5


def test_unescaped_quotes_and_blank_lines_parse_with_and_without_splits(
    spark, tmp_path, configure
):
    lines = (
        '1,The 12" single,A\n\n2,"Two\n\n""lines""","B\nC"\n3,5" by 7",\n4,"\n",D"\n'
    )
    movies = [
        (1, 'The 12" single', "A"),
        (2, 'Two\n\n"lines"', "B\nC"),
        (3, '5" by 7"', None),
        (4, "\n", 'D"'),
    ]
    (tmp_path / "movies.csv").write_text(
        "\nmovie_id,title,genres\n" + (lines * 12).rstrip()
    )
    assert_same_rows(read_table(spark, tmp_path, "movies"), movies * 12)
    configure(
        {
            "spark.sql.files.minPartitionNum": "40",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(read_table(spark, tmp_path, "movies"), movies * 12)


@pytest.mark.parametrize(
    ("second_file", "error", "message"),
    [
        (
            'movie_id,title,genres\n1,"never closed,A\n2,B,C\n',
            ReelwrightError,
            "b.csv ends within a quoted field",
        ),
        ("movie_id,genres,title\n1,A,B\n", Exception, "does not have the header"),
        ('movie_id,title,genres\nseven,"A\nB",C\n', Exception, "MALFORMED"),
    ],
)
def test_split_read_raises_on_malformed_files(
    spark, tmp_path, configure, second_file, error, message
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    (table_dir := tmp_path / "movies.csv").mkdir()
    (table_dir / "a.csv").write_text("movie_id,title,genres\n" + '1,"A\nB",C\n' * 600)
    # The malformed content is synthetic.
    (table_dir / "b.csv").write_text(second_file)
    with pytest.raises(error, match=message):
        read_table(spark, tmp_path, "movies").collect()


def test_nan_and_empty_strings_become_null(spark, tmp_path):
    write_csv(
        make_df(spark, "ratings", [(1, 2, 3, float("nan"), 4)]),
        f"{tmp_path}/ratings.csv",
    )
    write_csv(make_df(spark, "movies", [(3, "", " ")]), f"{tmp_path}/movies.csv")
    assert rows_of(read_delivery(spark, tmp_path)) == [
        ("movies", None, None, 3, None, None, None, " ", None),
        ("ratings", 1, 2, 3, None, 4, None, None, None),
    ]


def test_csv_round_trip_preserves_array_columns(spark, tmp_path):
    movie = (1, "A", "B", ["it's", 'a "b"\n'], [], ["é\\"], 2000, 1.5, 90, "['c']")
    write_csv(make_df(spark, "new_movies", [movie]), f"{tmp_path}/new_movies.csv")
    assert rows_of(read_table(spark, tmp_path, "new_movies")) == [movie]


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        b'genres,extra,movieId,title\r\nDrama,x,7,"A, ""B"""\r\n'
    )
    assert rows_of(read_table(spark, tmp_path, "movies")) == [(7, 'A, "B"', "Drama")]


def test_ratings_without_line_numbers_are_numbered_in_file_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (table_dir := tmp_path / "ratings.csv").mkdir()
    for name, users in [("a.csv", range(1, 400)), ("b.csv", range(400, 1000))]:
        (table_dir / name).write_text(
            "userId,movieId,rating,timestamp\n"
            + "".join(f"{user},1,4,5\n" for user in users)
        )
    assert rows_of(read_table(spark, tmp_path, "ratings")) == [
        (user, user, 1, 4.0, 5) for user in range(1, 1000)
    ]


def test_read_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movie_id,title,genres\nseven,A,B\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_table(spark, tmp_path, "movies").collect()


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movie_id,name\n1,A\n")
    spark.range(1).toDF("line_no").write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(MissingColumnsError, match="genres, title"):
        read_table(spark, tmp_path, "movies")
    with pytest.raises(
        MissingColumnsError, match="movie_id, rating, ts_epoch, user_id"
    ):
        read_table(spark, tmp_path, "ratings")


def test_tags_are_optional_and_movies_are_required(spark, tmp_path):
    with pytest.raises(MissingInputError, match="movies.csv"):
        read_delivery(spark, write_input_tables(tmp_path, ratings=[(1, 1, 1, 4.0, 1)]))
    assert (
        read_delivery(
            spark, write_input_tables(tmp_path, movies=[(1, "A", None)])
        ).count()
        == 2
    )


def test_reads_genre_aliases_from_json_object(spark, tmp_path):
    (tmp_path / "genre_aliases.json").write_text(
        '{\n  "biopic": "Biography",\n  "kids": "Family"\n}\n'
    )
    assert rows_of(read_table(spark, tmp_path, "genre_aliases")) == [
        ("biopic", "Biography"),
        ("kids", "Family"),
    ]
