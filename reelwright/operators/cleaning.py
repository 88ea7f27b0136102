"""Clean raw ratings and movies."""

from datetime import datetime

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.functions.text import strip
from reelwright.settings import AS_OF, MAX_RATING, MIN_RATING

PAIR = ["user_id", "movie_id"]

# Placeholder that catalogues use for a movie without genres.
NO_GENRES = "(no genres listed)"
# Plausible release years range from the oldest surviving film to a few years in the future.
FIRST_FILM_YEAR = 1888
YEARS_AHEAD = 5

_TRAILING_YEAR_PATTERN = literal(r"\(([0-9]{4})\)\z")


def drop_missing_ids(ratings: DataFrame) -> DataFrame:
    """Drop records with a null ``user_id`` or ``movie_id``."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest record by ``line_no`` for each user-movie pair, whether or not it is valid.

    Uses an aggregate instead of a window so that each task shuffles one row per pair, regardless of duplicates.
    """
    return ratings.groupBy(*PAIR).agg(
        *to_aliased_columns(
            line_no="max(line_no)",
            rating="max_by(rating, line_no)",
            ts_epoch="max_by(ts_epoch, line_no)",
        )
    )


def rejection_reason(as_of: datetime) -> str:
    """Return a SQL expression for a rating's first failed check: 'invalid', 'missing' or 'future'; null if valid."""
    return f"""CASE
        WHEN NOT coalesce(rating BETWEEN {MIN_RATING}D AND {MAX_RATING}D, false) THEN 'invalid'
        WHEN user_id IS NULL OR movie_id IS NULL OR ts_epoch IS NULL THEN 'missing'
        WHEN ts_epoch > unix_seconds({literal(as_of)}) THEN 'future'
    END"""


def flag_invalid_ratings(ratings: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Convert ratings to the cleaned schema, setting ``is_deleted`` on records that fail validation."""
    is_valid = f"{rejection_reason(as_of)} IS NULL"
    return ratings.selectExpr(
        *PAIR,
        "rating",
        f"if({is_valid}, timestamp_seconds(ts_epoch), NULL) AS rated_at",
        "line_no",
        f"NOT ({is_valid}) AS is_deleted",
    )


def valid_ratings(ratings: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Return complete records with an in-range rating and a timestamp no later than ``as_of``."""
    return (
        flag_invalid_ratings(ratings, as_of).filter("NOT is_deleted").drop("is_deleted")
    )


def clean_ratings(ratings: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Return the latest rating for each user-movie pair, dropping the pair if its latest record is invalid."""
    return valid_ratings(deduplicate_ratings(drop_missing_ids(ratings)), as_of)


def clean_movies(movies: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Drop untitled movies and derive year, clean title and genre count. Implausible years are flagged, not dropped."""
    titled_movies = movies.selectExpr(
        "movie_id",
        "title",
        f"{strip('title')} AS trimmed",
        f"coalesce(genres, '{NO_GENRES}') AS genres",
    ).filter("trimmed != ''")
    year_expr = f"try_cast(regexp_extract(trimmed, {_TRAILING_YEAR_PATTERN}, 1) AS int)"
    clean_title_expr = strip(f"regexp_replace(trimmed, {_TRAILING_YEAR_PATTERN}, '')")
    is_genre = f"{strip('part')} != '' AND part != '{NO_GENRES}'"
    return titled_movies.selectExpr(
        "movie_id",
        "title",
        f"{clean_title_expr} AS clean_title",
        f"{year_expr} AS release_year",
        "genres",
        f"size(filter(split(genres, '[|]'), part -> {is_genre})) AS genre_count",
        f"({year_expr} NOT BETWEEN {FIRST_FILM_YEAR} AND {as_of.year + YEARS_AHEAD}) IS TRUE AS year_suspect",
    )
