"""Find movies by matching regular expressions against their genre names.

Patterns are evaluated once per distinct genre, and the matches are joined back to the movies. Matching cost therefore
scales with the number of genres rather than the catalogue size, and no match can span two genres of a movie.
"""

import re
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.operators.exploration import POOLED_RATINGS
from reelwright.operators.frames import constant_rows
from reelwright.operators.genres import genre_links
from reelwright.runtime.scratch import materialize

# Regex template per mode: full match or substring match. (?d) makes line feed the only line terminator.
MATCH_MODES = {"whole": r"(?d)\A(?:{})\z", "contains": "(?d){}"}

_PATTERN_KEY = ["pattern", "mode"]


def build_patterns(regexes: Iterable[str], names: Iterable[str] = ()) -> dict[str, str]:
    """Map display labels to patterns. ``regexes`` are used as is, and ``names`` are escaped to match literally."""
    return {name: re.escape(name) for name in names} | {
        regex: regex for regex in regexes
    }


def most_common_genres(genres: DataFrame, n: int) -> list[str]:
    """Return the ``n`` non-empty genre names with the most movies, breaking ties in code point order."""
    counts = genre_links(genres).filter("genre != ''").groupBy("genre").count()
    return [
        row.genre
        for row in counts.orderBy(counts["count"].desc(), "genre").limit(n).collect()
    ]


def matching_names(genres: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per matching ``genre``, ``pattern`` and ``mode``. Matching is case-sensitive."""
    match_exprs = [
        f"if(genre RLIKE {literal(template.format(regex))}, {literal(dict(zip(_PATTERN_KEY, (label, mode))))}, NULL)"
        for (label, regex), (mode, template) in product(
            patterns.items(), MATCH_MODES.items()
        )
    ]
    matches = f"array_compact(CAST(array({', '.join(match_exprs)}) AS array<struct<pattern: string, mode: string>>))"
    return (
        genre_links(genres)
        .select("genre")
        .distinct()
        .selectExpr("genre", f"inline({matches})")
    )


def matching_movies(genres: DataFrame, matches: DataFrame) -> DataFrame:
    """Join the output of ``matching_names`` to movies, returning distinct pattern, mode and ``movie_id`` rows."""
    return (
        genre_links(genres)
        .join(matches, "genre")
        .select(*_PATTERN_KEY, "movie_id")
        .distinct()
    )


def pattern_statistics(
    totals: DataFrame, genres: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Return sorted ``matched_genres``, movie counts and pooled ratings for every pattern and mode, matched or not."""
    matches = materialize(matching_names(genres, patterns))
    genre_lists = matches.groupBy(*_PATTERN_KEY).agg(
        *to_aliased_columns(matched="sort_array(collect_list(genre))")
    )
    with_ratings = matching_movies(genres, matches).join(totals, "movie_id", "left")
    rating_stats = with_ratings.groupBy(*_PATTERN_KEY).agg(
        *to_aliased_columns(n_movies="count(*)", **POOLED_RATINGS)
    )
    all_keys = constant_rows(
        genres.sparkSession,
        product(patterns, MATCH_MODES),
        dict.fromkeys(_PATTERN_KEY, "string"),
    )
    return (
        all_keys.join(
            genre_lists.join(rating_stats, _PATTERN_KEY), _PATTERN_KEY, "left"
        )
        .fillna(0, ["n_movies", "n_ratings"])
        .selectExpr(
            *_PATTERN_KEY,
            "coalesce(matched, array()) AS matched_genres",
            "n_movies",
            *POOLED_RATINGS,
        )
    )
