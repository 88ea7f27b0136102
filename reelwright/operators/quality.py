"""Data profiling and quality checks for raw input tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reelwright.errors import QualityGateError
from reelwright.functions.columns import to_aliased_columns
from reelwright.functions.numbers import round_half_even, percent, ratio
from reelwright.functions.text import strip
from reelwright.operators.cleaning import (
    FIRST_FILM_YEAR,
    NO_GENRES,
    clean_movies,
    drop_missing_ids,
    deduplicate_ratings,
    rejection_reason,
)
from reelwright.operators.frames import union_tables, with_totals
from reelwright.runtime.scratch import materialize
from reelwright.settings import AS_OF, MAX_RATING, MIN_RATING

# Minimum fraction of rows that must remain after cleaning.
MIN_RETENTION = 0.8
# The integrity checks are stricter about future years than cleaning is.
ANNOUNCED_YEARS_AHEAD = 2

# 2^14 HyperLogLog registers give a standard error of 0.8% and use 16 KiB per task.
_SKETCH_PRECISION = 14


def dataset_info(ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return a single-row profile of the raw data: row counts, distinct counts and rating statistics."""
    rating_expr = "nanvl(rating, NULL)"
    genres = movies.selectExpr("explode(split(genres, '[|]')) AS part")
    return with_totals(
        ratings.selectExpr(
            "count(*) AS total_ratings",
            "count(DISTINCT user_id) AS unique_users",
            "count(DISTINCT movie_id) AS unique_movies_rated",
            f"min({rating_expr}) AS min_rating",
            f"max({rating_expr}) AS max_rating",
            f"{round_half_even(f'avg({rating_expr})', 2)} AS avg_rating",
        ),
        movies.selectExpr("count(*) AS total_movies"),
        genres.selectExpr(
            f"count(DISTINCT nullif({strip('part')}, '')) AS unique_genres"
        ),
        tags.selectExpr(
            "count(*) AS total_tags", "count(DISTINCT tag_text) AS unique_tags"
        ),
    )


def approximate_overview(ratings: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Estimate distinct counts, sparsity and the ``train_share`` cutoff time with sketches in a single scan."""

    def approx_distinct(key: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({key}, {_SKETCH_PRECISION}))"

    estimates = drop_missing_ids(ratings).selectExpr(
        "count(*) AS n_rows",
        f"{approx_distinct('user_id')} AS approx_users",
        f"{approx_distinct('movie_id')} AS approx_movies",
        f"{approx_distinct('xxhash64(user_id, movie_id)')} AS approx_pairs",
        f"approx_percentile(ts_epoch, {train_share}D, 10000) AS cut_epoch",
    )
    density = ratio("approx_pairs", "double(approx_users) * approx_movies")
    return estimates.selectExpr(
        "* EXCEPT (cut_epoch)", f"1 - {density} AS sparsity", "cut_epoch"
    )


def value_ranges(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's value count and its min and max as strings, ignoring nulls and NaNs."""
    value_exprs = {column: f"if(isnan({column}), NULL, {column})" for column in columns}
    range_exprs = [
        f"struct('{column}' AS column_name, count({value}) AS n_values, "
        f"string(min({value})) AS lowest, string(max({value})) AS highest)"
        for column, value in value_exprs.items()
    ]
    return df.selectExpr(f"array({', '.join(range_exprs)}) AS ranges").selectExpr(
        f"'{table_name}' AS table_name", "inline(ranges)"
    )


def quality_report(
    ratings: DataFrame,
    movies: DataFrame,
    as_of: datetime = AS_OF,
    precomputed_counts: DataFrame | None = None,
) -> DataFrame:
    """Report the rows removed by cleaning and the retention check for ratings, movies and 'overall'.

    If the ``line_tally`` of the rows with both IDs is available, pass it as ``precomputed_counts``
    to avoid deduplicating those rows again.
    """
    if precomputed_counts is None:
        counts = line_tally(deduplicate_ratings(ratings), as_of)
    else:
        null_id_ratings = deduplicate_ratings(
            ratings.filter("user_id IS NULL OR movie_id IS NULL")
        )
        counts = _sum_counts(precomputed_counts, line_tally(null_id_ratings, as_of))
    return _build_report(
        with_totals(counts, ratings.selectExpr("count(*) AS original_count")),
        movies,
        as_of,
    )


def quality_report_from_counts(
    counts: DataFrame, movies: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the ``quality_report`` for duplicate-free ratings from their ``line_tally`` alone."""
    return _build_report(
        counts.selectExpr("*", "n_pairs AS original_count"), movies, as_of
    )


def line_tally(ratings: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single row of rating counts by cleaning outcome. The counts are additive."""
    null_count_expr = (
        "int(user_id IS NULL) + int(movie_id IS NULL) + int(ts_epoch IS NULL)"
    )
    return ratings.selectExpr("*", f"{rejection_reason(as_of)} AS reason").selectExpr(
        "count(*) AS n_pairs",
        "count_if(reason IS NULL) AS final_count",
        "count_if(reason = 'invalid') AS invalid_removed",
        f"coalesce(sum({null_count_expr}) FILTER (WHERE reason = 'missing'), 0) AS missing_cells",
        "count_if(reason = 'future') AS future_removed",
    )


def update_rating_counts(
    counts: DataFrame, upserts: DataFrame, as_of: datetime, previous_as_of: datetime
) -> DataFrame:
    """Update a ``line_tally`` by adding each upserted row and subtracting the row it ``replaces``, if any."""
    replaced_counts = line_tally(
        upserts.filter("replaces IS NOT NULL").select("replaces.*"), previous_as_of
    )
    negated_counts = replaced_counts.selectExpr(
        *(f"-{name} AS {name}" for name in counts.columns)
    )
    return _sum_counts(counts, line_tally(upserts, as_of), negated_counts)


def require_quality(report: DataFrame) -> None:
    """Raise ``QualityGateError`` unless the 'overall' row of a ``quality_report`` passed."""
    overall = report.filter("dataset = 'overall'").first()
    if not overall.passed:
        raise QualityGateError(
            f"retention is {overall.retention}, but at least {MIN_RETENTION} is required"
        )


def integrity_checks(
    ratings: DataFrame, movies: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Count missing values, duplicate keys, out-of-range values and unmatched keys, per table and check."""
    is_rating_missing = "(rating IS NULL OR isnan(rating))"
    row_checks = {
        f"missing_{column}": f"{column} IS NULL" for column in ratings.columns
    } | {
        "missing_rating": is_rating_missing,
        "rating_range": f"NOT {is_rating_missing} AND rating NOT BETWEEN {MIN_RATING}D AND {MAX_RATING}D",
    }
    # Pre-aggregate ratings to one row per movie to avoid hot keys in the catalogue joins.
    per_movie_counts = materialize(
        ratings.groupBy("movie_id").agg(
            *to_aliased_columns(
                n_lines="count(*)",
                n_keys="count(DISTINCT user_id) + max(int(user_id IS NULL))",
            ),
            *to_aliased_columns(
                **{
                    check: f"count_if({predicate})"
                    for check, predicate in row_checks.items()
                }
            ),
        )
    )
    catalogue_ids = movies.selectExpr("movie_id", "true AS is_listed").distinct()
    rating_check_exprs = {check: f"sum({check})" for check in row_checks} | {
        "duplicate_key": "sum(n_lines - n_keys)",
        "orphan_movie": "sum(n_lines) FILTER (WHERE movie_id IS NOT NULL AND is_listed IS NULL)",
    }
    invalid_year_counts = clean_movies(movies, as_of).selectExpr(
        f"count_if(release_year < {FIRST_FILM_YEAR}) AS n_old",
        f"count_if(release_year > {as_of.year + ANNOUNCED_YEARS_AHEAD}) AS n_future",
    )
    movie_check_exprs = {
        f"missing_{column}": f"count_if({column} IS NULL)" for column in movies.columns
    } | {
        "duplicate_key": "count(*) - count(DISTINCT struct(movie_id))",
        "year_old": "max(n_old)",
        "year_future": "max(n_future)",
        "unrated": "count_if(n_lines IS NULL)",
    }
    rated_movies = per_movie_counts.join(catalogue_ids, "movie_id", "left")
    catalogue = with_totals(
        movies.join(per_movie_counts.select("movie_id", "n_lines"), "movie_id", "left"),
        invalid_year_counts,
    )
    return _build_check_results(
        "ratings", rated_movies, "sum(n_lines)", rating_check_exprs
    ).unionByName(
        _build_check_results("movies", catalogue, "count(*)", movie_check_exprs)
    )


def _sum_counts(*count_dfs: DataFrame) -> DataFrame:
    return union_tables(count_dfs).selectExpr(
        *(f"sum({name}) AS {name}" for name in count_dfs[0].columns)
    )


def _build_report(counts: DataFrame, movies: DataFrame, as_of: datetime) -> DataFrame:
    duplicates_expr = "original_count - n_pairs AS duplicates_removed"
    rating_stats = counts.selectExpr(
        "'ratings' AS dataset", duplicates_expr, "* EXCEPT (n_pairs)"
    )
    dataset_stats = materialize(
        union_tables([rating_stats, _count_dropped_movies(movies, as_of)])
    )
    overall = dataset_stats.selectExpr(
        "'overall' AS dataset",
        "sum(original_count) AS original_count",
        "sum(final_count) AS final_count",
    )
    retention = ratio("final_count", "original_count")
    return union_tables([dataset_stats, overall]).selectExpr(
        "dataset",
        "original_count",
        "final_count",
        f"{retention} AS retention",
        f"coalesce({retention} >= {MIN_RETENTION}D, false) AS passed",
        "* EXCEPT (dataset, original_count, final_count)",
    )


def _count_dropped_movies(movies: DataFrame, as_of: datetime) -> DataFrame:
    counts = clean_movies(movies, as_of).selectExpr(
        "'movies' AS dataset",
        "count(*) AS final_count",
        "count(release_year) AS years_extracted",
        f"count_if(genres != '{NO_GENRES}') AS with_genres",
        "avg(genre_count) AS avg_genres",
    )
    return with_totals(counts, movies.selectExpr("count(*) AS original_count"))


def _build_check_results(
    table_name: str, df: DataFrame, row_count_expr: str, check_exprs: Mapping[str, str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{check}', coalesce({count_expr}, 0)"
        for check, count_expr in check_exprs.items()
    )
    return (
        df.selectExpr(
            f"map({map_entries}) AS results", f"coalesce({row_count_expr}, 0) AS n_rows"
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "explode(results) AS (check_name, n_bad)",
            "n_rows",
        )
        .selectExpr("*", f"{percent('n_bad', 'n_rows')} AS percent_bad")
    )
