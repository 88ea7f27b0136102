"""Summary statistics for users, movies and genres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import exploration, genre_patterns
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize

GENRE_PATTERNS = ("Music", "Fi(lm|ction)", "^(Action|Adventure)$")


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and dispersion of ratings per user."""
    return exploration.user_features(InputTables(spark, data_dir).ratings)


def movie_features(
    spark: SparkSession, data_dir: str, min_ratings: int = exploration.MIN_CHART_RATINGS
) -> DataFrame:
    """Compute the rating count and mean for movies that meet ``min_ratings``, with title and year."""
    inputs = InputTables(spark, data_dir)
    return exploration.movie_features(inputs.movie_totals, inputs.movies, min_ratings)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating behaviour for the light, medium and heavy user segments."""
    return exploration.user_segments(user_features(spark, data_dir))


def user_stats_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute each user's profile statistics: totals, star ratings, favourite genres and most active month."""
    inputs = InputTables(spark, data_dir)
    return exploration.user_profiles(inputs.ratings, inputs.genres)


def rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by value and by hour of the day."""
    return exploration.rating_histograms(InputTables(spark, data_dir).ratings)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of rating counts per user and per movie."""
    return exploration.activity_distribution(InputTables(spark, data_dir).ratings)


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and average their ratings by release year and decade."""
    inputs = InputTables(spark, data_dir)
    return exploration.release_year_stats(inputs.movie_totals, inputs.movies)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highest-rated and the most-rated movies."""
    return exploration.top_movies(movie_features(spark, data_dir))


def genre_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and average their ratings per normalized genre."""
    inputs = InputTables(spark, data_dir)
    return exploration.genre_statistics(inputs.movie_totals, inputs.genres)


def genre_pattern_statistics(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = GENRE_PATTERNS,
    n_top_genres: int = 10,
) -> DataFrame:
    """Count movies and average their ratings per genre regex, for full and partial matches.

    The most common genre names are also included as literal patterns. Patterns are deduplicated.
    """
    inputs = InputTables(spark, data_dir)
    genres = materialize(inputs.genres.select("movie_id", "genres_list"))
    all_patterns = genre_patterns.build_patterns(
        patterns, genre_patterns.most_common_genres(genres, n_top_genres)
    )
    return genre_patterns.pattern_statistics(inputs.movie_totals, genres, all_patterns)


def genre_taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up movies and ratings to the parent genres."""
    inputs = InputTables(spark, data_dir)
    return exploration.parent_genre_statistics(inputs.movie_totals, inputs.genres)
