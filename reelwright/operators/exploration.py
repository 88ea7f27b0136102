"""Descriptive statistics for cleaned ratings, users, movies and genres.

Where possible, ratings are pre-aggregated with ``movie_totals`` before they are joined to the catalogue,
so popular movies do not cause join skew.
"""

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns, collect_sorted_list
from reelwright.functions.numbers import round_for_comparison, round_half_even, ratio
from reelwright.functions.times import utc_hour, utc_month, whole_days
from reelwright.operators.frames import union_tables, with_totals
from reelwright.operators.genres import UNKNOWN_GENRE, genre_links, parent_links
from reelwright.operators.partitioning import MAX_TASKS
from reelwright.operators.ranking import number_rows, top_per_group
from reelwright.runtime.scratch import materialize
from reelwright.settings import LIST_LENGTH

# Minimum number of ratings for a movie to be included in features and charts.
MIN_CHART_RATINGS = 100
# Target number of ratings per task when aggregating user profiles by month and genre.
PROFILE_TASK_RATINGS = 500_000

# A movie's mean rating, computed from its totals and rounded for display.
ROUNDED_MEAN = round_half_even(ratio("rating_sum", "num_ratings"), 2)

SEGMENTS = ("light", "medium", "heavy")
_SEGMENT = "CASE WHEN num_ratings <= 10 THEN 'light' WHEN num_ratings <= 50 THEN 'medium' ELSE 'heavy' END"

# Rating count and mean for a group of movies, computed from per-movie totals.
POOLED_RATINGS = {
    "n_ratings": "coalesce(sum(num_ratings), 0)",
    "avg_rating": ratio("sum(rating_sum)", "sum(num_ratings)"),
}


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and sum for each movie."""
    return ratings.groupBy("movie_id").agg(
        *to_aliased_columns(num_ratings="count(*)", rating_sum="sum(rating)")
    )


def movie_means(totals: DataFrame) -> DataFrame:
    """Convert movie totals to a rating count and a mean rounded to two decimal places."""
    return totals.selectExpr("movie_id", "num_ratings", f"{ROUNDED_MEAN} AS avg_rating")


def user_features(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean and standard deviation. Assumes one rating per user and movie."""
    return ratings.groupBy("user_id").agg(
        *to_aliased_columns(
            num_ratings="count(*)",
            avg_rating="avg(rating)",
            rating_std="coalesce(stddev_samp(rating), 0D)",
            unique_movies="count(*)",
        )
    )


def movie_features(
    totals: DataFrame, movies: DataFrame, min_ratings: int = MIN_CHART_RATINGS
) -> DataFrame:
    """Return the rating count and mean of movies with at least ``min_ratings``, plus title and year if available."""
    eligible_movies = movie_means(totals).filter(f"num_ratings >= {min_ratings}")
    return eligible_movies.join(
        movies.select("movie_id", "title", "release_year"), "movie_id", "left"
    )


def top_movies(features: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` best-rated and most-rated catalogue movies from ``movie_features``."""
    chart_entries = features.filter("title IS NOT NULL").selectExpr(
        "*",
        "stack(2, 'best_rated', avg_rating, 'most_rated', double(num_ratings)) AS (chart, merit)",
    )
    return top_per_group(chart_entries, ["chart"], ["-merit", "movie_id"], n).select(
        "chart", "rank", "movie_id", "title", "avg_rating", "num_ratings"
    )


def user_segments(users: DataFrame) -> DataFrame:
    """Aggregate ``user_features`` by activity segment (light, medium, heavy) and across all users."""
    segmented_users = users.selectExpr(
        "*", f"explode(array({_SEGMENT}, 'all')) AS segment"
    )
    aggs = to_aliased_columns(
        n_users="count(*)",
        mean_avg="avg(avg_rating)",
        min_avg="min(avg_rating)",
        max_avg="max(avg_rating)",
        mean_std="avg(rating_std)",
        power_users="count_if(num_ratings > 100)",
        erratic_users=f"count_if({round_for_comparison('rating_std')} > 1.5)",
        generous_users=f"count_if({round_for_comparison('avg_rating')} > 4.5)",
        critical_users=f"count_if({round_for_comparison('avg_rating')} < 3)",
    )
    segments = materialize(segmented_users.groupBy("segment").agg(*aggs))
    return with_totals(
        segments, segments.selectExpr("max(n_users) AS all_users")
    ).selectExpr(
        "segment",
        "n_users",
        "n_users / all_users AS share",
        "* EXCEPT (segment, n_users, all_users)",
    )


def user_profiles(
    ratings: DataFrame, genres: DataFrame, n_favorites: int = 3
) -> DataFrame:
    """Compute each user's rating totals, counts per whole star, favourite genres and most active month.

    Grouping by user and month, or by user and genre, barely reduces the row count. Ratings are therefore
    repartitioned by user to a target partition size first, so each task can aggregate its users locally.
    """
    ratings = materialize(ratings.select("user_id", "movie_id", "rating", "rated_at"))
    stars = range(1, 6)
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(max(n_cores, ratings.count() // PROFILE_TASK_RATINGS), MAX_TASKS)
    by_user = ratings.repartition(n_partitions, "user_id")
    monthly_stats = by_user.groupBy(
        "user_id", *to_aliased_columns(month=utc_month("rated_at"))
    ).agg(
        *to_aliased_columns(n="count(*)", rating_sum="sum(rating)"),
        *to_aliased_columns(
            **{f"stars_{star}": f"count_if(ceil(rating) = {star})" for star in stars}
        ),
    )
    user_totals = monthly_stats.groupBy("user_id").agg(
        *to_aliased_columns(
            total_ratings="sum(n)",
            avg_rating="sum(rating_sum) / sum(n)",
            star_counts=f"array({', '.join(f'sum(stars_{star})' for star in stars)})",
            most_active_month="date_format(min_by(month, struct(-n, month)), 'MMMM yyyy')",
        )
    )
    known_genres = genres.selectExpr(
        "movie_id", f"array_except(genres_list, array('', '{UNKNOWN_GENRE}')) AS names"
    )
    with_genres = ratings.join(materialize(known_genres), "movie_id").select(
        "user_id", "names"
    )
    user_genres = with_genres.repartition(n_partitions, "user_id").selectExpr(
        "user_id", "explode(names) AS genre"
    )
    favorites = (
        top_per_group(
            user_genres.groupBy("user_id", "genre").count(),
            ["user_id"],
            ["-count", "genre"],
            n_favorites,
        )
        .groupBy("user_id")
        .agg(*to_aliased_columns(favorites=collect_sorted_list("genre", "rank")))
    )
    return user_totals.join(favorites, "user_id", "left").selectExpr(
        "* EXCEPT (favorites, most_active_month)",
        "coalesce(favorites, array()) AS favorite_genres",
        "most_active_month",
    )


def rating_histograms(ratings: DataFrame) -> DataFrame:
    """Count ratings by value and by UTC hour, flagging the largest and smallest bucket of each histogram."""
    buckets = ratings.selectExpr(
        f"stack(2, 'rating', rating, 'hour', double({utc_hour('rated_at')})) AS (dimension, bucket)"
    )
    counts = materialize(
        buckets.groupBy("dimension", "bucket").agg(
            *to_aliased_columns(n_ratings="count(*)")
        )
    )
    dimension_stats = counts.groupBy("dimension").agg(
        *to_aliased_columns(
            total="sum(n_ratings)",
            peak="min_by(bucket, struct(-n_ratings, bucket))",
            lowest="min_by(bucket, struct(n_ratings, bucket))",
        )
    )
    return counts.join(dimension_stats, "dimension").selectExpr(
        *counts.columns,
        "n_ratings / total AS share",
        "bucket = peak AS is_peak",
        "bucket = lowest AS is_lowest",
    )


def activity_distribution(ratings: DataFrame) -> DataFrame:
    """Summarise rating counts per user and per movie to quantify the cold-start problem."""
    n_single = "count_if(count = 1)"
    n_ten_plus = "count_if(count >= 10)"
    aggs = {
        "n_entities": "count(*)",
        "n_single": n_single,
        "n_ten_plus": n_ten_plus,
        "single_share": ratio(n_single, "count(*)"),
        "ten_plus_share": ratio(n_ten_plus, "count(*)"),
        "max_ratings": "max(count)",
        # The exact median stores one counter per distinct count, and n ratings yield fewer than sqrt(2n) of them.
        "median_ratings": "median(count)",
    }
    return union_tables(
        ratings.groupBy(f"{entity}_id")
        .count()
        .agg(*to_aliased_columns(entity=f"'{entity}'", **aggs))
        for entity in ("user", "movie")
    )


def release_year_stats(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie counts and pooled ratings by release year and decade, flagging the period with the most movies."""
    grains = "stack(2, 'year', release_year, 'decade', int(release_year div 10 * 10))"
    period_stats = (
        movies.filter("release_year IS NOT NULL")
        .join(totals, "movie_id", "left")
        .selectExpr("num_ratings", "rating_sum", f"{grains} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(*to_aliased_columns(n_movies="count(*)", **POOLED_RATINGS))
    )
    # Years have four digits, so each window partition has at most 10,000 rows.
    rank_expr = (
        "row_number() OVER (PARTITION BY grain ORDER BY n_movies DESC, period_start)"
    )
    return period_stats.selectExpr("*", f"{rank_expr} = 1 AS is_peak")


def genre_statistics(totals: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute movie counts and pooled ratings per normalised genre, ranked by movie count."""
    genre_stats = (
        genres.join(totals, "movie_id", "left")
        .selectExpr("*", "posexplode(genres_list) AS (place, genre)")
        .groupBy("genre")
        .agg(
            *to_aliased_columns(
                n_movies="count(*)", sole_movies="count_if(size(genres_list) = 1)"
            ),
            *to_aliased_columns(listed_first="count_if(place = 0)", **POOLED_RATINGS),
        )
    )
    ranked = number_rows(genre_stats, ["-n_movies", "genre"], "rank", start=1)
    # Every movie has exactly one first genre, so these counts sum to the catalogue size.
    return with_totals(
        ranked, ranked.selectExpr("sum(listed_first) AS all_movies")
    ).selectExpr(
        "genre",
        "n_movies",
        "sole_movies",
        "n_movies / all_movies AS movie_share",
        "int(rank) AS rank",
        *POOLED_RATINGS,
    )


def parent_genre_statistics(totals: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute movie counts and pooled ratings per parent genre. A movie counts once under each of its parents."""
    with_ratings = parent_links(genres).join(totals, "movie_id", "left")
    return with_ratings.groupBy("parent_genre").agg(
        *to_aliased_columns(n_movies="count(*)", **POOLED_RATINGS)
    )


def summarize(
    ratings: DataFrame, users: DataFrame, totals: DataFrame, genres: DataFrame
) -> DataFrame:
    """Build a one-row summary from cleaned ratings, ``user_features``, ``movie_totals`` and normalised genres."""
    rating_aggs = {
        "avg_rating": "avg(rating)",
        "rating_std": "stddev_samp(rating)",
        "min_rating": "min(rating)",
        "max_rating": "max(rating)",
        "first_rated_at": "min(rated_at)",
        "last_rated_at": "max(rated_at)",
        "span_days": whole_days("min(rated_at)", "max(rated_at)"),
    }
    user_aggs = {
        f"{segment}_users": f"count_if({_SEGMENT} = '{segment}')"
        for segment in SEGMENTS
    }
    n_single = "count_if(num_ratings = 1)"
    genre_counts = genre_links(genres).filter("genre != ''").groupBy("genre").count()
    summary = with_totals(
        ratings.agg(*to_aliased_columns(total_ratings="count(*)", **rating_aggs)),
        users.agg(
            *to_aliased_columns(
                unique_users="count(*)", single_rating_users=n_single, **user_aggs
            )
        ),
        totals.agg(
            *to_aliased_columns(unique_movies="count(*)", single_rating_movies=n_single)
        ),
        genres.selectExpr("count(*) AS catalog_movies"),
        genre_counts.selectExpr(
            "count(*) AS total_genres",
            "min_by(genre, struct(-count, genre)) AS top_genre",
            "coalesce(sum(count), 0) AS n_links",
        ),
    )
    return summary.selectExpr(
        "total_ratings",
        "unique_users",
        "unique_movies",
        f"1 - {ratio('total_ratings', 'double(unique_users) * unique_movies')} AS sparsity",
        *rating_aggs,
        *user_aggs,
        "single_rating_users",
        "single_rating_movies",
        "catalog_movies",
        f"{ratio('unique_movies', 'catalog_movies')} AS coverage_rate",
        "total_genres",
        "top_genre",
        f"{ratio('n_links', 'catalog_movies')} AS avg_genres",
    )
