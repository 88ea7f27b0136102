"""Popularity rankings and cold-start recommendations."""

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns, collect_sorted_list
from reelwright.functions.numbers import descending_sort_key
from reelwright.operators.exploration import movie_means
from reelwright.operators.frames import with_totals
from reelwright.operators.partitioning import reshuffle_for_skew_join
from reelwright.operators.ranking import (
    number_rows,
    rank_in_groups,
    top_overall,
    top_per_group,
)
from reelwright.runtime.scratch import materialize
from reelwright.settings import LIST_LENGTH

# Minimum number of ratings for a movie to count as popular.
MIN_POPULAR_RATINGS = 50
# Number of globally popular movies available to backfill cold-start recommendations.
GLOBAL_LIST_LENGTH = 100

COLD_START_SCORE = "avg_rating * ln(1 + num_ratings)"
BY_SCORE = [descending_sort_key("score"), "movie_id"]


def popular_fallback(
    movie_totals: DataFrame,
    n: int = LIST_LENGTH,
    min_ratings: int = MIN_POPULAR_RATINGS,
) -> DataFrame:
    """Return the top ``n`` movies by popularity score, for users without personalised recommendations."""
    eligible_movies = movie_means(movie_totals).filter(f"num_ratings >= {min_ratings}")
    return top_overall(
        eligible_movies.selectExpr("*", "avg_rating * ln(num_ratings) AS score"),
        BY_SCORE,
        n,
    )


def popular_movies(
    movie_totals: DataFrame, min_ratings: int = MIN_POPULAR_RATINGS
) -> DataFrame:
    """Return all movies with at least ``min_ratings`` ratings, along with their cold-start score."""
    return (
        movie_means(movie_totals)
        .filter(f"num_ratings >= {min_ratings}")
        .selectExpr("*", f"{COLD_START_SCORE} AS score")
    )


def broadcast_list_to_users(users: DataFrame, top_movies: DataFrame) -> DataFrame:
    """Cross join the users with a single top-n list."""
    collected_entries = top_movies.selectExpr(
        "collect_list(struct(movie_id, score, rank)) AS entries"
    )
    return with_totals(users.select("user_id"), collected_entries).selectExpr(
        "user_id", "inline(entries)"
    )


def popular_by_genre(popular: DataFrame, enriched: DataFrame) -> DataFrame:
    """Rank ``popular_movies`` within each of their genres, and rank the genres by movie count."""
    ranked_movies = rank_in_groups(
        _explode_genres(popular, enriched), ["genre"], BY_SCORE, "rank"
    )
    genre_sizes = ranked_movies.groupBy("genre").agg(
        *to_aliased_columns(genre_size="count(*)")
    )
    ranked_genres = number_rows(genre_sizes, ["-genre_size", "genre"], "place", start=1)
    return ranked_movies.join(
        ranked_genres.selectExpr("genre", "genre_size", "int(place) AS genre_rank"),
        "genre",
    )


def cold_start_lists(
    signups: DataFrame, popular: DataFrame, enriched: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend ``popular_movies`` to new users, balanced across their ``preferred_genres``.

    If the genres yield fewer than ``n`` movies, the list is backfilled with globally popular movies scored 1.
    """
    popular = materialize(popular)
    genre_recs = _genre_picks(signups, _explode_genres(popular, enriched), n)
    global_list = top_overall(popular, BY_SCORE, GLOBAL_LIST_LENGTH).agg(
        *to_aliased_columns(ids=collect_sorted_list("movie_id", "rank"))
    )
    backfilled_ids = f"slice(array_union(picks.movie_id, ids), 1, {n})"
    return (
        with_totals(genre_recs, global_list)
        .selectExpr(
            "user_id",
            "picks.score AS scores",
            f"posexplode({backfilled_ids}) AS (place, movie_id)",
        )
        .selectExpr(
            "user_id",
            "movie_id",
            "coalesce(get(scores, place), 1D) AS score",
            "place + 1 AS rank",
        )
    )


def _genre_picks(signups: DataFrame, genre_movies: DataFrame, n: int) -> DataFrame:
    """Select each user's ``picks`` from their preferred genres, sorted by descending score.

    Genres get equal quotas and are processed in order. Each contributes the top movies within its quota
    that are not yet selected or, if all of them are, its highest-ranked unselected movie.
    """
    # No user selects more movies than this, so lower-ranked movies in each genre can be pruned.
    max_rank = signups.selectExpr(
        f"greatest({n}, max(array_size(preferred_genres)))"
    ).first()[0]
    entry_expr = f"struct({descending_sort_key('score')} AS sort_key, movie_id, score)"
    pages = top_per_group(genre_movies, ["genre"], BY_SCORE, max_rank).groupBy(
        "genre", *to_aliased_columns(page=f"(rank - 1) div {n}")
    )
    pages = reshuffle_for_skew_join(
        pages.agg(*to_aliased_columns(entries=collect_sorted_list(entry_expr, "rank")))
    )

    # Rankings are paginated so that one user with many preferred genres does not inflate the join for everyone.
    required_pages = signups.selectExpr(
        "user_id",
        "size(preferred_genres) AS n_wishes",
        "explode(array_distinct(preferred_genres)) AS genre",
    ).selectExpr(
        "user_id", "genre", f"explode(sequence(0L, (n_wishes - 1) div {n})) AS page"
    )
    grouped_pages = (
        required_pages.join(pages, ["genre", "page"])
        .repartition("user_id")
        .groupBy("user_id", "genre")
    )
    genre_rankings = grouped_pages.agg(
        *to_aliased_columns(chart=f"flatten({collect_sorted_list('entries', 'page')})")
    )
    user_rankings = genre_rankings.groupBy("user_id").agg(
        *to_aliased_columns(
            charts="map_from_entries(collect_list(struct(genre, chart)))"
        )
    )

    ranking_expr = "coalesce(try_element_at(charts, genre), array())"
    quota_expr = f"int(greatest(1, {n} div size(preferred_genres)))"
    n_picks_expr = f"greatest(1, size(array_except(slice({ranking_expr}, 1, {quota_expr}), picked)))"
    picks_expr = f"""aggregate(
        coalesce(preferred_genres, array()),
        CAST(array() AS array<struct<sort_key: double, movie_id: bigint, score: double>>),
        (picked, genre) -> concat(picked, slice(array_except({ranking_expr}, picked), 1, {n_picks_expr})))"""
    return signups.join(user_rankings, "user_id", "left").selectExpr(
        "user_id", f"sort_array({picks_expr}) AS picks"
    )


def _explode_genres(popular: DataFrame, enriched: DataFrame) -> DataFrame:
    return popular.join(
        enriched.select("movie_id", "genre_names"), "movie_id"
    ).selectExpr("explode(array_distinct(genre_names)) AS genre", *popular.columns)
