"""Build the star schema: dimensions with surrogate keys, the genre bridge table and the rating fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelwright.operators.ranking import number_rows

MOVIE_ATTRIBUTES = ("movie_id", "title", "clean_title", "release_year")
FACT_KEY = ("user_key", "movie_key")


def assign_keys(
    members: DataFrame, natural_key: str, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Assign positive surrogate keys to distinct dimension members in natural key order.

    Members of an ``existing`` dimension keep their keys, and new keys start after the current maximum.
    """
    if existing is None:
        return number_rows(members, [natural_key], key, start=1)
    existing_keys = existing.select(natural_key, key)
    new_members = assign_new_keys(
        members.join(existing_keys, natural_key, "left_anti"),
        natural_key,
        key,
        existing_keys,
    )
    return members.join(existing_keys, natural_key).unionByName(new_members)


def assign_new_keys(
    new_members: DataFrame, natural_key: str, key: str, existing: DataFrame
) -> DataFrame:
    """Assign surrogate keys to distinct new members, starting after the dimension's maximum key."""
    max_key = existing.selectExpr(f"coalesce(max({key}), 0)").first()[0]
    return number_rows(new_members, [natural_key], key, start=max_key + 1)


def extend_dimension(
    build_fn: Callable[..., DataFrame], members: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Build a dimension that retains all ``existing`` keys, since tables that are not rewritten may reference them."""
    dimension = build_fn(members, existing)
    if existing is None:
        return dimension
    natural_key = dimension.columns[0]
    return dimension.unionByName(
        existing.join(members.select(natural_key).distinct(), natural_key, "left_anti")
    )


def user_dimension(ratings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Build the user dimension, with one row and surrogate key per user in the cleaned ratings."""
    return assign_keys(
        ratings.select("user_id").distinct(), "user_id", "user_key", existing
    )


def movie_dimension(movies: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Build the movie dimension, with one row and surrogate key per cleaned movie."""
    return assign_keys(
        movies.select(*MOVIE_ATTRIBUTES), "movie_id", "movie_key", existing
    )


def genre_dimension(links: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Build the genre dimension, with one row and surrogate key per genre in the (movie_id, genre) links."""
    return assign_keys(links.select("genre").distinct(), "genre", "genre_key", existing)


def build_genre_bridge(
    links: DataFrame, movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Map (movie_id, genre) links to the surrogate keys of the movie and genre dimensions."""
    return (
        links.join(movies, "movie_id")
        .join(genres, "genre")
        .select("movie_key", "genre_key")
    )


def build_rating_facts(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Replace natural keys with surrogate keys, dropping ratings whose user or movie is not in the dimensions."""
    joined = ratings.join(movies.select("movie_id", "movie_key"), "movie_id").join(
        users, "user_id"
    )
    return joined.select(
        "user_key", "movie_key", *ratings.drop("user_id", "movie_id", "line_no").columns
    )


def resolve_facts(facts: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Join rating facts to the user and movie dimensions to add their natural keys."""
    resolved = facts.join(movies.select("movie_id", "movie_key"), "movie_key").join(
        users, "user_key"
    )
    return resolved.select("user_id", "movie_id", *facts.columns)
