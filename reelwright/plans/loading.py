"""Jobs that profile, clean and load a raw dataset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.functions.list_literals import is_list_literal, parse_list_literal
from reelwright.operators import dimensions, quality
from reelwright.operators.genres import genre_links
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Release, Store, publish
from reelwright.sources.tables import DELIVERED_TABLES, read_delivery


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw ratings, movies and optional tags into one typed table, validating their columns."""
    return read_delivery(spark, data_dir)


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw dataset before cleaning."""
    return quality.dataset_info(
        *map(InputTables(spark, data_dir).raw, DELIVERED_TABLES)
    )


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts, sparsity and the temporal split point of raw ratings in one scan."""
    return quality.approximate_overview(InputTables(spark, data_dir).raw("ratings"))


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate keys, out-of-range values and broken references in the raw dataset."""
    inputs = InputTables(spark, data_dir)
    return quality.integrity_checks(inputs.raw("ratings"), inputs.raw("movies"))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the min and max of IDs, ratings, timestamps and release years to help detect incorrect units."""
    inputs = InputTables(spark, data_dir)
    rating_ranges = quality.value_ranges(
        "ratings", inputs.raw("ratings"), ["user_id", "movie_id", "rating", "ts_epoch"]
    )
    return rating_ranges.unionByName(
        quality.value_ranges("movies", inputs.movies, ["movie_id", "release_year"])
    )


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report what cleaning removes and whether enough data remains. If ``strict``, raise on a failed quality gate."""
    report = publish(
        InputTables(spark, data_dir).quality_report(),
        "quality_report",
        output_dir,
        "json",
    )
    if strict:
        quality.require_quality(report)
    return report


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid ratings, deduplicate by user and movie, and save the result."""
    return publish(InputTables(spark, data_dir).ratings, "clean_ratings", output_dir)


def clean_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop untitled movies, parse year, plain title and genre count, and save the result."""
    return publish(InputTables(spark, data_dir).movies, "clean_movies", output_dir)


def normalize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each movie's genre aliases to canonical names."""
    return InputTables(spark, data_dir).genres


def parse_list_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the keyword strings of new movies into arrays and flag invalid list literals."""
    new_movies = InputTables(spark, data_dir).raw("new_movies")
    return new_movies.selectExpr(
        "movie_id",
        f"{parse_list_literal('keywords_text')} AS keywords",
        f"{is_list_literal('keywords_text')} AS valid",
    )


def load_rating_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the user and movie dimensions and the ratings fact table; return the facts with their natural keys.

    Users and movies already in the store keep their surrogate keys.
    """
    inputs = InputTables(spark, data_dir)
    with Store(spark, output_dir).release() as release:
        steps = partial(materialize, inputs.ratings), partial(
            _extend_movies, release, inputs
        )
        ratings, movies = run_concurrently(spark, *steps)
        user_dim = dimensions.extend_dimension(
            dimensions.user_dimension, ratings, release.table_or_none("users")
        )
        users = release.write_keyed("users", user_dim, ["user_id"])
        facts = release.write_keyed(
            "ratings",
            dimensions.build_rating_facts(ratings, users, movies),
            dimensions.FACT_KEY,
        )
        n_clean, n_loaded = run_concurrently(spark, ratings.count, facts.count)
        release.write_document(
            "fact_load", {"n_ratings": n_loaded, "skipped_ratings": n_clean - n_loaded}
        )
    return dimensions.resolve_facts(facts, users, movies)


def load_genre_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the movie and genre dimensions and their bridge table; return the bridge with its natural keys.

    Existing movies and genres keep their surrogate keys. Movies absent from the input keep their bridge rows.
    """
    inputs = InputTables(spark, data_dir)
    links = genre_links(inputs.genres)
    with Store(spark, output_dir).release() as release:
        existing_genres, existing_bridge = map(
            release.table_or_none, ("genres", "movie_genres")
        )
        movies, genres = run_concurrently(
            spark,
            lambda: _extend_movies(release, inputs),
            lambda: release.write_table(
                "genres",
                dimensions.extend_dimension(
                    dimensions.genre_dimension, links, existing_genres
                ),
            ),
        )
        bridge = dimensions.build_genre_bridge(links, movies, genres)
        if existing_bridge is not None:
            movies_not_in_input = movies.join(inputs.movies, "movie_id", "left_anti")
            bridge = bridge.unionByName(
                existing_bridge.join(movies_not_in_input, "movie_key", "left_semi")
            )
        bridge = release.write_table("movie_genres", bridge)
    return (
        bridge.join(movies, "movie_key")
        .join(genres, "genre_key")
        .select("movie_id", "genre", *bridge.columns)
    )


def _extend_movies(release: Release, inputs: InputTables) -> DataFrame:
    existing = release.table_or_none("movies")
    return release.write_table(
        "movies",
        dimensions.extend_dimension(
            dimensions.movie_dimension, inputs.movies, existing
        ),
    )
