"""Full load of raw source data into the star schema.

Besides ``users``, ``movies``, ``genres``, ``movie_genres`` and ``ratings``, the store holds ``clean_ratings``
and ``clean_movies`` for the modelling jobs, and the state that incremental loads merge against: ``rating_lines``
and ``movie_lines``, the latest raw record for each rating and movie, valid or not; ``early_lines``, the records
dated after the load's as-of time; and the running totals ``movie_totals`` and ``line_tally``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelwright.errors import EmptyLoadError
from reelwright.functions.columns import literal
from reelwright.functions.numbers import round_half_even, ratio
from reelwright.jobs.runs import recorded_run
from reelwright.operators import changes, cleaning, dimensions, exploration, quality
from reelwright.operators.cleaning import PAIR
from reelwright.operators.dimensions import FACT_KEY
from reelwright.operators.frames import with_totals
from reelwright.operators.genres import genre_links
from reelwright.plans.inputs import InputTables
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Release, Store
from reelwright.sources.tables import DELIVERED_TABLES

STAR_TABLES = ("users", "movies", "genres", "movie_genres", "ratings")


def etl_full_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the source data, load it into the store and return a one-row load summary.

    A load with no movies or no ratings gets the status 'failed' and is not published. In ``strict`` mode, it raises
    ``EmptyLoadError``.
    """
    inputs = InputTables(spark, data_dir, as_of)
    store = Store(spark, output_dir)
    with recorded_run(
        store, "full_load", None if strict else EmptyLoadError
    ), store.release() as release:
        # Opening a table validates it, so open all three up front to fail fast.
        *_, tags = map(inputs.raw, DELIVERED_TABLES)
        write_tables(release, inputs)
        summary, *_ = run_concurrently(
            spark,
            lambda: _write_summary(release, tags),
            lambda: write_genre_report(release),
            lambda: _write_quality_report(release, inputs),
        )
        if summary.first().status == "failed":
            raise EmptyLoadError(f"{data_dir} gave no movies or no ratings to load")
    return summary


def write_tables(release: Release, inputs: InputTables) -> None:
    """Rebuild the cleaned tables and the star schema from scratch."""
    users, movies = run_concurrently(
        inputs.spark,
        lambda: _write_ratings(release, inputs),
        lambda: write_catalogue(release, inputs, keep_keys=False),
    )
    release.write_keyed(
        "ratings",
        dimensions.build_rating_facts(release.table("clean_ratings"), users, movies),
        FACT_KEY,
    )
    release.write_document("as_of", inputs.as_of.isoformat())


def write_catalogue(
    release: Release, inputs: InputTables, keep_keys: bool
) -> DataFrame:
    """Write cleaned movies with normalised genres, and the tables derived from them. Return the movie dimension."""
    existing_movies, existing_genres = (
        release.table(name) if keep_keys else None for name in ("movies", "genres")
    )
    movies, *_ = release.write_tables(
        clean_movies=inputs.movies.join(inputs.genres, "movie_id"),
        movie_lines=inputs.raw("movies"),
        genre_aliases=inputs.raw("genre_aliases"),
    )
    links = genre_links(movies)
    movie_dim, genre_dim = run_concurrently(
        movies.sparkSession,
        lambda: release.write_table(
            "movies", dimensions.movie_dimension(movies, existing_movies)
        ),
        lambda: release.write_table(
            "genres", dimensions.genre_dimension(links, existing_genres)
        ),
    )
    release.write_table(
        "movie_genres", dimensions.build_genre_bridge(links, movie_dim, genre_dim)
    )
    return movie_dim


def store_contents(release: Release) -> DataFrame:
    """Return one row with each star schema table's row count, the skipped rating count and the mean loaded rating."""
    totals = release.table("movie_totals")
    mean = round_half_even(ratio("sum(rating_sum)", "sum(num_ratings)"), 2)
    loaded_totals = totals.join(release.table("movies"), "movie_id", "left_semi")
    counts = with_totals(
        loaded_totals.selectExpr(
            "coalesce(sum(num_ratings), 0) AS n_ratings", f"{mean} AS average_rating"
        ),
        totals.selectExpr("coalesce(sum(num_ratings), 0) AS n_clean"),
        *(
            release.table(name).selectExpr(f"count(*) AS n_{name}")
            for name in STAR_TABLES
            if name != "ratings"
        ),
    )
    return counts.selectExpr(
        *(f"n_{name}" for name in STAR_TABLES),
        "n_clean - n_ratings AS skipped_ratings",
        "average_rating",
    )


def write_genre_report(release: Release) -> None:
    """Write per-genre movie and rating statistics computed from the stored tables."""
    statistics = exploration.genre_statistics(
        release.table("movie_totals"), release.table("clean_movies")
    )
    release.write_table("genre_statistics", statistics, "json")


def is_future_dated(as_of: datetime) -> str:
    """Return a SQL predicate that matches rating records dated after ``as_of``."""
    return f"(ts_epoch > unix_seconds({literal(as_of)}))"


def _write_ratings(release: Release, inputs: InputTables) -> DataFrame:
    """Deduplicate the raw ratings once and write the tables derived from them. Return the user dimension."""
    deduped = release.write_keyed(
        "rating_lines",
        cleaning.deduplicate_ratings(cleaning.drop_missing_ids(inputs.raw("ratings"))),
        PAIR,
    )
    ratings = cleaning.valid_ratings(deduped, inputs.as_of)
    future_dated = deduped.filter(is_future_dated(inputs.as_of))
    users, *_ = run_concurrently(
        inputs.spark,
        lambda: release.write_keyed(
            "users", dimensions.user_dimension(ratings), ["user_id"]
        ),
        lambda: release.write_keyed("clean_ratings", ratings, PAIR, in_buckets=True),
        lambda: release.write_keyed(
            "movie_totals", changes.exact_totals(ratings), ["movie_id"]
        ),
        lambda: release.write_keyed("early_lines", future_dated, PAIR),
        lambda: release.write_table(
            "line_tally", quality.line_tally(deduped, inputs.as_of)
        ),
    )
    return users


def _write_quality_report(release: Release, inputs: InputTables) -> None:
    ratings = inputs.raw("ratings")
    movies = inputs.raw("movies")
    report = quality.quality_report(
        ratings, movies, inputs.as_of, release.table("line_tally")
    )
    release.write_table("quality_report", report, "json")


def _write_summary(release: Release, tags: DataFrame) -> DataFrame:
    summary = with_totals(
        store_contents(release), tags.selectExpr("count(*) AS tags_read")
    ).selectExpr(
        "* EXCEPT (average_rating)",
        "average_rating",
        "if(n_movies > 0 AND n_ratings > 0, 'completed', 'failed') AS status",
    )
    return release.write_table("load_summary", summary, "json")
