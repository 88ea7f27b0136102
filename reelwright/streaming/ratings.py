"""Maintain cleaned ratings and movie popularity from a stream of raw rating records."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import changes
from reelwright.operators.cleaning import PAIR, flag_invalid_ratings
from reelwright.operators.exploration import ROUNDED_MEAN
from reelwright.operators.popularity import COLD_START_SCORE, MIN_POPULAR_RATINGS
from reelwright.runtime.scratch import materialized
from reelwright.runtime.session import run_concurrently, get_configured_time
from reelwright.settings import AS_OF
from reelwright.sources.store import Release, Store
from reelwright.sources.tables import stream_table
from reelwright.streaming.sink import FILES_PER_BATCH, merge_available_now


def stream_ratings_upsert(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge all available rating files into ``clean_ratings`` and return the updated table."""
    ratings_stream = stream_table(spark, arrivals_dir, "ratings", files_per_batch)
    merge_fn = partial(merge_ratings, as_of=get_configured_time(spark, "asOf", AS_OF))
    return merge_available_now(
        ratings_stream, Store(spark, output_dir), merge_fn, "clean_ratings"
    )


def stream_movie_popularity(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return each movie's stored rating count, mean rating and cold-start score."""
    ratings_stream = stream_table(spark, arrivals_dir, "ratings", files_per_batch)
    merge_fn = partial(
        merge_popularity, as_of=get_configured_time(spark, "asOf", AS_OF)
    )
    return merge_available_now(
        ratings_stream, Store(spark, output_dir), merge_fn, "movie_popularity"
    ).drop("rating_sum")


def merge_ratings(release: Release, batch: DataFrame, as_of: datetime = AS_OF) -> None:
    """Upsert each user-movie pair's latest rating into ``clean_ratings`` if valid; otherwise delete the pair."""
    _upsert_rating_lines(
        release,
        batch,
        lambda updates: release.merge_rows(
            "clean_ratings", flag_invalid_ratings(updates, as_of), PAIR
        ),
    )


def merge_popularity(
    release: Release, batch: DataFrame, as_of: datetime = AS_OF
) -> None:
    """Retract each updated user-movie pair's old rating from ``movie_popularity`` and add the new one if valid."""

    def merge_movie_totals(updates: DataFrame) -> None:
        previous_totals = release.table_or_none("movie_popularity", near=updates)
        totals = changes.update_totals(
            updates, previous_totals, as_of, as_of
        ).selectExpr("*", f"{ROUNDED_MEAN} AS avg_rating")
        score_expr = (
            f"if(num_ratings >= {MIN_POPULAR_RATINGS}, {COLD_START_SCORE}, NULL)"
        )
        with materialized(
            totals.selectExpr("*", f"{score_expr} AS score")
        ) as popularity_changes:
            release.merge_rows("movie_popularity", popularity_changes, ["movie_id"])

    _upsert_rating_lines(release, batch, merge_movie_totals)


def _upsert_rating_lines(
    release: Release, batch: DataFrame, merge_derived: Callable[[DataFrame], None]
) -> None:
    """Upsert the batch's latest changes into ``rating_lines`` and pass them to ``merge_derived``.

    Invalid records are stored too, as tombstones, so that an older record cannot restore a deleted pair.
    """
    with materialized(
        changes.get_latest_changes(
            batch, release.table_or_none("rating_lines", near=batch)
        )
    ) as updates:
        merge_lines = partial(
            release.merge_rows, "rating_lines", changes.as_upserts(updates), PAIR
        )
        run_concurrently(
            release.store.spark, merge_lines, partial(merge_derived, updates)
        )
