"""Maintain the enriched catalogue from a stream of movie detail fetches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import enrichment
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize, materialized
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Release, Store
from reelwright.sources.tables import stream_table
from reelwright.streaming.sink import FILES_PER_BATCH, merge_available_now

SERVED_COLUMNS = (
    "movie_id",
    "meta_id",
    "fetched_at",
    "overview",
    "vote_average",
    "vote_count",
    "cast_names",
)


def stream_enrichment(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge all available fetches into ``enriched_movies`` and return its ``SERVED_COLUMNS``.

    Movies and search hits are static inputs read from ``data_dir``.
    """
    inputs = InputTables(spark, data_dir)
    movies_with_hits = materialize(
        enrichment.attach_best_search_hit(inputs.movies, inputs.raw("search_hits"))
    )
    details_stream = stream_table(spark, arrivals_dir, "movie_details", files_per_batch)
    merge_fn = partial(merge_documents, searched=movies_with_hits)
    return merge_available_now(
        details_stream, Store(spark, output_dir), merge_fn, "enriched_movies"
    ).select(*SERVED_COLUMNS)


def merge_documents(release: Release, batch: DataFrame, searched: DataFrame) -> None:
    """Upsert each movie with a newer usable document into ``enriched_movies``, or delete it if enrichment fails."""
    candidates = enrichment.attach_documents(
        searched, enrichment.get_latest_documents(batch)
    ).filter("fetched_at IS NOT NULL")
    batch_movies = searched.join(batch, "meta_id", "left_semi")
    if (
        stored_times := release.table_or_none("document_times", near=batch_movies)
    ) is not None:
        joined = candidates.join(
            stored_times.selectExpr("movie_id", "fetched_at AS known_at"),
            "movie_id",
            "left",
        )
        candidates = joined.filter("known_at IS NULL OR fetched_at > known_at").drop(
            "known_at"
        )
    with materialized(candidates) as updates:
        time_changes = updates.selectExpr(
            "movie_id", "fetched_at", "false AS is_deleted"
        )
        movie_changes = updates.selectExpr(
            "* EXCEPT (outcome)", f"outcome != '{enrichment.ENRICHED}' AS is_deleted"
        )
        run_concurrently(
            release.store.spark,
            partial(release.merge_rows, "document_times", time_changes, ["movie_id"]),
            partial(release.merge_rows, "enriched_movies", movie_changes, ["movie_id"]),
        )
