"""Daily refresh: incrementally merge a new delivery into an existing store.

For tables that grow with the ratings, only the buckets containing the delivery's users are read, and only changed
rows are written. Reports on the merged store are built from running totals, so they also avoid a full scan.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs.full_load import (
    is_future_dated,
    store_contents,
    write_catalogue,
    write_genre_report,
)
from reelwright.jobs.runs import recorded_run
from reelwright.operators import changes, cleaning, dimensions, quality
from reelwright.operators.cleaning import PAIR
from reelwright.operators.dimensions import FACT_KEY
from reelwright.operators.frames import constant_rows, union_tables
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Release, Store
from reelwright.sources.tables import read_table


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Merge a delivery of ratings, plus optional movies and genre aliases, into an existing store.

    The result matches a full load of all deliveries, except that existing surrogate keys are preserved. The
    merge is idempotent. Quality reports are written for both the delivery and the merged store.
    Returns the action taken for each rating: 'inserted', 'updated', 'deleted' or 'unchanged'.
    """
    store = Store(spark, output_dir)
    with recorded_run(store, "daily_refresh"), store.release() as release:
        # Newly generated line numbers would make these rows look older than the stored ones.
        ratings = read_table(spark, data_dir, "ratings", number_lines=False)
        movies = read_table(spark, data_dir, "movies", optional=True)
        delivery = InputTables(spark, data_dir, as_of, ratings=ratings, movies=movies)
        actions = _merge_delivery(release, delivery)
        _refresh_reports(release, delivery)
    return actions


def compact_store(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the change layers written by refreshes and streams, and return each table's previous layer count.

    Table contents are unchanged. Run this before jobs that scan whole tables or tools that read the files directly.
    """
    store = Store(spark, output_dir)
    with recorded_run(store, "compact_store"), store.release() as release:
        layer_counts = zip(
            list(store),
            run_concurrently(
                spark, *(partial(release.compact, name) for name in store)
            ),
        )
    return constant_rows(
        spark,
        [entry for entry in layer_counts if entry[1]],
        {"table": "string", "n_layers": "int"},
    )


def _merge_delivery(release: Release, delivery: InputTables) -> DataFrame:
    old_store, as_of = release.store, delivery.as_of
    old_as_of = datetime.fromisoformat(old_store.document("as_of"))
    lines = delivery.raw("ratings")
    latest_changes, movies = run_concurrently(
        delivery.spark,
        lambda: materialize(
            changes.get_latest_changes(
                lines, old_store.table("rating_lines", near=lines)
            )
        ),
        lambda: _merge_catalogue(release, delivery),
    )
    affected = materialize(
        union_tables(
            [
                latest_changes,
                _get_lines_to_revalidate(old_store, movies, old_as_of, as_of).join(
                    latest_changes, PAIR, "left_anti"
                ),
            ]
        )
    )
    validated = cleaning.flag_invalid_ratings(affected, as_of)
    run_concurrently(
        delivery.spark,
        lambda: _merge_clean_ratings(release, validated),
        lambda: release.merge_rows(
            "rating_lines", changes.as_upserts(latest_changes), PAIR
        ),
        lambda: _merge_totals(release, affected, old_as_of, as_of),
    )

    with_movie_keys = validated.join(
        movies.select("movie_id", "movie_key"), "movie_id", "left"
    )
    fact_changes = with_movie_keys.selectExpr(
        *PAIR, "rating", "rated_at", "is_deleted OR movie_key IS NULL AS is_deleted"
    )
    users = release.table("users", near=affected)
    old_users = old_store.table("users", near=affected)
    upserts = dimensions.build_rating_facts(
        fact_changes.filter("NOT is_deleted"), users, movies
    )
    deletes = dimensions.build_rating_facts(
        fact_changes.filter("is_deleted"), old_users, old_store.table("movies")
    )
    release.merge_rows(
        "ratings", materialize(union_tables([upserts, deletes])), FACT_KEY
    )
    release.write_document("as_of", as_of.isoformat())
    old_facts = dimensions.resolve_facts(
        *map(old_store.table, ("ratings", "users", "movies"))
    )
    return changes.describe_changes(old_facts, fact_changes)


def _merge_catalogue(release: Release, delivery: InputTables) -> DataFrame:
    """Upsert the delivered movies and genre aliases, then rebuild the catalogue."""
    if delivery.raw("movies").isEmpty() and delivery.raw("genre_aliases").isEmpty():
        return release.table("movies")

    def upsert(name: str, stored_name: str, key: str) -> DataFrame:
        return (
            release.table(stored_name)
            .join(delivery.raw(name), key, "left_anti")
            .unionByName(delivery.raw(name))
        )

    catalogue = InputTables(
        delivery.spark,
        delivery.folder,
        delivery.as_of,
        movies=upsert("movies", "movie_lines", "movie_id"),
        genre_aliases=upsert("genre_aliases", "genre_aliases", "spelling"),
    )
    return write_catalogue(release, catalogue, keep_keys=True)


def _get_lines_to_revalidate(
    store: Store, movies: DataFrame, old_as_of: datetime, as_of: datetime
) -> DataFrame:
    """Return the stored lines that need revalidation, each as a change that replaces itself.

    Usually these are future-dated lines that the as-of time has now reached. All lines are scanned only
    if a rated movie was added to or removed from the catalogue, or if the as-of time moved backwards.
    """
    movie_diff = (
        union_tables([store.table("movies"), movies])
        .groupBy("movie_id")
        .count()
        .filter("count = 1")
    )
    rated_movie_diff = movie_diff.join(
        store.table("movie_totals"), "movie_id", "left_semi"
    )
    added_or_removed = materialize(
        rated_movie_diff.selectExpr("movie_id", "true AS came_or_went")
    )
    lines = store.table(
        "early_lines"
        if old_as_of <= as_of and added_or_removed.isEmpty()
        else "rating_lines"
    )
    has_changed = (
        f"came_or_went OR {is_future_dated(old_as_of)} != {is_future_dated(as_of)}"
    )
    to_revalidate = (
        lines.join(added_or_removed, "movie_id", "left")
        .filter(has_changed)
        .select(*lines.columns)
    )
    return to_revalidate.selectExpr("*", "struct(*) AS replaces")


def _merge_clean_ratings(release: Release, validated: DataFrame) -> None:
    """Merge the cleaned ratings, assign surrogate keys to new users, and delete users with no ratings left."""
    release.merge_rows("clean_ratings", validated, PAIR)
    existing_users = release.table("users", near=validated)
    users_with_deletes = validated.filter("is_deleted").select("user_id").distinct()
    users_with_ratings = (
        release.table("clean_ratings", near=users_with_deletes)
        .select("user_id")
        .distinct()
    )
    deleted_users = existing_users.join(
        users_with_deletes.join(users_with_ratings, "user_id", "left_anti"),
        "user_id",
        "left_semi",
    )
    new_user_ids = (
        validated.filter("NOT is_deleted")
        .select("user_id")
        .distinct()
        .join(existing_users, "user_id", "left_anti")
    )
    new_users = dimensions.assign_new_keys(
        new_user_ids, "user_id", "user_key", release.table("users")
    )
    user_changes = [
        deleted_users.selectExpr("*", "true AS is_deleted"),
        new_users.selectExpr("*", "false AS is_deleted"),
    ]
    release.merge_rows("users", materialize(union_tables(user_changes)), ["user_id"])


def _merge_totals(
    release: Release, affected: DataFrame, old_as_of: datetime, as_of: datetime
) -> None:
    totals = materialize(
        changes.update_totals(
            affected, release.table("movie_totals", near=affected), as_of, old_as_of
        )
    )
    rating_counts = quality.update_rating_counts(
        release.table("line_tally"), affected, as_of, old_as_of
    )
    old_future_dated = affected.select("replaces.*").filter(is_future_dated(old_as_of))
    future_dated = union_tables(
        [
            affected.filter(is_future_dated(as_of)),
            affected.join(old_future_dated, PAIR, "left_semi"),
        ]
    ).drop("replaces")
    future_dated_changes = future_dated.distinct().selectExpr(
        "*", f"{is_future_dated(as_of)} IS NOT TRUE AS is_deleted"
    )
    run_concurrently(
        affected.sparkSession,
        lambda: release.merge_rows("movie_totals", totals, ["movie_id"]),
        lambda: release.merge_rows("early_lines", future_dated_changes, PAIR),
        lambda: release.write_table("line_tally", rating_counts),
    )


def _refresh_reports(release: Release, delivery: InputTables) -> None:
    def build_store_quality_report() -> DataFrame:
        return quality.quality_report_from_counts(
            release.table("line_tally"), release.table("movie_lines"), delivery.as_of
        )

    run_concurrently(
        delivery.spark,
        lambda: release.write_table(
            "delivery_quality_report", delivery.quality_report(), "json"
        ),
        lambda: release.write_table(
            "quality_report", build_store_quality_report(), "json"
        ),
        lambda: release.write_table("refresh_summary", store_contents(release), "json"),
        lambda: write_genre_report(release),
    )
