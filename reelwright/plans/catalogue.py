"""Queries over the enriched movie catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import enrichment, features
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.sources.store import publish


def enrichment_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each movie's enrichment outcome, and save the failures with their reasons."""
    outcomes = materialize(
        enrichment.get_outcomes(InputTables(spark, data_dir).attempts)
    )
    publish(enrichment.failed_movies(outcomes), "failed_movies", output_dir)
    return outcomes


def enrich_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the cast details and the key crew of every enriched movie."""
    return InputTables(spark, data_dir).enriched.select(
        "movie_id", *enrichment.CREDIT_FIELDS
    )


def enrich_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the production metadata, languages and keywords of every enriched movie."""
    return InputTables(spark, data_dir).enriched.select(
        "movie_id", *enrichment.PRODUCTION_FIELDS
    )


def enrichment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save enrichment statistics: success rate, failure reasons, votes and overview lengths."""
    return publish(
        enrichment.summarize(InputTables(spark, data_dir).attempts),
        "enrichment_summary",
        output_dir,
        "json",
    )


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched movies for which each feature input is populated."""
    return features.availability(InputTables(spark, data_dir).enriched)


def movies_by_actor_or_genre(
    spark: SparkSession, data_dir: str, actor: str | None = None, genre: str = "Action"
) -> DataFrame:
    """Find enriched movies matching an actor or a genre. ``actor`` defaults to the most credited actor."""
    enriched = InputTables(spark, data_dir).stored_enriched(
        "meta_title", "release_year", "cast_names", "genre_names"
    )
    if actor is None:
        actor = enrichment.most_credited_actor(enriched)
    return enrichment.find_movies(enriched, actor, genre)
