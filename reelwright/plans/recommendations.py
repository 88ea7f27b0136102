"""Content-based, popularity-based and sequential recommendations that require no training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.models.baselines import PopularityBaseline, RandomBaseline
from reelwright.models.content import (
    PREDICTION_NEIGHBOURS,
    CANDIDATE_NEIGHBOURS,
    NeighbourRecommender,
)
from reelwright.operators import popularity, sequences, splits
from reelwright.operators.exploration import movie_totals
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize, materialize_result
from reelwright.runtime.session import run_concurrently
from reelwright.settings import LIST_LENGTH, SEED
from reelwright.similarity.neighbours import (
    ANY_SIMILARITY,
    MIN_SIMILARITY_INCLUSIVE,
    nearest_movies,
)


def materialize_text_neighbours(
    inputs: InputTables, k: int = CANDIDATE_NEIGHBOURS
) -> DataFrame:
    """Materialize each movie's ``k`` nearest neighbours for the text recommender."""
    return materialize_result(
        inputs.spark,
        partial(nearest_movies, inputs.text_vectors, k, MIN_SIMILARITY_INCLUSIVE),
    )


def materialize_metadata_neighbours(
    inputs: InputTables, k: int = CANDIDATE_NEIGHBOURS
) -> DataFrame:
    """Materialize each movie's ``k`` nearest neighbours for the metadata recommender."""
    return materialize_result(
        inputs.spark,
        partial(nearest_movies, inputs.metadata_vectors, k, ANY_SIMILARITY),
    )


def text_recommendations(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH, exclude_seen: bool = True
) -> DataFrame:
    """Recommend movies by overview similarity to each user's liked movies, falling back to popular movies."""
    inputs = InputTables(spark, data_dir)
    ratings, neighbours = run_concurrently(
        spark,
        lambda: inputs.stored_ratings,
        lambda: materialize_text_neighbours(inputs),
    )
    model = NeighbourRecommender(neighbours, movie_totals(ratings))
    return model.with_fallback(
        model.personal_lists(ratings, n, exclude_seen),
        ratings.select("user_id").distinct(),
        n,
    )


def metadata_recommendations(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH, exclude_seen: bool = True
) -> DataFrame:
    """Recommend movies by genre and numeric feature similarity to each user's liked movies."""
    inputs = InputTables(spark, data_dir)
    ratings, neighbours = run_concurrently(
        spark,
        lambda: inputs.stored_ratings,
        lambda: materialize_metadata_neighbours(inputs),
    )
    return NeighbourRecommender(neighbours).personal_lists(ratings, n, exclude_seen)


def text_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from the same user's ratings of movies with similar overviews."""
    inputs = InputTables(spark, data_dir)
    split, neighbours = run_concurrently(
        spark,
        lambda: materialize(splits.split_random(inputs.stored_ratings)),
        lambda: materialize_text_neighbours(inputs, PREDICTION_NEIGHBOURS),
    )
    return NeighbourRecommender(neighbours).predict(
        splits.part(split, "test"), splits.part(split, "train")
    )


def popularity_baseline(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the same most popular movies to every user."""
    ratings = InputTables(spark, data_dir).ratings
    return PopularityBaseline.fit(ratings).recommend(
        ratings.select("user_id").distinct(), ratings, n
    )


def random_baseline(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH, seed: int = SEED
) -> DataFrame:
    """Recommend a separate random sample of movies to each user."""
    ratings = InputTables(spark, data_dir).stored_ratings
    recommendations = RandomBaseline.fit(ratings, seed).recommend(
        ratings.select("user_id").distinct(), ratings, n
    )
    return recommendations.select("user_id", "rank", "movie_id", "score")


def popular_fallback(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """List the popular, highly rated movies served when no personalized recommendations are available."""
    return popularity.popular_fallback(InputTables(spark, data_dir).movie_totals, n)


def popular_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank popular movies within each genre, and rank genres by their number of popular movies."""
    inputs = InputTables(spark, data_dir)
    return popularity.popular_by_genre(
        popularity.popular_movies(inputs.movie_totals), inputs.enriched
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend popular movies to each new user, diversified across their preferred genres."""
    inputs = InputTables(spark, data_dir)
    popular = popularity.popular_movies(inputs.movie_totals)
    return popularity.cold_start_lists(
        inputs.raw("signups"), popular, inputs.enriched, n
    )


def next_movie_transitions(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend movies to follow each user's last liked movie, using first-order transitions across all users."""
    steps = materialize(sequences.sequence_steps(InputTables(spark, data_dir).ratings))
    return sequences.next_movies(steps, sequences.transitions(steps), n)
