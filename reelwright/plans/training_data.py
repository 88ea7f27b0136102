"""Splits, samples and sequences for training and testing models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators import sampling, sequences, splits
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.settings import SEED


def split_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly split the ratings into exactly 80 percent train and 20 percent test."""
    return splits.split_random(InputTables(spark, data_dir).stored_ratings, seed=seed)


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings into the oldest 80 percent for training and the newest 20 percent for testing."""
    return splits.split_temporal(
        materialize(InputTables(spark, data_dir).ratings.drop("line_no"))
    )


def split_leave_one_out(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out one random rating for each user with at least ten ratings."""
    return splits.split_leave_one_out(
        InputTables(spark, data_dir).ratings.drop("rated_at", "line_no"), seed=seed
    )


def split_three_way(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly split the ratings into 70 percent train, 15 percent validation and 15 percent test."""
    return splits.split_three_way(
        InputTables(spark, data_dir).stored_ratings, seed=seed
    )


def split_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the split methods by split size and by train/test overlap of users and movies."""
    ratings = materialize(
        InputTables(spark, data_dir).ratings.drop("rating", "line_no")
    )
    split_fns = {
        "random": splits.split_random,
        "temporal": splits.split_temporal,
        "user_based": splits.split_leave_one_out,
    }
    results = run_concurrently(
        spark, *(partial(split_fn, ratings) for split_fn in split_fns.values())
    )
    return splits.overlap_report(dict(zip(split_fns, results)))


def evaluation_samples(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Draw fixed-size samples of test users and test ratings for quick evaluations."""
    return sampling.evaluation_samples(
        splits.part(split_random(spark, data_dir), "test"), seed=seed
    )


def id_index_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to users and movies in order of first appearance."""
    return sampling.index_by_appearance(
        materialize(InputTables(spark, data_dir).ratings.drop("rating", "rated_at"))
    )


def implicit_training_set(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Build binary examples from the ratings, plus an equal number of negative samples from unrated pairs."""
    return sampling.implicit_examples(InputTables(spark, data_dir).stored_ratings, seed)


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's sequence of liked movies in chronological order."""
    return sequences.user_sequences(InputTables(spark, data_dir).ratings)


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sequences into fixed-length history windows with the next movie as the target."""
    return sequences.sequence_samples(
        sequences.sequence_steps(InputTables(spark, data_dir).ratings)
    )
