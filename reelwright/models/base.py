"""Base classes and shared helpers for recommenders."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal
from reelwright.operators.frames import union_tables
from reelwright.runtime.scratch import (
    materialize,
    materialize_result,
    choose_concurrency,
)
from reelwright.runtime.session import run_concurrently
from reelwright.settings import LIST_LENGTH

LIST_COLUMNS = ("user_id", "movie_id", "score", "rank")


class Recommender(ABC):
    """A fitted model. Subclasses are dataclasses, which ``reelwright.models.persistence`` saves and loads."""

    @abstractmethod
    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return up to ``n`` rows of (user_id, movie_id, score, rank) for each of the distinct ``users``.

        ``history`` holds cleaned ratings. With ``exclude_seen``, personalized recommenders exclude the movies a
        user has rated in it. Both DataFrames may be read more than once, so materialize them first.
        """

    def for_strangers(self, n: int = LIST_LENGTH) -> DataFrame | None:
        """Return fallback (movie_id, score, rank) rows for cold-start users, if ``recommend`` omits those users."""
        return None


class RatingPredictor(Recommender):
    """A recommender that can also predict individual ratings."""

    @abstractmethod
    def predict(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to distinct (user_id, movie_id) pairs."""


def lists_of(
    models: Mapping[str, Recommender],
    users: DataFrame,
    history: DataFrame,
    n: int,
    exclude_seen: bool = True,
) -> DataFrame:
    """Materialize and union the recommendations of several models, labeled by ``model_name``."""

    def build_recommendations(name: str) -> DataFrame:
        recommendations = models[name].recommend(users, history, n, exclude_seen)
        return recommendations.selectExpr(
            f"{literal(name)} AS model_name", *LIST_COLUMNS
        )

    steps = [
        partial(
            materialize_result, users.sparkSession, partial(build_recommendations, name)
        )
        for name in models
    ]
    return union_tables(
        run_concurrently(
            users.sparkSession, *steps, at_once=choose_concurrency(history)
        )
    )


def get_distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct user ids in ``ratings`` as a materialized DataFrame."""
    return materialize(ratings.select("user_id").distinct())
