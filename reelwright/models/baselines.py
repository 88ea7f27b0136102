"""Non-personalized baselines for evaluating personalized recommenders."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from reelwright.models.base import Recommender
from reelwright.operators.exploration import movie_totals
from reelwright.operators.partitioning import repartition_by_key
from reelwright.operators.popularity import broadcast_list_to_users
from reelwright.operators.ranking import top_overall
from reelwright.operators.sampling import index_ids
from reelwright.settings import LIST_LENGTH, SEED


@dataclass(frozen=True)
class PopularityBaseline(Recommender):
    """Recommends the movies with the highest rating sum to every user, with score 1. Seen movies are not excluded."""

    totals: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> Self:
        return cls(movie_totals(ratings))

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        top_movies = top_overall(self.totals, ["-rating_sum", "movie_id"], n)
        return broadcast_list_to_users(users, top_movies.selectExpr("*", "1D AS score"))


@dataclass(frozen=True)
class RandomBaseline(Recommender):
    """Samples movies uniformly without replacement per user, with random scores. Seen movies are not excluded."""

    movies: DataFrame
    seed: int

    @classmethod
    def fit(cls, ratings: DataFrame, seed: int = SEED) -> Self:
        return cls(index_ids(ratings, "movie_id", "movie_index"), seed)

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        n_movies = self.movies.count()
        # Sample a position among the remaining indices, then shift it past those already sampled.
        next_index_expr = f"""aggregate(
            sort_array(taken),
            pmod(xxhash64({self.seed}, 'movie', user_id, turn), {n_movies}L - turn),
            (index, earlier) -> if(index >= earlier, index + 1, index))"""
        sample_expr = f"""aggregate(
            slice(sequence(0, {n}), 1, {min(n, n_movies)}),
            CAST(array() AS array<bigint>),
            (taken, turn) -> concat(taken, array({next_index_expr})))"""
        score_expr = f"shiftrightunsigned(xxhash64({self.seed}, 'score', user_id, turn), 11) / pow(2, 53)"
        return (
            repartition_by_key(users, "user_id")
            .selectExpr("user_id", f"posexplode({sample_expr}) AS (turn, movie_index)")
            .join(self.movies, "movie_index")
            .selectExpr(
                "user_id", "movie_id", f"{score_expr} AS score", "turn + 1 AS rank"
            )
        )
