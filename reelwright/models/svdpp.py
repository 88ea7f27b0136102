"""SVD++, a factor model that also learns from implicit feedback: which movies a user rated, regardless of rating.

A prediction is ``mean + user bias + movie bias + movie factors . (user factors + feedback)``. The feedback is the
sum of the implicit factors of the user's rated movies divided by the square root of their count (Koren,
"Factorization meets the neighborhood", 2008).
"""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal
from reelwright.functions.numbers import clip_rating
from reelwright.models.base import RatingPredictor
from reelwright.models.factors import FactorModel
from reelwright.models.svdpp_learner import SvdppLearner
from reelwright.models.training import SHARD_EXAMPLES, Trainer
from reelwright.operators.cleaning import PAIR
from reelwright.settings import DEFAULT_RATING, LIST_LENGTH, SEED

TERMS = ("user_bias", "movie_bias", "explicit_part", "implicit_part")


@dataclass(frozen=True)
class SvdppSettings:
    factors: int = 100
    passes: int = 20
    learning_rate: float = 0.005
    regularization: float = 0.02


@dataclass(frozen=True)
class SvdppModel(RatingPredictor):
    """A fitted SVD++ model, keyed by natural id.

    ``users`` holds bias, factors and feedback; ``movies`` holds bias, factors and implicit factors.
    """

    users: DataFrame
    movies: DataFrame
    mean_rating: float
    parameters: dict

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: SvdppSettings = SvdppSettings(),
        seed: int = SEED,
        shard_ratings: int = SHARD_EXAMPLES,
    ) -> Self:
        """Fit on cleaned, materialized ratings. Apart from rounding, the model does not depend on ``shard_ratings``."""
        mean_rating = ratings.selectExpr(
            f"coalesce(avg(rating), {DEFAULT_RATING}D)"
        ).first()[0]
        learner = SvdppLearner(
            settings.factors,
            settings.learning_rate,
            settings.regularization,
            mean_rating,
            seed,
        )
        trainer = Trainer(
            ratings.select(*PAIR, "rating"), [learner], "user_id", shard_ratings
        )
        weights = trainer.fit(
            settings.passes, successors=[replace(learner, learning_rate=0.0)]
        )
        # An extra epoch with a zero learning rate recomputes every user's feedback from the final implicit factors.
        final_weights = weights.trained(1)
        weights.discard()
        users, movies = final_weights.finish(user="user_id", movie="movie_id")

        n_factors = settings.factors
        common_exprs = "vector[1] AS bias", f"slice(vector, 3, {n_factors}) AS factors"
        return cls(
            users.selectExpr(
                "user_id",
                *common_exprs,
                f"slice(vector, {3 + n_factors}, {n_factors}) AS feedback",
            ),
            movies.selectExpr(
                "movie_id",
                *common_exprs,
                f"slice(vector, {3 + n_factors}, {n_factors}) AS implicit_factors",
            ),
            mean_rating,
            {**asdict(settings), "seed": seed},
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Add whether both ids are ``known``, the ``TERMS`` columns, and the ``prediction`` (their sum plus the mean).

        Terms that depend on an unknown id are 0. The prediction is clipped to the rating scale.
        """
        movie_params = self.movies.selectExpr(
            "movie_id", "bias AS _movie_bias", "factors AS _traits"
        )
        user_params = self.users.selectExpr(
            "user_id",
            "bias AS _user_bias",
            "factors AS _taste",
            "feedback AS _feedback",
        )
        joined = pairs.join(movie_params, "movie_id", "left").join(
            user_params, "user_id", "left"
        )
        terms = joined.selectExpr(
            *pairs.columns,
            "_taste IS NOT NULL AND _traits IS NOT NULL AS known",
            "coalesce(double(_user_bias), 0D) AS user_bias",
            "coalesce(double(_movie_bias), 0D) AS movie_bias",
            f"{self._product('_traits', '_taste')} AS explicit_part",
            f"{self._product('_traits', '_feedback')} AS implicit_part",
        )
        prediction_expr = " + ".join([literal(self.mean_rating), *TERMS])
        return terms.selectExpr("*", f"{clip_rating(prediction_expr)} AS prediction")

    def predict(self, pairs: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Return the output of ``explain`` without the ``TERMS`` columns."""
        return self.explain(pairs).drop(*TERMS)

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return each user's top-n movies by predicted rating. Unknown users get no recommendations."""
        return self._folded().recommend(users, history, n, exclude_seen)

    def for_strangers(self, n: int = LIST_LENGTH) -> DataFrame:
        return self._folded().for_strangers(n)

    def _folded(self) -> FactorModel:
        """Build an equivalent ``FactorModel`` by adding each user's feedback to their factors."""
        user_factors_expr = (
            "zip_with(factors, feedback, (own, implied) -> own + implied)"
        )
        users = self.users.selectExpr(
            "user_id", f"array(bias) || {user_factors_expr} AS vector"
        )
        movies = self.movies.selectExpr("movie_id", "array(bias) || factors AS vector")
        return FactorModel(users, movies, self.mean_rating, self.parameters)

    def _product(self, left: str, right: str) -> str:
        indices = f"sequence(0, {self.parameters['factors'] - 1})"
        return f"coalesce(aggregate({indices}, 0D, (total, i) -> total + double({left}[i]) * {right}[i]), 0D)"
