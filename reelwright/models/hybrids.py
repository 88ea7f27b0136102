"""Hybrid recommenders that blend or switch between base models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, Self

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal
from reelwright.models.base import (
    RatingPredictor,
    Recommender,
    lists_of,
    get_distinct_users,
)
from reelwright.models.weight_search import N_TRIALS, BlendScorer
from reelwright.operators import blending
from reelwright.operators.cleaning import PAIR
from reelwright.operators.frames import union_tables
from reelwright.operators.quantiles import as_quantiles, count_scores
from reelwright.runtime.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    choose_concurrency,
)
from reelwright.runtime.session import run_concurrently, freeing_shuffles
from reelwright.settings import LIST_LENGTH


@dataclass(frozen=True)
class WeightedHybrid(RatingPredictor):
    """Blends the base models' scores and rating predictions using fixed weights."""

    models: dict[str, RatingPredictor]
    weights: dict[str, float]

    @classmethod
    def evenly(cls, models: dict[str, RatingPredictor]) -> Self:
        """Create a hybrid that weights all models equally."""
        return cls(models, dict.fromkeys(models, 1 / len(models)))

    @classmethod
    def tuned(
        cls,
        models: dict[str, RatingPredictor],
        recs: DataFrame,
        validation: DataFrame,
        grid: Sequence[Mapping[str, int]],
    ) -> Self:
        """Tune the weights by grid search, scoring the blended ``recs`` against the validation ratings."""
        with scratch_scope(recs.sparkSession), freeing_shuffles(recs.sparkSession):
            best = (
                blending.search_weights(recs, validation, grid)
                .filter("is_best")
                .first()
            )
        return cls(models, {name: best[f"{name}_tenths"] / 10 for name in models})

    @classmethod
    def searched(
        cls,
        models: dict[str, RatingPredictor],
        recs: DataFrame,
        validation: DataFrame,
        n_trials: int = N_TRIALS,
    ) -> Self:
        """Tune continuous weights by Bayesian search, which scales to more models than the grid search in ``tuned``."""
        trials = BlendScorer(recs, validation, list(models)).search(n_trials)
        return cls(models, next(trial.weights for trial in trials if trial.is_best))

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        return self.combine(
            lists_of(
                self.models,
                users,
                history,
                blending.CANDIDATE_MULTIPLIER * n,
                exclude_seen,
            ),
            n,
        )

    def combine(self, recs: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
        """Blend the base models' precomputed recommendations into a top-``n`` list per user."""
        return blending.blend(recs, self.weights, n)

    def predict(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        return blending.blend_estimates(
            pairs, self.estimates(pairs, history), self.weights
        )

    def estimates(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Materialize each model's ``estimate`` for the pairs and union the results, labelled by ``model_name``."""

        def predict_with(name: str) -> DataFrame:
            predictions = self.models[name].predict(pairs, history)
            return predictions.selectExpr(
                f"{literal(name)} AS model_name", *PAIR, "prediction AS estimate"
            )

        jobs = [
            partial(materialize_result, pairs.sparkSession, partial(predict_with, name))
            for name in self.models
        ]
        return union_tables(
            run_concurrently(
                pairs.sparkSession, *jobs, at_once=choose_concurrency(pairs)
            )
        )


@dataclass(frozen=True)
class SwitchingHybrid(RatingPredictor):
    """Routes each user to one of the base models.

    The 'profile' strategy uses the first model for users with at least ``min_ratings`` ratings and the second for
    the rest. If ``stand_in`` is set, it falls back to another model when the selected one has no recommendations.
    The 'confidence' strategy selects the most confident model. Rating predictions always use the 'profile' strategy.
    """

    models: dict[str, RatingPredictor]
    strategy: Literal["profile", "confidence"] = "profile"
    min_ratings: int = 10
    stand_in: bool = True

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        recs = lists_of(
            self.models, users, history, max(n, blending.CONFIDENCE_DEPTH), exclude_seen
        )
        return self.combine(recs, history, n)

    def combine(
        self, recs: DataFrame, history: DataFrame, n: int = LIST_LENGTH
    ) -> DataFrame:
        """Apply the switching strategy to the base models' precomputed recommendations."""
        if self.strategy == "confidence":
            return blending.switch_by_confidence(recs, list(self.models), n)
        selected = blending.switch_by_profile(
            recs, history, list(self.models), n, self.min_ratings
        )
        return (
            selected if self.stand_in else selected.filter("used_model = chosen_model")
        )

    def predict(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        warm_model, cold_model, *_ = self.models
        routed_pairs = materialize(
            blending.choose_by_profile(
                pairs, history, warm_model, cold_model, self.min_ratings
            )
        )
        return union_tables(
            self.models[name].predict(
                routed_pairs.filter(f"chosen_model = {literal(name)}"), history
            )
            for name in (warm_model, cold_model)
        ).select(*pairs.columns, "prediction", "chosen_model")


@dataclass(frozen=True)
class NormalizedHybrid(Recommender):
    """Blends the base models' scores after converting them to quantiles.

    Quantiles are computed against the ``score_counts`` recorded at fit time, so a user's recommendations do not
    depend on the other users in the request.
    """

    models: dict[str, Recommender]
    weights: dict[str, float]
    score_counts: DataFrame

    @classmethod
    def fit(
        cls,
        models: dict[str, Recommender],
        history: DataFrame,
        weights: dict[str, float] | None = None,
    ) -> Self:
        """Fit each model's score distribution over all users in ``history``. Weights are equal by default."""
        return cls(
            models,
            weights or dict.fromkeys(models, 1 / len(models)),
            _fit_score_counts(models, history),
        )

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        recs = lists_of(
            self.models, users, history, blending.CANDIDATE_MULTIPLIER * n, exclude_seen
        )
        return blending.blend_with_counts(
            as_quantiles(recs, self.score_counts), self.weights, n
        )


@dataclass(frozen=True)
class ItemSwitchingHybrid(Recommender):
    """Uses the second of two models for ``cold_movies`` and the first for all others, ranking by score quantile."""

    models: dict[str, Recommender]
    cold_movies: DataFrame
    score_counts: DataFrame

    @classmethod
    def fit(
        cls, models: dict[str, Recommender], history: DataFrame, cold_movies: DataFrame
    ) -> Self:
        """Fit each model's score distribution over all users in ``history``."""
        return cls(
            models,
            materialize(cold_movies.select("movie_id").distinct()),
            _fit_score_counts(models, history),
        )

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        recs = lists_of(
            self.models, users, history, max(n, blending.SEARCH_DEPTH), exclude_seen
        )
        return blending.switch_by_item(
            as_quantiles(recs, self.score_counts), self.cold_movies, *self.models, n=n
        )


def _fit_score_counts(
    models: Mapping[str, Recommender], history: DataFrame
) -> DataFrame:
    return materialize(
        count_scores(
            lists_of(
                models, get_distinct_users(history), history, blending.SEARCH_DEPTH
            )
        )
    )
