"""Bayesian search for blend weights.

Each user's candidates (a few dozen per model) are collected into one row up front. Each batch of trials then
scans those rows once without shuffling them, and returns only one count per trial and cutoff to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.functions.numbers import COMPARISON_DECIMALS, descending_sort_key
from reelwright.models.surrogate import maximize
from reelwright.operators.blending import get_validation_candidates
from reelwright.operators.cleaning import PAIR
from reelwright.operators.evaluation import CUTOFFS
from reelwright.operators.partitioning import repartition_by_key
from reelwright.runtime.scratch import materialize
from reelwright.settings import RELEVANT_RATING, SEED

N_TRIALS = 30


class WeightTrial(NamedTuple):
    weights: dict[str, float]
    score: float
    is_best: bool


class BlendScorer:
    """Scores weight vectors by the mean precision@k of the blended ``recommendations`` across all cutoffs.

    Precision is averaged over the ``n_users`` who have both recommendations and a ``validation`` rating.
    If there are no such users, every score is 0.
    """

    def __init__(
        self, recommendations: DataFrame, validation: DataFrame, models: Sequence[str]
    ):
        self.models = list(models)
        relevant = validation.filter(f"rating >= {RELEVANT_RATING}").selectExpr(
            *PAIR, "true AS is_hit"
        )
        labeled = get_validation_candidates(recommendations, validation, models).join(
            relevant, PAIR, "left"
        )
        agg_exprs = to_aliased_columns(
            candidates="collect_list(struct(movie_id, scores, is_hit))",
            has_hit="count(is_hit) > 0",
        )
        user_candidates = materialize(
            repartition_by_key(labeled, "user_id").groupBy("user_id").agg(*agg_exprs)
        )
        self.n_users = user_candidates.count()
        self._hopeful = user_candidates.filter("has_hit")

    def __call__(self, weight_vectors: Sequence[Sequence[float]]) -> list[float]:
        """Return the score of each weight vector. Weights must be in the same order as ``models``."""
        score_expr = " + ".join(
            f"weights[{i}] * offer.scores[{i}]" for i in range(len(self.models))
        )
        entries_expr = f"transform(candidates, offer -> struct({descending_sort_key(score_expr)}, offer.movie_id, offer.is_hit))"
        hit_flags_expr = f"slice(sort_array({entries_expr}), 1, {max(CUTOFFS)}).is_hit"
        hit_counts = (
            self._hopeful.selectExpr(
                "candidates",
                f"posexplode({literal(weight_vectors)}) AS (trial, weights)",
            )
            .selectExpr("trial", f"posexplode({hit_flags_expr}) AS (place, is_hit)")
            .filter("is_hit")
            .groupBy("trial")
            .agg(
                *to_aliased_columns(
                    **{f"within_{k}": f"count_if(place < {k})" for k in CUTOFFS}
                )
            )
        )
        precision_sums = {
            trial: sum(n / k for n, k in zip(counts, CUTOFFS))
            for trial, *counts in hit_counts.collect()
        }
        return [
            precision_sums.get(trial, 0) / len(CUTOFFS) / max(1, self.n_users)
            for trial in range(len(weight_vectors))
        ]

    def search(
        self, n_trials: int = N_TRIALS, batch_size: int = 2, seed: int = SEED
    ) -> list[WeightTrial]:
        """Search positive weights that sum to 1, starting with equal weights. Ties resolve to the earliest trial.

        After the initial batch, previous scores are used to select ``batch_size`` weight vectors for each scan.
        """
        weights, scores = (
            array.tolist()
            for array in maximize(self, len(self.models), n_trials, batch_size, seed)
        )
        best_trial = max(
            range(n_trials), key=lambda trial: round(scores[trial], COMPARISON_DECIMALS)
        )
        return [
            WeightTrial(dict(zip(self.models, weights[i])), scores[i], i == best_trial)
            for i in range(n_trials)
        ]
