"""Recommendation lists for serving, built from the scores exported by deployed models."""

from collections.abc import Iterable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from reelwright.models.weight_search import N_TRIALS, BlendScorer
from reelwright.operators import blending
from reelwright.operators.cleaning import PAIR
from reelwright.operators.exploration import movie_totals
from reelwright.operators.frames import constant_rows
from reelwright.operators.partitioning import reshuffle_for_skew_join
from reelwright.operators.quantiles import as_quantiles
from reelwright.plans.deployment import Deployment, scored_users
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.settings import DEPLOYED_MODELS, LIST_LENGTH, SEED
from reelwright.sources.store import publish

ESTIMATE_WEIGHTS = MappingProxyType({"collab": 0.5, "content": 0.2, "neural": 0.3})
EQUAL_WEIGHTS = MappingProxyType(
    dict.fromkeys(DEPLOYED_MODELS, 1 / len(DEPLOYED_MODELS))
)


def ranked_lists(
    spark: SparkSession, data_dir: str, n: int = blending.SEARCH_DEPTH
) -> DataFrame:
    """Rank the exported scores into a top-``n`` list per user and model."""
    return blending.rank_scores(InputTables(spark, data_dir).raw("model_scores"), n)


def export_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Enrich each top-``n`` list with titles, years and genres, and save one JSON record per user and model."""
    inputs = InputTables(spark, data_dir)
    catalogue = reshuffle_for_skew_join(inputs.movies.join(inputs.genres, "movie_id"))
    recommendations = materialize(
        blending.format_lists(ranked_lists(spark, data_dir, n), catalogue)
    )
    publish(blending.nest_lists(recommendations), "recommendations", output_dir, "json")
    return recommendations


def hybrid_weighted(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Blend the models' lists into one per user by their weighted scores."""
    return blending.blend(
        ranked_lists(spark, data_dir, blending.CANDIDATE_MULTIPLIER * n), weights, n
    )


def hybrid_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search blend weights in steps of 0.1 and flag those with the best precision on post-scoring ratings."""
    deployment = Deployment(InputTables(spark, data_dir))
    return blending.search_weights(
        deployment.lists,
        deployment.test,
        blending.weight_grid(DEPLOYED_MODELS, sums=[10]),
    )


def hybrid_bayesian_search(
    spark: SparkSession,
    data_dir: str,
    n_trials: int = N_TRIALS,
    batch_trials: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Tune continuous blend weights with Bayesian optimization to maximize precision on post-scoring ratings."""
    deployment = Deployment(InputTables(spark, data_dir))
    scorer = BlendScorer(deployment.lists, deployment.test, DEPLOYED_MODELS)
    trials = enumerate(scorer.search(n_trials, batch_trials, seed), 1)
    rows = [
        (trial_id, *trial.weights.values(), scorer.n_users, trial.score, trial.is_best)
        for trial_id, trial in trials
    ]
    weight_types = {f"{model}_weight": "double" for model in DEPLOYED_MODELS}
    schema = {
        "trial": "int",
        **weight_types,
        "n_users": "bigint",
        "score": "double",
        "is_best": "boolean",
    }
    return constant_rows(spark, rows, schema)


def hybrid_normalized(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Blend the models' lists by quantile-normalized scores, so no model dominates because of its score scale."""
    return blending.blend_with_counts(
        _build_quantile_lists(spark, data_dir, weights, n), weights, n
    )


def hybrid_switch_by_item(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    min_ratings: int = 10,
    min_labels: int = 5,
) -> DataFrame:
    """Use the content model for cold-start movies with enough metadata and the collaborative model for the rest."""
    inputs = InputTables(spark, data_dir)

    def find_cold_movies() -> DataFrame:
        totals = movie_totals(inputs.ratings.filter(f"NOT {inputs.is_after_scoring}"))
        return materialize(
            blending.find_cold_movies_with_metadata(
                totals, inputs.content_cells, min_ratings, min_labels
            )
        )

    models = "collab", "content"
    candidates, cold_movies = run_concurrently(
        spark,
        lambda: _build_quantile_lists(spark, data_dir, models, n),
        find_cold_movies,
    )
    return blending.switch_by_item(candidates, cold_movies, *models, n=n)


def hybrid_predictions(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = ESTIMATE_WEIGHTS
) -> DataFrame:
    """Predict the post-scoring ratings of scored users as the weighted mean of the models' estimates."""
    inputs = InputTables(spark, data_dir)
    post_scoring_ratings = inputs.ratings.filter(inputs.is_after_scoring).select(
        *PAIR, "rating"
    )
    test_ratings = post_scoring_ratings.join(
        reshuffle_for_skew_join(scored_users(inputs)), "user_id", "left_semi"
    )
    return blending.blend_estimates(test_ratings, inputs.raw("model_scores"), weights)


def hybrid_switch_by_profile(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Serve collaborative recommendations to users with enough history and content-based ones to the rest."""
    inputs = InputTables(spark, data_dir)
    history = inputs.ratings.filter(f"NOT {inputs.is_after_scoring}")
    return blending.switch_by_profile(
        materialize(ranked_lists(spark, data_dir, n)), history, DEPLOYED_MODELS, n
    )


def hybrid_switch_by_confidence(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Serve each user recommendations from the model whose top scores have the highest dispersion."""
    candidates = materialize(
        ranked_lists(spark, data_dir, max(n, blending.CONFIDENCE_DEPTH))
    )
    return blending.switch_by_confidence(candidates, DEPLOYED_MODELS, n)


def _build_quantile_lists(
    spark: SparkSession, data_dir: str, models: Iterable[str], n: int
) -> DataFrame:
    depth = max(blending.SEARCH_DEPTH, blending.CANDIDATE_MULTIPLIER * n)
    return as_quantiles(
        materialize(
            ranked_lists(spark, data_dir, depth).filter(blending.model_filter(models))
        )
    )
