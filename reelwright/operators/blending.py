"""Combine ranked recommendations from multiple models.

``recommendations`` has one row per ``model_name``, ``user_id`` and ``movie_id`` with a ``score`` and a ``rank``.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from reelwright.functions.columns import (
    literal,
    lookup,
    to_aliased_columns,
    collect_sorted_list,
)
from reelwright.functions.numbers import (
    round_for_comparison,
    round_half_even,
    descending_sort_key,
    is_finite,
    ratio,
    ratio_or_zero,
)
from reelwright.operators.cleaning import PAIR
from reelwright.operators.evaluation import CUTOFFS
from reelwright.operators.frames import with_totals
from reelwright.operators.partitioning import (
    reshuffle_for_skew_join,
    repartition_by_key,
)
from reelwright.operators.popularity import BY_SCORE
from reelwright.operators.ranking import first_per_group, top_overall, top_per_group
from reelwright.runtime.scratch import materialize
from reelwright.settings import DEFAULT_RATING, LIST_LENGTH, RELEVANT_RATING

# Number of candidates taken from each model, as a multiple of the blended list length.
CANDIDATE_MULTIPLIER = 2
# Number of recommendations per model and user required for a weight search.
SEARCH_DEPTH = CANDIDATE_MULTIPLIER * max(CUTOFFS)
# Number of top scores whose standard deviation is used as a model's confidence.
CONFIDENCE_DEPTH = 5


def rank_scores(scores: DataFrame, n: int = SEARCH_DEPTH) -> DataFrame:
    """Rank exported scores into top-``n`` lists, dropping duplicate rows and non-finite scores."""
    valid_scores = (
        scores.filter(is_finite("score"))
        .select("model_name", *PAIR, "score")
        .distinct()
    )
    return top_per_group(
        valid_scores, ["model_name", "user_id"], ["-score", "movie_id"], n
    )


def format_lists(recommendations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Round scores and add title, year and genres for display. Unknown movies get a placeholder title."""
    return recommendations.join(catalogue, "movie_id", "left").selectExpr(
        "model_name",
        *PAIR,
        "rank",
        f"{round_half_even('score', 3)} AS score",
        "coalesce(clean_title, concat('Movie ', movie_id)) AS title",
        "release_year",
        "coalesce(genres_list, array()) AS genres",
    )


def nest_lists(formatted: DataFrame) -> DataFrame:
    """Return one record per model and user, with the formatted movies nested in rank order."""
    movie_expr = "struct(rank, movie_id, score, title, release_year, genres)"
    return formatted.groupBy("model_name", "user_id").agg(
        *to_aliased_columns(movies=collect_sorted_list(movie_expr, "rank"))
    )


def blend(
    recommendations: DataFrame, weights: Mapping[str, float], n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` movies by the weighted sum of model scores. Scores are not normalized."""
    return blend_with_counts(recommendations, weights, n).drop("n_models")


def blend_with_counts(
    recommendations: DataFrame, weights: Mapping[str, float], n: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``blend`` result with ``n_models``, the number of models that recommended each movie."""
    candidates = recommendations.filter(
        f"rank <= {CANDIDATE_MULTIPLIER * n} AND {model_filter(weights)}"
    )
    # Each user has few candidates, so a single shuffle by user covers both the aggregation and the ranking.
    grouped = candidates.repartition("user_id").groupBy(*PAIR)
    blended = grouped.agg(
        *to_aliased_columns(
            score=f"sum({lookup(weights, 'model_name')} * score)",
            n_models="int(count(*))",
        )
    )
    return top_per_group(blended, ["user_id"], BY_SCORE, n)


def weight_grid(models: Sequence[str], sums: Iterable[int]) -> list[dict[str, int]]:
    """Return all combinations of positive model weights, in integer tenths, whose total is in ``sums``."""
    allowed_sums = set(sums)
    combinations = product(range(1, max(allowed_sums) + 1), repeat=len(models))
    return [
        dict(zip(models, tenths))
        for tenths in combinations
        if sum(tenths) in allowed_sums
    ]


def get_validation_candidates(
    recommendations: DataFrame, validation: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return candidates for users in the validation set, with an array of per-model ``scores`` (0 where missing)."""
    validation_users = validation.select("user_id").distinct()
    candidates = recommendations.filter(
        f"rank <= {SEARCH_DEPTH} AND {model_filter(models)}"
    ).join(validation_users, "user_id")
    score_exprs = ", ".join(
        f"sum(if(model_name = {literal(model)}, score, 0D))" for model in models
    )
    return candidates.groupBy(*PAIR).agg(
        *to_aliased_columns(scores=f"array({score_exprs})")
    )


def search_weights(
    recommendations: DataFrame, validation: DataFrame, grid: Sequence[Mapping[str, int]]
) -> DataFrame:
    """Score each combination in a ``weight_grid`` by its blend's mean precision@k across all cutoffs."""
    models = list(grid[0])
    candidates = materialize(
        get_validation_candidates(recommendations, validation, models)
    )
    hits = materialize(
        candidates.join(
            validation.filter(f"rating >= {RELEVANT_RATING}"), PAIR, "left_semi"
        )
    )

    ranks = _blended_ranks(
        hits, candidates, [[tenths[model] / 10 for model in models] for tenths in grid]
    )
    precision_expr = " + ".join(f"count_if(rank <= {k}) / {k}" for k in CUTOFFS)
    precision_sums = ranks.groupBy("trial").agg(
        *to_aliased_columns(precision_sum=f"({precision_expr}) / {len(CUTOFFS)}")
    )

    trials = recommendations.sparkSession.sql(
        f"SELECT posexplode({literal(list(grid))}) AS (trial, tenths)"
    )
    results = with_totals(
        trials.join(precision_sums, "trial", "left"),
        candidates.selectExpr("count(DISTINCT user_id) AS n_users"),
    ).selectExpr(
        "tenths", "n_users", f"{ratio_or_zero('precision_sum', 'n_users')} AS score"
    )
    return top_overall(
        results, [descending_sort_key("score"), "tenths"], len(grid)
    ).selectExpr(
        *(f"int(tenths.`{model}`) AS `{model}_tenths`" for model in models),
        "n_users",
        "score",
        "rank = 1 AS is_best",
    )


def blend_estimates(
    pairs: DataFrame, estimates: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Predict each user-movie pair's rating as the weighted mean of the models' finite ``estimate`` values."""
    valid_estimates = estimates.filter(
        f"{is_finite('estimate')} AND {model_filter(weights)}"
    )
    weight_expr = lookup(weights, "model_name")
    weighted_means = (
        valid_estimates.select("model_name", *PAIR, "estimate")
        .distinct()
        .groupBy(*PAIR)
        .agg(
            *to_aliased_columns(
                mean=ratio(f"sum({weight_expr} * estimate)", f"sum({weight_expr})"),
                n="count(*)",
            )
        )
    )
    return pairs.join(weighted_means, PAIR, "left").selectExpr(
        *pairs.columns,
        f"coalesce(mean, {DEFAULT_RATING}D) AS prediction",
        "int(coalesce(n, 0)) AS n_models",
    )


def choose_by_profile(
    df: DataFrame,
    history: DataFrame,
    warm_model: str,
    cold_model: str,
    min_ratings: int = 10,
) -> DataFrame:
    """Add ``chosen_model``: ``warm_model`` for users with at least ``min_ratings`` ratings, else ``cold_model``."""
    rating_counts = reshuffle_for_skew_join(
        history.groupBy("user_id").agg(*to_aliased_columns(n_rated="count(*)"))
    )
    model_expr = (
        f"if(n_rated >= {min_ratings}, {literal(warm_model)}, {literal(cold_model)})"
    )
    return df.join(rating_counts, "user_id", "left").selectExpr(
        *df.columns, f"{model_expr} AS chosen_model"
    )


def switch_by_profile(
    recommendations: DataFrame,
    history: DataFrame,
    models: Sequence[str],
    n: int = LIST_LENGTH,
    min_ratings: int = 10,
) -> DataFrame:
    """Use the first model for users with at least ``min_ratings`` ratings and the second for cold-start users.

    If the chosen model has no recommendations for a user, fall back to the first of ``models`` that does.
    """
    available_models = recommendations.filter(
        f"rank = 1 AND {model_filter(models)}"
    ).select("user_id", "model_name")
    routed = choose_by_profile(
        available_models, history, models[0], models[1], min_ratings
    )
    selected_models = first_per_group(
        routed, ["user_id"], ["model_name != chosen_model", _model_position(models)]
    )
    return _select_model_lists(recommendations, selected_models, n).select(
        *PAIR, "score", "rank", "chosen_model", "used_model"
    )


def switch_by_confidence(
    recommendations: DataFrame, models: Sequence[str], n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's recommendations from the model whose top scores have the highest standard deviation."""
    confidences = (
        recommendations.filter(f"rank <= {CONFIDENCE_DEPTH} AND {model_filter(models)}")
        .groupBy("user_id", "model_name")
        .agg(*to_aliased_columns(confidence=round_for_comparison("stddev_pop(score)")))
    )
    selected_models = first_per_group(
        confidences, ["user_id"], ["-confidence", _model_position(models)]
    )
    return _select_model_lists(recommendations, selected_models, n).select(
        *PAIR, "score", "rank", "used_model", "confidence"
    )


def find_cold_movies_with_metadata(
    totals: DataFrame,
    content_features: DataFrame,
    min_ratings: int = 10,
    min_labels: int = 5,
) -> DataFrame:
    """Return movies with fewer than ``min_ratings`` ratings and at least ``min_labels`` genre, actor or director labels."""
    with_metadata = (
        content_features.filter("kind != 'number'")
        .groupBy("movie_id")
        .count()
        .filter(f"count >= {min_labels}")
    )
    with_counts = with_metadata.join(totals, "movie_id", "left")
    return with_counts.filter(f"coalesce(num_ratings, 0) < {min_ratings}").select(
        "movie_id"
    )


def switch_by_item(
    recommendations: DataFrame,
    cold_movies: DataFrame,
    warm_model: str,
    cold_model: str,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Build one list per user, using ``cold_model`` for the stored ``cold_movies`` and ``warm_model`` for the rest.

    Both models must score on the same scale. A movie's ``chosen_model`` is the same for all users, but a user
    covered by only one model falls back to that model's full list, so ``used_model`` may differ from it.
    """
    flagged = recommendations.filter(model_filter([warm_model, cold_model])).join(
        cold_movies.selectExpr("movie_id", "true AS is_cold"), "movie_id", "left"
    )
    routed = flagged.selectExpr(
        *PAIR,
        "score",
        f"if(is_cold, {literal(cold_model)}, {literal(warm_model)}) AS chosen_model",
        "model_name AS used_model",
        "size(collect_set(model_name) OVER (PARTITION BY user_id)) AS n_lists",
    )
    merged = top_per_group(
        routed.filter("used_model = chosen_model OR n_lists = 1"),
        ["user_id"],
        BY_SCORE,
        n,
    )
    return merged.select(*PAIR, "score", "rank", "chosen_model", "used_model")


def model_filter(models: Iterable[str]) -> str:
    """Return a SQL predicate that matches rows from the given models."""
    return f"model_name IN ({', '.join(map(literal, models))})"


def _blended_ranks(
    hits: DataFrame, candidates: DataFrame, trials: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute each hit's rank in its user's blended list for every ``trial`` of weights.

    This avoids building or sorting the lists: a hit's rank is one plus the number of candidates that
    outrank it, and each user has at most ``SEARCH_DEPTH`` candidates per model.
    """

    def build_score_expr(column: str) -> str:
        return round_for_comparison(
            " + ".join(
                f"weights[{index}] * {column}[{index}]"
                for index in range(len(trials[0]))
            )
        )

    other_candidates = candidates.selectExpr(
        "user_id", "movie_id AS rival_id", "scores AS rival_scores"
    )
    return (
        repartition_by_key(hits, "user_id")
        .join(other_candidates, "user_id")
        .selectExpr("*", f"posexplode({literal(trials)}) AS (trial, weights)")
        .selectExpr(
            "*",
            f"{build_score_expr('scores')} AS own",
            f"{build_score_expr('rival_scores')} AS other",
        )
        .groupBy("trial", *PAIR)
        .agg(
            *to_aliased_columns(
                rank="1 + count_if(other > own OR other = own AND rival_id < movie_id)"
            )
        )
    )


def _select_model_lists(
    recommendations: DataFrame, selected_models: DataFrame, n: int
) -> DataFrame:
    top_n = recommendations.filter(f"rank <= {n}").join(
        selected_models, ["user_id", "model_name"]
    )
    return top_n.withColumnRenamed("model_name", "used_model")


def _model_position(models: Sequence[str]) -> str:
    return f"array_position({literal(list(models))}, model_name)"
