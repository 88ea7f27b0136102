"""Evaluate recommendations and rating predictions for all users and models at once.

``recs`` has one row per ``model_name``, ``user_id`` and ``movie_id`` with a ``rank``; ``test`` contains
cleaned holdout ratings; ``models`` has one row per ``model_name`` to report on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.functions.numbers import (
    round_for_comparison,
    harmonic_mean,
    descending_sort_key,
    is_finite,
    percent,
    ratio,
    ratio_or_zero,
)
from reelwright.operators.cleaning import PAIR
from reelwright.operators.frames import with_totals
from reelwright.operators.ranking import number_rows, top_per_group
from reelwright.settings import LIST_LENGTH, RELEVANT_RATING

CUTOFFS = (5, 10, 20)
ACCURACY_METRICS = ("precision", "recall", "f1", "ndcg")
# A model is flagged for drift when its relative F1 drop exceeds this value.
DRIFT_THRESHOLD = 0.02

LIST_KEY = ["model_name", "user_id"]

_IS_RELEVANT = f"rating >= {RELEVANT_RATING}"
# Graded relevance ranges from 0 at two stars to 1 at five stars.
_DISCOUNTED_GAIN = "(pow(2, greatest(0D, rating - 2) / 3) - 1) / log2(rank + 1)"


def user_metrics(
    recs: DataFrame, test: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute hits, precision, recall, F1, NDCG and ``n_relevant`` per model, test user and cutoff ``k``."""
    test = test.select(*PAIR, "rating")
    cutoff_exprs = [
        f"struct({k} AS k, count_if(rank <= {k}) AS n_listed, "
        f"int(count_if(rank <= {k} AND {_IS_RELEVANT})) AS hits, {_dcg_at_k(k)} AS gain)"
        for k in cutoffs
    ]
    labeled_recs = recs.filter(f"rank <= {max(cutoffs)}").join(test, PAIR, "left")
    cutoff_stats = labeled_recs.groupBy(*LIST_KEY).agg(
        *to_aliased_columns(cuts=f"array({', '.join(cutoff_exprs)})")
    )

    top_rated = top_per_group(test, ["user_id"], ["-rating", "movie_id"], max(cutoffs))
    idcg = top_rated.groupBy("user_id").agg(
        *to_aliased_columns(ideals=f"array({', '.join(map(_dcg_at_k, cutoffs))})")
    )
    relevant_counts = test.groupBy("user_id").agg(
        *to_aliased_columns(n_relevant=f"count_if({_IS_RELEVANT})")
    )

    precision = ratio_or_zero("cut.hits", "cut.n_listed")
    recall = ratio_or_zero("cut.hits", "n_relevant")
    return (
        cutoff_stats.join(idcg.join(relevant_counts, "user_id"), "user_id")
        .selectExpr(
            *LIST_KEY,
            "n_relevant",
            "inline(arrays_zip(cuts, ideals)) AS (cut, ideal_gain)",
        )
        .selectExpr(
            *LIST_KEY,
            "cut.k",
            "cut.hits",
            f"{precision} AS precision",
            f"{recall} AS recall",
            f"{harmonic_mean(precision, recall)} AS f1",
            f"{ratio_or_zero('cut.gain', 'ideal_gain')} AS ndcg",
            "n_relevant",
        )
    )


def summarize_metrics(
    per_user: DataFrame,
    models: DataFrame,
    metrics: Sequence[str],
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute each metric's mean and population standard deviation over test users, including those with no hits."""
    group_keys = ["model_name", "metric", "k"]
    metric_stats = (
        per_user.unpivot(["model_name", "k"], list(metrics), "metric", "value")
        .groupBy(*group_keys)
        .agg(
            *to_aliased_columns(
                mean_value="avg(value)",
                std_value="stddev_pop(value)",
                n_users="count(*)",
            )
        )
    )
    all_combinations = models.selectExpr(
        "model_name", f"explode({literal(metrics)}) AS metric"
    ).selectExpr("*", f"explode(CAST({literal(cutoffs)} AS array<int>)) AS k")
    return all_combinations.join(metric_stats, group_keys, "left").fillna(0)


def mean_accuracy(
    recs: DataFrame, test: DataFrame, models: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the number of test users served and each metric's mean and standard deviation at ``k``, per model.

    Precision, recall and F1 exclude users with no relevant movies; NDCG includes them.
    """
    metric_exprs = {
        metric: f"if(n_relevant > 0, {metric}, NULL)" for metric in ACCURACY_METRICS
    } | {"ndcg": "ndcg"}
    aggs = {metric: f"avg({expr})" for metric, expr in metric_exprs.items()}
    aggs |= {
        f"{metric}_std": f"stddev_pop({expr})" for metric, expr in metric_exprs.items()
    }
    stats = (
        user_metrics(recs, test, [k])
        .groupBy("model_name")
        .agg(*to_aliased_columns(users_served="count(*)", **aggs))
    )
    return models.join(stats, "model_name", "left").fillna(0)


def build_scorecard(
    recs: DataFrame, test: DataFrame, models: DataFrame, target_users: DataFrame
) -> DataFrame:
    """Return ``mean_accuracy`` ranked by F1, with the share of ``target_users`` who received recommendations."""
    accuracy = with_totals(
        mean_accuracy(recs, test, models),
        target_users.selectExpr("count(*) AS users_asked"),
    )
    return number_rows(
        accuracy, [descending_sort_key("f1"), "model_name"], "f1_rank", start=1
    ).selectExpr(
        "model_name",
        "users_asked",
        "users_served",
        f"{ratio_or_zero('users_served', 'users_asked')} AS success_rate",
        "* EXCEPT (model_name, users_asked, users_served, f1_rank)",
        "int(f1_rank) AS f1_rank",
    )


def paired_comparison(
    recs: DataFrame,
    test: DataFrame,
    challenger: str,
    incumbent: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return one row comparing the challenger's ``f1`` with ``incumbent_f1``, both computed as in ``mean_accuracy``.

    ``gain`` is their ratio minus 1, or null if ``incumbent_f1`` is 0. Among users scored for both models, ``wins`` and
    ``losses`` count those with a higher and lower F1 under the challenger, and ``t_statistic`` is the paired
    t-statistic. Without an incumbent, every column except ``f1`` is null.
    """
    models = {"own": challenger, "other": incumbent}
    aggs = {
        alias: f"max(f1) FILTER (WHERE model_name = {literal(model)})"
        for alias, model in models.items()
    }
    user_f1 = (
        user_metrics(recs, test, [k])
        .filter("n_relevant > 0")
        .groupBy("user_id")
        .agg(*to_aliased_columns(**aggs))
    )
    f1, incumbent_f1 = (f"coalesce(avg({alias}), 0D)" for alias in models)
    comparison_exprs = {
        "incumbent_f1": incumbent_f1,
        "gain": f"{ratio(f1, incumbent_f1)} - 1",
        "wins": f"count_if({round_for_comparison('own')} > {round_for_comparison('other')})",
        "losses": f"count_if({round_for_comparison('own')} < {round_for_comparison('other')})",
        "t_statistic": ratio(
            "avg(own - other) * sqrt(count(own - other))", "stddev_samp(own - other)"
        ),
    }
    if incumbent is None:
        comparison_exprs = {
            name: f"if(false, {expr}, NULL)" for name, expr in comparison_exprs.items()
        }
    return user_f1.agg(*to_aliased_columns(f1=f1, **comparison_exprs))


def select_best_models(model_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the top two models for each metric and the percentage by which the best one leads."""
    metric_values = model_metrics.unpivot(
        "model_name", list(metrics), "metric", "value"
    )
    top_two = top_per_group(
        metric_values, ["metric"], [descending_sort_key("value"), "model_name"], 2
    )
    pivoted = top_two.groupBy("metric").agg(
        *to_aliased_columns(
            best_model="max(model_name) FILTER (WHERE rank = 1)",
            best_value="max(value) FILTER (WHERE rank = 1)",
            second_model="max(model_name) FILTER (WHERE rank = 2)",
            second_value="max(value) FILTER (WHERE rank = 2)",
        )
    )
    margin = f"if({round_for_comparison('best_value')} = {round_for_comparison('second_value')}, 0D, best_value - second_value)"
    return pivoted.selectExpr("*", f"{percent(margin, 'second_value')} AS lead_percent")


def detect_drift(
    recs: DataFrame,
    baseline: DataFrame,
    recent: DataFrame,
    models: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Flag models whose relative F1 drop from ``baseline`` to ``recent`` ratings exceeds ``threshold``."""
    baseline_f1 = mean_accuracy(recs, baseline, models).selectExpr(
        "model_name", "f1 AS baseline_f1"
    )
    recent_f1 = mean_accuracy(recs, recent, models).selectExpr(
        "model_name", "f1 AS recent_f1"
    )
    return (
        baseline_f1.join(recent_f1, "model_name")
        .selectExpr(
            "*", f"{ratio('baseline_f1 - recent_f1', 'baseline_f1')} AS relative_drop"
        )
        .selectExpr(
            "*",
            f"({round_for_comparison('relative_drop')} > {literal(threshold)}) IS TRUE AS drift",
        )
    )


def rating_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE and MAE of ``prediction`` against ``rating``."""
    return predictions.selectExpr(
        "count(*) AS n_pairs",
        "sqrt(avg(pow(prediction - rating, 2))) AS rmse",
        "avg(abs(prediction - rating)) AS mae",
    )


def errors_by_band(estimates: DataFrame, test: DataFrame) -> DataFrame:
    """Compute error metrics for each model's finite estimates, overall and by actual rating rounded to whole stars."""
    valid_estimates = (
        estimates.filter(is_finite("estimate"))
        .select("model_name", *PAIR, "estimate")
        .distinct()
    )
    errors = valid_estimates.join(test, PAIR).selectExpr(
        "model_name",
        "estimate",
        "abs(estimate - rating) AS error",
        "explode(array('all', string(int(rint(rating))))) AS band",
    )
    return errors.groupBy("model_name", "band").agg(
        *to_aliased_columns(
            n_pairs="count(*)",
            rmse="sqrt(avg(error * error))",
            mae="avg(error)",
            error_std="stddev_samp(error)",
            estimate_mean="avg(estimate)",
            estimate_std="stddev_samp(estimate)",
        )
    )


def _dcg_at_k(k: int) -> str:
    return f"sum(if(rank <= {k} AND rating IS NOT NULL, {_DISCOUNTED_GAIN}, 0D))"
