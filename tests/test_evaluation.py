"""Test evaluation metrics and blending on recommendation lists small enough to verify by hand."""

from math import log2

import pytest

from reelwright.operators import blending, evaluation
from tests.support import assert_same_rows, make_df, rows_of

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def make_ranked_lists(spark, scores: dict[tuple[str, int], dict[int, float]]):
    rows = [
        (user, model, *entry, None)
        for (model, user), entries in scores.items()
        for entry in entries.items()
    ]
    return blending.rank_scores(make_df(spark, "model_scores", rows))


def test_user_metrics_for_short_list(spark):
    recs_df = make_ranked_lists(spark, {("a", 1): {10: 3.0, 11: 2.0, 12: 1.0}})
    test_df = make_df(spark, RATINGS_SCHEMA, [(1, 11, 5.0), (1, 12, 3.5), (1, 13, 5.0)])
    partial_gain = 2**0.5 - 1
    ndcg = (1 / log2(3) + partial_gain / 2) / (1 + 1 / log2(3) + partial_gain / 2)
    assert_same_rows(
        evaluation.user_metrics(recs_df, test_df, [1, 5]),
        [
            ("a", 1, 1, 0, 0.0, 0.0, 0.0, 0.0, 2),
            ("a", 1, 5, 1, 1 / 3, 0.5, 0.4, ndcg, 2),
        ],
    )


def test_metric_aggregation_handles_users_without_relevant_movies(spark):
    recs_df = make_ranked_lists(
        spark, {("a", 1): {10: 1.0}, ("a", 2): {10: 1.0}, ("b", 3): {10: 1.0}}
    )
    test_df = make_df(spark, RATINGS_SCHEMA, [(1, 10, 4.0), (2, 11, 3.0)])
    models_df = recs_df.select("model_name").distinct()
    accuracy_df = evaluation.mean_accuracy(recs_df, test_df, models_df)
    assert rows_of(accuracy_df, "model_name", "users_served", "f1", "ndcg") == [
        ("a", 2, 1.0, 0.5),
        ("b", 0, 0.0, 0.0),
    ]
    summary_df = evaluation.summarize_metrics(
        evaluation.user_metrics(recs_df, test_df, [10]), models_df, ["f1"], [10]
    )
    assert rows_of(summary_df) == [
        ("a", "f1", 10, 0.5, 0.5, 2),
        ("b", "f1", 10, 0.0, 0.0, 0),
    ]


def test_blend_uses_raw_scores_and_breaks_ties_by_id(spark):
    recs_df = make_ranked_lists(
        spark,
        {
            ("a", 1): {7: 5.0, 8: 1.0},
            ("b", 1): {8: 4.0, 6: 3.0},
            ("ignored", 1): {9: 99.0},
        },
    )
    blended_df = blending.blend(recs_df, {"a": 0.3, "b": 0.5})
    assert_same_rows(blended_df, [(1, 8, 2.3, 1), (1, 6, 1.5, 2), (1, 7, 1.5, 3)])


@pytest.mark.parametrize(
    ("models", "sums"), [(["a", "b", "c"], [10]), (["a", "b"], range(10))]
)
def test_weight_grids(models, sums):
    grid = blending.weight_grid(models, sums)
    assert len({tuple(weight_tenths.values()) for weight_tenths in grid}) == 36
    assert min(min(weight_tenths.values()) for weight_tenths in grid) == 1


def test_model_switches_at_ten_ratings_and_falls_back_when_unavailable(spark):
    model_user_pairs = [
        ("a", 9),
        ("b", 9),
        ("a", 10),
        ("b", 10),
        ("c", 11),
        ("b", 11),
        ("c", 0),
    ]
    recs_df = make_ranked_lists(spark, {pair: {100: 1.0} for pair in model_user_pairs})
    history_df = make_df(
        spark,
        RATINGS_SCHEMA,
        [(user, movie, 3.0) for user in (9, 10, 11) for movie in range(user)],
    )
    switched_df = blending.switch_by_profile(recs_df, history_df, ["a", "b", "c"])
    expected = [(0, "b", "c"), (9, "b", "b"), (10, "a", "a"), (11, "a", "b")]
    assert rows_of(switched_df, "user_id", "chosen_model", "used_model") == expected


def test_select_best_models_breaks_ties_by_name_and_has_null_lead_without_runner_up(
    spark,
):
    metrics_df = make_df(
        spark,
        "model_name string, tied double, alone double",
        [("b", 0.5 + 1e-12, 0.2), ("a", 0.5, 0.0)],
    )
    best_df = evaluation.select_best_models(metrics_df, ["tied", "alone"])
    assert rows_of(best_df, "metric", "best_model", "lead_percent") == [
        ("alone", "b", None),
        ("tied", "a", 0.0),
    ]
