import random
import re

from reelwright.operators import blending
from reelwright.operators.quantiles import as_quantiles, count_scores
from reelwright.plans.serving import hybrid_normalized
from tests.support import assert_same_rows, expected_result, make_df, rows_of

LISTS_SCHEMA = "model_name string, user_id bigint, movie_id bigint, score double"


def test_normalized_hybrid_is_invariant_to_monotonic_score_rescaling(
    spark, small_dir, tmp_path
):
    scores = spark.read.parquet(f"{small_dir}/model_scores.parquet")
    rescale_expr = (
        "if(model_name = 'content', 1000 * exp(score) - 5000, score) AS score"
    )
    scores.union(scores).selectExpr("* EXCEPT (score)", rescale_expr).write.parquet(
        f"{tmp_path}/model_scores.parquet"
    )
    assert_same_rows(
        hybrid_normalized(spark, tmp_path),
        expected_result("hybrid_normalized", small_dir),
    )


def test_quantiles_are_exact_with_window_partitioned_by_model_and_range(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (
            rng.choice("aaab"),
            n,
            1,
            rng.choice([0.0, -0.0, 0.25, rng.gauss(), rng.gauss()]),
        )
        for n in range(900)
    ]
    scores = {model: [row[3] for row in rows if row[0] == model] for model in "ab"}
    quantiles = as_quantiles(make_df(spark, LISTS_SCHEMA, rows))
    assert_same_rows(
        quantiles,
        [
            (*row[:3], sum(x <= row[3] for x in scores[row[0]]) / len(scores[row[0]]))
            for row in rows
        ],
    )

    plan = quantiles._jdf.queryExecution().optimizedPlan().toString()
    (window_node,) = (
        line for line in plan.splitlines() if "Window [sum(n_listed" in line
    )
    assert re.search(r"\], \[model_name#\d+, _range#\d+\], \[_row", window_node)


def test_quantiles_of_new_scores_use_reference_distribution(spark):
    score_counts = count_scores(
        make_df(
            spark,
            LISTS_SCHEMA,
            [("a", 1, movie, score) for movie, score in enumerate([1, 2, 2, 4])],
        )
    )
    new_scores = [
        ("a", 2, movie, score) for movie, score in enumerate([0.5, 2, 3, 9])
    ] + [("b", 2, 4, 1.0)]
    quantiles = as_quantiles(make_df(spark, LISTS_SCHEMA, new_scores), score_counts)
    assert rows_of(quantiles, "movie_id", "score") == list(
        enumerate([0, 0.75, 0.75, 1, 0])
    )


def test_cold_start_movies_with_metadata_use_content_model(spark):
    # Movies 1 and 2 are cold-start with enough metadata; 3 has too many ratings, 4 too few labels, 5 is not enriched.
    rating_counts = make_df(
        spark, "movie_id bigint, num_ratings bigint", [(2, 9), (3, 10), (5, 1)]
    )
    label_counts = {1: 5, 2: 6, 3: 6, 4: 4}
    features = [
        (movie, kind)
        for movie, n in label_counts.items()
        for kind in ["actor"] * n + ["number"] * 3
    ]
    cold_movies = blending.find_cold_movies_with_metadata(
        rating_counts, make_df(spark, "movie_id bigint, kind string", features)
    )
    assert rows_of(cold_movies) == [(1,), (2,)]

    recs = [
        ("collab", 7, 1, 1.0),
        ("collab", 7, 3, 0.5),
        ("collab", 7, 5, 0.1),
        ("neural", 7, 2, 1.0),
    ]
    recs += [("content", 7, 4, 0.9), ("content", 7, 2, 0.5), ("content", 7, 1, 0.2)]
    recs += [
        ("content", 8, 4, 0.3),
        ("neural", 8, 3, 1.0),
        ("collab", 9, 1, 0.4),
        ("content", 9, 3, 0.4),
    ]
    assert rows_of(
        blending.switch_by_item(
            make_df(spark, LISTS_SCHEMA, recs), cold_movies, "collab", "content", n=3
        )
    ) == [
        (7, 1, 0.2, 3, "content", "content"),
        (7, 2, 0.5, 1, "content", "content"),
        (7, 3, 0.5, 2, "collab", "collab"),
        (8, 4, 0.3, 1, "collab", "content"),
    ]
