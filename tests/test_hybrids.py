import pytest

from reelwright.models.base import LIST_COLUMNS, lists_of
from reelwright.models.baselines import PopularityBaseline, RandomBaseline
from reelwright.models.content import NeighbourRecommender
from reelwright.models.factors import FactorModel
from reelwright.models.hybrids import (
    ItemSwitchingHybrid,
    NormalizedHybrid,
    SwitchingHybrid,
    WeightedHybrid,
)
from reelwright.models.persistence import load_model, save_models
from reelwright.sources.store import Store
from tests.support import assert_same_rows, make_df, rows_of


@pytest.fixture(scope="module")
def history(spark):
    return make_df(
        spark,
        "user_id bigint, movie_id bigint, rating double",
        [(1, 10, 5.0), (1, 11, 1.0), (2, 10, 4.0)],
    )


@pytest.fixture(scope="module")
def users(spark):
    return make_df(spark, "user_id bigint", [(1,), (2,), (3,)])


@pytest.fixture(scope="module")
def members(spark):
    """Build the hybrids' member models.

    For users 1 and 2, 'factor' predicts 4 for movie 12 and 2 for movie 13.
    In 'text', movie 10 is more similar to movie 13 than to movie 12.
    """
    user_factors_df = make_df(
        spark, "user_id bigint, vector array<float>", [(1, [0.0, 1.0]), (2, [0.0, 1.0])]
    )
    movie_factors_df = make_df(
        spark,
        "movie_id bigint, vector array<float>",
        [(12, [0.5, 0.5]), (13, [0.0, -1.0])],
    )
    neighbours = [
        (10, 13, 0.8, 1),
        (10, 12, 0.2, 2),
        (12, 10, 0.75, 1),
        (12, 11, 0.25, 2),
    ]
    neighbours = make_df(
        spark,
        "movie_id bigint, neighbour_id bigint, similarity double, rank int",
        neighbours,
    )
    return {
        "factor": FactorModel(user_factors_df, movie_factors_df, 3.0, {"factors": 1}),
        "text": NeighbourRecommender(neighbours),
    }


def test_weighted_hybrid_recommendations(members, users, history):
    recs_df = WeightedHybrid(members, {"factor": 0.1, "text": 0.4}).recommend(
        users, history, n=1
    )
    assert_same_rows(recs_df, [(1, 13, 0.52, 1), (2, 12, 0.464, 1)])


@pytest.mark.parametrize(
    ("strategy", "for_novice"), [("profile", "text"), ("confidence", "factor")]
)
def test_switching_hybrid_recommendations(
    members, users, history, strategy, for_novice
):
    recs_df = SwitchingHybrid(members, strategy, min_ratings=2).recommend(
        users, history, n=1
    )
    assert rows_of(recs_df, "user_id", "used_model") == [(1, "factor"), (2, for_novice)]


def test_hybrid_predictions(members, users, history):
    pairs_df = users.selectExpr("user_id", "12L AS movie_id")
    blended_df = WeightedHybrid.evenly(members).predict(pairs_df, history)
    assert rows_of(blended_df, "user_id", "prediction") == [
        (1, 4.0),
        (2, 4.0),
        (3, 3.25),
    ]
    switched_df = SwitchingHybrid(members, min_ratings=2).predict(pairs_df, history)
    assert rows_of(switched_df) == [
        (1, 12, 4.0, "factor"),
        (2, 12, 4.0, "text"),
        (3, 12, 3.0, "text"),
    ]


def test_weight_search_favours_model_that_recommends_relevant_movies(spark, members):
    rows = [
        (name, 1, 100 * index + rank, 1 / rank, rank)
        for index, name in enumerate(members)
        for rank in range(1, 21)
    ]
    recs_df = make_df(
        spark,
        "model_name string, user_id bigint, movie_id bigint, score double, rank int",
        rows,
    )
    relevant_df = recs_df.filter("model_name = 'text'").selectExpr(
        "user_id", "movie_id", "5D AS rating"
    )
    assert (
        WeightedHybrid.searched(members, recs_df, relevant_df, n_trials=9).weights[
            "text"
        ]
        > 0.9
    )


def test_normalized_recommendations_are_independent_of_other_requested_users(
    members, users, history
):
    hybrid = NormalizedHybrid.fit(members, history)
    # The factor scores are 2, 2, 4, 4 and the text scores 0.16, 0.2, 0.64, 0.8.
    expected = [(2, 12, (1 + 1 / 4) / 2, 2, 1), (2, 13, (1 / 2 + 3 / 4) / 2, 2, 2)]
    for requested_users_df in (users, users.filter("user_id = 2")):
        assert_same_rows(
            hybrid.recommend(requested_users_df, history).filter("user_id = 2"),
            expected,
        )


def test_item_switching_uses_second_model_for_cold_start_movies(
    spark, members, users, history
):
    hybrid = ItemSwitchingHybrid.fit(
        members, history, make_df(spark, "movie_id bigint", [(13,)])
    )
    rows = rows_of(
        hybrid.recommend(users.filter("user_id = 2"), history),
        "rank",
        "movie_id",
        "score",
        "used_model",
    )
    assert rows == [(1, 12, 1.0, "factor"), (2, 13, 0.75, "text")]


def test_saved_hybrids_are_unaffected_by_newer_member_versions(
    spark, members, users, history, tmp_path
):
    store = Store(spark, tmp_path)
    cold_movies_df = make_df(spark, "movie_id bigint", [(13,)])
    hybrids = {
        "weighted": WeightedHybrid.evenly(members),
        "switching": SwitchingHybrid(members, min_ratings=2),
        "normalized": NormalizedHybrid.fit(members, history),
        "by_item": ItemSwitchingHybrid.fit(members, history, cold_movies_df),
    }
    with store.release() as release:
        save_models(release, history, **hybrids)
    with store.release() as release:
        versions = save_models(
            release,
            history.limit(1),
            **dict.fromkeys(members, PopularityBaseline.fit(history))
        )
    assert versions == {"factor": 7, "text": 8} and isinstance(
        load_model(store, "factor"), PopularityBaseline
    )
    reloaded = {name: load_model(Store(spark, tmp_path), name) for name in hybrids}
    assert_same_rows(
        *(lists_of(models, users, history, n=2) for models in (reloaded, hybrids))
    )


def test_reloaded_models_return_same_recommendations(
    spark, members, users, history, tmp_path
):
    models = {
        "weighted": WeightedHybrid.evenly(members),
        "popular": PopularityBaseline.fit(history),
        "random": RandomBaseline.fit(history, seed=5),
    }
    with Store(spark, tmp_path).release() as release:
        save_models(release, history, **models)
    for name, model in models.items():
        reloaded = load_model(Store(spark, tmp_path), name)
        assert_same_rows(
            *(
                m.recommend(users, history).select(*LIST_COLUMNS)
                for m in (reloaded, model)
            )
        )


def test_different_models_cannot_share_a_name(spark, members, history, tmp_path):
    with pytest.raises(ValueError, match="factor"), Store(
        spark, tmp_path
    ).release() as release:
        save_models(
            release,
            history,
            weighted=WeightedHybrid.evenly(members),
            factor=members["text"],
        )
