import pytest
from reelwright.models.content import NeighbourRecommender
from reelwright.models.persistence import save_models
from reelwright.operators.evaluation import paired_comparison
from reelwright.sources.store import Store
from tests.support import assert_same_rows, make_df, rows_of

N_USERS = 100
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
NEIGHBOURS_SCHEMA = "movie_id bigint, neighbour_id bigint, similarity double, rank int"


@pytest.fixture(scope="module")
def held_out(spark):
    return make_df(
        spark, RATINGS_SCHEMA, [(user, 1000, 5.0) for user in range(N_USERS)]
    )


def make_versioned_store(spark, store_dir, *hit_counts: int) -> Store:
    """Save one model version per hit count. Each recommends one movie per user, relevant for that many users."""
    history = make_df(
        spark, RATINGS_SCHEMA, [(user, user, 5.0) for user in range(N_USERS)]
    )
    with Store(spark, store_dir).release() as release:
        for n in hit_counts:
            neighbours = make_df(
                spark,
                NEIGHBOURS_SCHEMA,
                [(user, 1000 + (user >= n), 0.5, 1) for user in range(N_USERS)],
            )
            save_models(release, history, text=NeighbourRecommender(neighbours))
    return release.store


def test_paired_comparison_counts_wins_and_losses_only_for_users_evaluated_on_both_models(
    spark,
):
    recs_by_model = {
        "new": {1: 7, 2: 7, 3: 0, 4: 7, 6: 7},
        "old": {1: 0, 2: 0, 3: 7, 5: 7, 6: 0},
    }
    rows = [
        (name, user, movie, 1)
        for name, model_recs in recs_by_model.items()
        for user, movie in model_recs.items()
    ]
    recs = make_df(
        spark, "model_name string, user_id bigint, movie_id bigint, rank int", rows
    )
    test_ratings = make_df(
        spark,
        RATINGS_SCHEMA,
        [(user, 7, 5.0 if user < 6 else 1.0) for user in range(1, 7)],
    )
    assert_same_rows(
        paired_comparison(recs, test_ratings, "new", "old"),
        [(0.75, 0.5, 0.5, 2, 1, 0.5)],
    )
