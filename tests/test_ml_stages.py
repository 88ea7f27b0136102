import pytest
from reelwright.operators.splits import assign_folds
from reelwright.runtime.scratch import materialize
from tests.support import expected_result, make_df, rows_of

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def test_folds_are_assigned_round_robin_in_shuffled_order(spark, small_dir):
    shuffled = rows_of(expected_result("shuffled_ratings", small_dir))
    folds = assign_folds(
        make_df(spark, RATINGS_SCHEMA, [row[:3] for row in shuffled]).repartition(3), 4
    )
    assert rows_of(folds) == [(*row[:3], (row[3] - 1) % 4) for row in shuffled]
