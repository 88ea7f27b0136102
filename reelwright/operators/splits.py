"""Train and test splits of cleaned ratings.

Split sizes are exact and independent of the physical row order. The ratings are never sorted or shuffled,
but are scanned several times to find the cutoff, so pass a materialized table.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns
from reelwright.functions.numbers import percent, ratio
from reelwright.operators.cleaning import PAIR
from reelwright.operators.frames import union_tables
from reelwright.operators.ranking import among_first, number_rows
from reelwright.runtime.session import run_concurrently
from reelwright.settings import SEED

TRAIN_SHARE = Fraction(4, 5)


def shuffled_order(seed: int = SEED) -> list[str]:
    """Return sort keys for a pseudorandom order of user-movie pairs, reproducible in any engine with MD5."""
    return [f"md5(concat('{seed}:', user_id, ':', movie_id))", *PAIR]


def split_in_order(
    ratings: DataFrame, order: Sequence[str], split_fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Add a ``split`` column, giving each split its fraction of the rows in order, rounded down; the rest are 'test'."""
    n_rows = ratings.count()
    boundaries = accumulate(
        int(n_rows * fraction) for fraction in split_fractions.values()
    )
    cutoff_searches = [
        partial(among_first, ratings, order, boundary, n_rows)
        for boundary in boundaries
    ]
    conditions = run_concurrently(ratings.sparkSession, *cutoff_searches)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in zip(split_fractions, conditions)
    )
    return ratings.selectExpr("*", f"CASE {when_clauses} ELSE 'test' END AS split")


def split_random(
    ratings: DataFrame, train_share: Fraction = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly split ratings into 'train' and 'test'."""
    return split_in_order(ratings, shuffled_order(seed), {"train": train_share})


def split_temporal(
    ratings: DataFrame, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Split ratings chronologically, with the oldest in 'train' and the newest in 'test'."""
    return split_in_order(
        ratings, ["unix_micros(rated_at)", *PAIR], {"train": train_share}
    )


def split_three_way(
    ratings: DataFrame,
    train_share: Fraction = Fraction(7, 10),
    validation_share: Fraction = Fraction(3, 20),
    seed: int = SEED,
) -> DataFrame:
    """Randomly split ratings into 'train', 'validation' and 'test'."""
    return split_in_order(
        ratings,
        shuffled_order(seed),
        {"train": train_share, "validation": validation_share},
    )


def split_leave_one_out(
    ratings: DataFrame, min_ratings: int = 10, seed: int = SEED
) -> DataFrame:
    """Hold out one random rating for each user with at least ``min_ratings`` ratings."""
    random_movie_expr = f"min_by(movie_id, struct({', '.join(shuffled_order(seed))}))"
    held_out = (
        ratings.groupBy("user_id")
        .agg(*to_aliased_columns(movie_id=random_movie_expr, n="count(*)"))
        .filter(f"n >= {min_ratings}")
    )
    return ratings.join(held_out, PAIR, "left").selectExpr(
        *ratings.columns, "if(n IS NULL, 'train', 'test') AS split"
    )


def assign_folds(ratings: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign a zero-based ``fold`` round-robin in ``shuffled_order``. Unlike a split, this sorts the ratings."""
    numbered = number_rows(ratings, shuffled_order(seed), "fold")
    return numbered.selectExpr(*ratings.columns, f"int(fold % {n_folds}) AS fold")


def part(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the ratings in the named split."""
    return split_df.filter(f"split = '{split_name}'").drop("split")


def overlap_report(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Report each method's split sizes and the percentage of test users and movies that also occur in train."""
    test_predicates = {
        entity: f"entity = '{entity}' AND in_test > 0" for entity in ("user", "movie")
    }
    metrics = {
        "n_train": "coalesce(sum(in_train) FILTER (WHERE entity = 'user'), 0)",
        "n_test": "coalesce(sum(in_test) FILTER (WHERE entity = 'user'), 0)",
        "test_share": ratio("sum(in_test)", "sum(in_train + in_test)"),
    }
    metrics |= {
        f"test_{entity}s": f"count_if({is_in_test})"
        for entity, is_in_test in test_predicates.items()
    }
    metrics |= {
        f"{entity}_overlap": percent(
            f"count_if({is_in_test} AND in_train > 0)", f"count_if({is_in_test})"
        )
        for entity, is_in_test in test_predicates.items()
    }
    return union_tables(
        split_df.selectExpr(
            "split", "stack(2, 'user', user_id, 'movie', movie_id) AS (entity, id)"
        )
        .groupBy("entity", "id")
        .agg(
            *to_aliased_columns(
                in_train="count_if(split = 'train')", in_test="count_if(split = 'test')"
            )
        )
        .agg(*to_aliased_columns(method=f"'{method}'", **metrics))
        for method, split_df in splits.items()
    )
