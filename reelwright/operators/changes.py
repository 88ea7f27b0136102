"""Compute incremental changes to existing tables from new rating records.

Existing tables are only filtered by the keys of the incoming records. While that key set is small, Spark
broadcasts it, so the affected buckets are scanned without a shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns
from reelwright.operators.cleaning import (
    PAIR,
    drop_missing_ids,
    deduplicate_ratings,
    valid_ratings,
)
from reelwright.operators.frames import union_tables

# Use exact decimals for running sums so that rounding errors do not accumulate across incremental updates.
_EXACT_SUM_TYPE = "decimal(36, 18)"


def get_latest_changes(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the latest incoming record per user-movie pair, with the existing record it ``replaces``, if any.

    Records that are not newer than the existing one are skipped, so reprocessing a batch is idempotent.
    """
    latest = deduplicate_ratings(drop_missing_ids(incoming))
    matched = (
        latest.limit(0)
        if existing is None
        else existing.join(latest, PAIR, "left_semi")
    )
    previous = matched.selectExpr(*PAIR, "struct(*) AS replaces")
    return latest.join(previous, PAIR, "left").filter(
        "replaces IS NULL OR line_no > replaces.line_no"
    )


def as_upserts(changes: DataFrame) -> DataFrame:
    """Convert the output of ``get_latest_changes`` to upserts for the stored records."""
    return changes.selectExpr("* EXCEPT (replaces)", "false AS is_deleted")


def exact_totals(ratings: DataFrame, sign: int = 1) -> DataFrame:
    """Compute each movie's rating count and exact sum, in a form that ``update_totals`` can maintain incrementally."""
    return _sum_totals(
        ratings.selectExpr(
            "movie_id", f"{sign}L AS num_ratings", f"{sign} * rating AS rating_sum"
        )
    )


def update_totals(
    changes: DataFrame,
    totals: DataFrame | None,
    as_of: datetime,
    previous_as_of: datetime,
) -> DataFrame:
    """Return new totals for movies with ratings inserted, updated or deleted by the ``get_latest_changes`` output."""
    added = exact_totals(valid_ratings(changes, as_of))
    retracted = exact_totals(
        valid_ratings(changes.select("replaces.*"), previous_as_of), sign=-1
    )
    previous = (
        []
        if totals is None
        else [totals.join(changes.select("movie_id").distinct(), "movie_id")]
    )
    return _sum_totals(union_tables([added, retracted, *previous])).selectExpr(
        "*", "num_ratings = 0 AS is_deleted"
    )


def describe_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``action`` and resulting values for each user-movie pair present before or after ``changes``."""
    value_columns = ["rating", "rated_at"]
    old = existing.selectExpr(*PAIR, f"struct({', '.join(value_columns)}) AS old")
    new = changes.selectExpr(
        *PAIR,
        f"if(is_deleted, NULL, struct({', '.join(value_columns)})) AS new",
        "true AS is_touched",
    )
    joined = old.join(new, PAIR, "full").selectExpr(
        *PAIR, "old", "if(is_touched, new, old) AS new"
    )
    action_expr = """CASE WHEN new IS NULL THEN 'deleted' WHEN old IS NULL THEN 'inserted'
        WHEN new = old THEN 'unchanged' ELSE 'updated' END"""
    return joined.filter("new IS NOT NULL OR old IS NOT NULL").selectExpr(
        *PAIR, f"{action_expr} AS action", "new.*"
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    sum_expr = f"CAST(sum(CAST(rating_sum AS {_EXACT_SUM_TYPE})) AS {_EXACT_SUM_TYPE})"
    return totals.groupBy("movie_id").agg(
        *to_aliased_columns(num_ratings="sum(num_ratings)", rating_sum=sum_expr)
    )
