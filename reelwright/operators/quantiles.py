"""Quantile transform that puts model scores on a common scale using each model's empirical CDF.

The result depends only on the order of a model's scores, so no model can dominate a blend through its scale.
"""

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns
from reelwright.operators.frames import union_tables
from reelwright.operators.ranking import running_shares
from reelwright.runtime.scratch import materialize

_SCORE_KEY = ["model_name", "score"]


def count_scores(recommendations: DataFrame) -> DataFrame:
    """Count the occurrences of each score per model as ``n_listed``."""
    return recommendations.groupBy(*_SCORE_KEY).agg(
        *to_aliased_columns(n_listed="count(*)")
    )


def as_quantiles(
    recommendations: DataFrame, score_counts: DataFrame | None = None
) -> DataFrame:
    """Replace each score with the exact fraction of its model's scores that are less than or equal to it.

    ``recommendations`` should be materialized. Its scores are the reference distribution unless ``score_counts``
    from an earlier ``count_scores`` is given. In that case, scores below the reference minimum map to 0, as do
    all scores of a model missing from the reference. Equal scores are aggregated before a range-partitioned
    sort, so no task holds a whole model or every row with a frequent score.
    """
    if score_counts is None:
        counts = count_scores(recommendations)
    else:
        query_scores = recommendations.selectExpr(*_SCORE_KEY, "0L AS n_listed")
        counts = (
            union_tables([score_counts, query_scores])
            .groupBy(*_SCORE_KEY)
            .agg(*to_aliased_columns(n_listed="sum(n_listed)"))
        )
    cdf = running_shares(
        materialize(counts), ["model_name"], ["score"], "n_listed", "quantile"
    )
    with_quantiles = recommendations.join(
        cdf.select(*_SCORE_KEY, "quantile"), _SCORE_KEY
    )
    return with_quantiles.withColumn("score", with_quantiles["quantile"]).select(
        *recommendations.columns
    )
