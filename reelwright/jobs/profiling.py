"""Profile the cleaned data before modelling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs.runs import recorded_run
from reelwright.operators import exploration
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Store


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the user and movie feature tables and a one-row summary of the cleaned data; return the summary."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    with recorded_run(store, "exploration_report"), store.release() as release:
        ratings, genres = run_concurrently(
            spark,
            partial(materialize, inputs.ratings.drop("line_no")),
            partial(materialize, inputs.genres),
        )
        totals = exploration.movie_totals(ratings)
        users, _ = release.write_tables(
            user_features=exploration.user_features(ratings),
            movie_features=exploration.movie_features(totals, inputs.movies),
        )
        return release.write_table(
            "exploration_summary",
            exploration.summarize(ratings, users, totals, genres),
            "json",
        )
