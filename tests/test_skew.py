"""Test that partitions stay balanced when one hot key holds half of the rows and auto-broadcast is disabled."""

import re

import pytest
from pyspark.sql import DataFrame

from reelwright.models.content import NeighbourRecommender
from reelwright.models.factors import FactorModel
from reelwright.operators import (
    blending,
    cleaning,
    dimensions,
    enrichment,
    popularity,
    sequences,
)
from reelwright.runtime.scratch import materialize

N_ROWS = 40_000
SKEWED_KEY_EXPR = f"if(id < {N_ROWS // 2}, 0, id div 4)"


@pytest.fixture(autouse=True)
def large_table_planning(configure):
    """Use Spark's default optimizer rules with size thresholds scaled down to the test tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.files.minPartitionNum": "8",
        }
    )


def table(spark, *columns: str) -> DataFrame:
    return materialize(spark.range(N_ROWS).repartition(8).selectExpr(*columns))


def assert_balanced(df: DataFrame) -> None:
    with_partition_ids = materialize(df.selectExpr("*", "spark_partition_id() AS task"))
    partition_sizes = [
        size for _, size in with_partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) > N_ROWS / 2
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.fixture
def ratings(spark):
    return table(
        spark,
        f"{SKEWED_KEY_EXPR} AS user_id",
        "id AS movie_id",
        "4D AS rating",
        "timestamp_seconds(0) AS rated_at",
    )


def test_sequence_samples_are_balanced_with_skewed_user_key(ratings):
    assert_balanced(sequences.sequence_samples(sequences.sequence_steps(ratings)))


def test_rating_facts_are_balanced_with_skewed_user_key(spark, ratings):
    movies = table(spark, "id AS movie_id", "id + 1 AS movie_key")
    assert_balanced(
        dimensions.build_rating_facts(
            ratings, dimensions.user_dimension(ratings), movies
        )
    )


def test_predictions_are_balanced_with_skewed_user_key(spark, ratings):
    neighbours = table(
        spark,
        "id AS movie_id",
        "id + 1 AS neighbour_id",
        "0.5D AS similarity",
        "1 AS rank",
    )
    assert_balanced(NeighbourRecommender(neighbours).predict(ratings, ratings))
    assert_balanced(blending.choose_by_profile(ratings, ratings, "a", "b"))


def test_facts_and_predictions_use_skew_join_with_skewed_movie_key(spark):
    ratings = table(
        spark,
        "id AS user_id",
        f"{SKEWED_KEY_EXPR} AS movie_id",
        "rand(1) AS rating",
        "now() AS rated_at",
    )
    users, movies = (
        table(spark, f"id AS {entity}_id", f"id + 1 AS {entity}_key")
        for entity in ("user", "movie")
    )
    factors = [
        df.selectExpr(df.columns[0], "array(0F, 1F) AS vector")
        for df in (users, movies)
    ]
    neighbours = table(
        spark,
        "id AS movie_id",
        "id + 1 AS neighbour_id",
        "0.5D AS similarity",
        "1 AS rank",
    )
    positive_ratings = ratings.selectExpr("user_id", "movie_id", "rating + 4 AS rating")
    for result in (
        dimensions.build_rating_facts(ratings, users, movies),
        FactorModel(*factors, 3.0, {"factors": 1}).predict(ratings),
        NeighbourRecommender(neighbours).personal_lists(positive_ratings),
        NeighbourRecommender(neighbours).predict(
            ratings, ratings.withColumn("movie_id", ratings.movie_id + 1)
        ),
    ):
        assert result.toArrow().num_rows == N_ROWS
        assert re.search(
            r"Join\(skew=true\) \[movie_id",
            result._jdf.queryExecution().executedPlan().toString(),
        )


def test_movie_matches_are_balanced_with_skewed_metadata_key(spark):
    movies = cleaning.clean_movies(
        table(spark, "id AS movie_id", "md5(string(id)) AS title", "'Drama' AS genres")
    )
    hits = table(
        spark,
        "id AS movie_id",
        "1 AS hit_no",
        f"{SKEWED_KEY_EXPR} AS meta_id",
        "'T' AS hit_title",
    )
    fetches = table(
        spark,
        "id AS meta_id",
        "now() AS fetched_at",
        "200 AS http_status",
        """'{"a": 1}' AS payload""",
    )
    assert_balanced(
        enrichment.match_movies(movies, hits, fetches).select("clean_title", "outcome")
    )


def test_popularity_rankings_are_balanced_with_skewed_genre_key(spark):
    popular = table(spark, "id AS movie_id", "1D AS score")
    enriched = table(
        spark, "id AS movie_id", f"array(string({SKEWED_KEY_EXPR})) AS genre_names"
    )
    assert_balanced(popularity.popular_by_genre(popular, enriched))
