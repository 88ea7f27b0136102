from reelwright.operators import exploration
from tests.support import make_df, rows_of


def test_user_profile_partition_count_scales_with_rating_count(spark, monkeypatch):
    monkeypatch.setattr(exploration, "PROFILE_TASK_RATINGS", 60)
    columns = (
        "id div 3 AS user_id",
        "id % 3 AS movie_id",
        "2.5D + id % 3 AS rating",
        "timestamp_seconds(0) AS rated_at",
    )
    genres = make_df(
        spark,
        "movie_id bigint, genres_list array<string>",
        [(0, ["War", "Unknown"]), (1, ["Noir", "War"])],
    )
    profiles = exploration.user_profiles(spark.range(3000).selectExpr(*columns), genres)
    rows = rows_of(profiles.selectExpr("*", "spark_partition_id() AS task"))
    expected = (3, 3.5, [0, 0, 1, 1, 1], ["War", "Noir"], "January 1970")
    assert [row[:-1] for row in rows] == [(user, *expected) for user in range(1000)]
    assert len({row[-1] for row in rows}) >= 50
