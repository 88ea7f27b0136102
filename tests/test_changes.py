import pyarrow.parquet as pq

from reelwright.operators.changes import describe_changes
from reelwright.runtime.scratch import materialize
from reelwright.sources.store import Store
from tests.support import make_df, rows_of

FACTS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp"


def test_describe_changes_scans_stored_ratings_once(spark):
    existing_df = materialize(
        make_df(spark, FACTS_SCHEMA, [(1, movie, 3.0, None) for movie in range(4)])
    )
    updates = [
        (1, 3.0, False),
        (2, 4.0, False),
        (3, 9.0, True),
        (4, 5.0, False),
        (5, 9.0, True),
    ]
    rows = [
        (1, movie, rating, None, is_deleted) for movie, rating, is_deleted in updates
    ]
    changes_df = describe_changes(
        existing_df, make_df(spark, f"{FACTS_SCHEMA}, is_deleted boolean", rows)
    )
    assert (
        changes_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    )
    assert rows_of(changes_df, "movie_id", "action", "rating") == [
        (0, "unchanged", 3.0),
        (1, "unchanged", 3.0),
        (2, "updated", 4.0),
        (3, "deleted", None),
        (4, "inserted", 5.0),
    ]


def test_merge_rows_writes_files_sorted_by_key(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "id * 7 % 100 AS user_id", "-id AS movie_id", "false AS is_deleted"
    )
    with Store(spark, tmp_path).release() as release:
        release.merge_rows("pairs", df, ["user_id", "movie_id"])
    files = [pq.ParquetFile(path) for path in tmp_path.rglob("*.parquet")]
    assert sum(file.metadata.num_rows for file in files) == 3000
    for file in files:
        keys = list(zip(*file.read().to_pydict().values()))
        assert keys == sorted(keys)
