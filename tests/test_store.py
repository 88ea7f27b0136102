import random
from types import SimpleNamespace

import pytest

from reelwright.errors import ConcurrentReleaseError, MissingInputError, ReelwrightError
from reelwright.runtime import scratch
from reelwright.runtime.files import HadoopFileSystem
from reelwright.sources.store import BUCKETS_SETTING, DEFAULT_BUCKETS, Store, publish
from tests.support import make_df, rows_of

CHANGES_SCHEMA = "key int, version int, is_deleted boolean"


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_new_reader_sees_latest_table_version(spark, tmp_path, file_format):
    for rows in ([(1, "old", 0.0)], [(2**62, 'a "b",\nc', 0.1 + 0.2), (3, None, None)]):
        publish(
            make_df(spark, "id bigint, text string, value double", rows),
            "table",
            tmp_path,
            file_format,
        )
    assert rows_of(Store(spark, tmp_path).table("table")) == sorted(rows)


def test_failed_release_publishes_nothing(spark, tmp_path):
    publish(spark.range(1), "kept", tmp_path)
    with pytest.raises(ZeroDivisionError), Store(spark, tmp_path).release() as release:
        release.append_rows("kept", spark.range(5))
        release.write_document("report", {"rate": 1 / 0})
    store = Store(spark, tmp_path)
    assert rows_of(store.table("kept")) == [(0,)]
    with pytest.raises(MissingInputError, match="report"):
        store.document("report")


def test_conflicting_concurrent_release_is_rejected(spark, tmp_path):
    with pytest.raises(ConcurrentReleaseError), Store(
        spark, tmp_path
    ).release() as slow_release:
        slow_release.write_document("winner", "slower")
        with Store(spark, tmp_path).release() as fast_release:
            fast_release.write_document("winner", "faster")
    assert Store(spark, tmp_path).document("winner") == "faster"


def test_merge_applies_upserts_and_deletes(spark, tmp_path):
    rng, expected_versions = random.Random(3), dict.fromkeys(range(10), -1)
    publish(
        make_df(spark, "key int, version int", expected_versions.items()),
        "table",
        tmp_path,
    )
    for version in range(5):
        changes = [
            (key, version, rng.random() < 0.4) for key in rng.sample(range(-5, 15), 6)
        ]
        with Store(spark, tmp_path).release() as release:
            release.merge_rows(
                "table", make_df(spark, CHANGES_SCHEMA, changes), ["key"]
            )
        expected_versions |= {
            key: None if is_deleted else version for key, version, is_deleted in changes
        }
    expected_rows = sorted(
        entry for entry in expected_versions.items() if entry[1] is not None
    )
    assert rows_of(Store(spark, tmp_path).table("table")) == expected_rows


def test_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    with Store(spark, tmp_path).release() as release:
        release.write_keyed(
            "table",
            make_df(spark, "key int, version int", [(key, 0) for key in range(1000)]),
            ["key"],
        )
    store_before = Store(spark, tmp_path)
    changes = make_df(spark, CHANGES_SCHEMA, [(7, 1, False)])
    assert len(store_before.live_paths()) == DEFAULT_BUCKETS
    assert len(store_before.table("table", near=changes).inputFiles()) == 1

    with Store(spark, tmp_path).release() as release:
        release.merge_rows("table", changes, ["key"])
    store_after = Store(spark, tmp_path)
    assert len(store_after.live_paths() - store_before.live_paths()) == 1
    assert rows_of(store_after.table("table")) == [
        (key, int(key == 7)) for key in range(1000)
    ]


def test_small_merges_bound_layer_count_and_preserve_base_files(
    spark, tmp_path, configure
):
    configure({BUCKETS_SETTING: "2"})
    rng, expected_versions = random.Random(4), dict.fromkeys(range(50_000), -1)
    with Store(spark, tmp_path).release() as release:
        release.write_keyed(
            "table",
            make_df(spark, "key int, version int", expected_versions.items()),
            ["key"],
        )
    base_paths = Store(spark, tmp_path).live_paths()
    for version in range(12):
        changes = [
            (key, version, rng.random() < 0.4) for key in rng.sample(range(-10, 30), 15)
        ]
        with Store(spark, tmp_path).release() as release:
            release.merge_rows(
                "table", make_df(spark, CHANGES_SCHEMA, changes), ["key"]
            )
        expected_versions |= {
            key: None if is_deleted else version for key, version, is_deleted in changes
        }
        assert (
            len(release.outputs["table"]["layers"]) <= 5
            and base_paths <= release.store.live_paths()
        )

    store = Store(spark, tmp_path)
    expected_rows = sorted(
        entry for entry in expected_versions.items() if entry[1] is not None
    )
    assert rows_of(store.table("table")) == expected_rows
    bucket_rows = rows_of(
        store.table("table", near=make_df(spark, "key int", [expected_rows[0][:1]]))
    )
    assert expected_rows[0] in bucket_rows and set(bucket_rows) < set(expected_rows)
    with store.release() as release:
        assert release.compact("table") > 1 == release.compact("table")
    assert rows_of(spark.read.parquet(*store.paths("table"))) == expected_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.default_scratch_dir(spark.sparkContext)
    files = scratch.materialize(spark.range(10)).inputFiles()
    assert files and all(
        f"{checkpoint_dir.rstrip('/')}/reelwright-" in path for path in files
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        path = df.inputFiles()[0]
        assert df.count() == 3
    assert not HadoopFileSystem(spark, path).exists(path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ReelwrightError, match="spark.checkpoint.dir"):
        scratch.default_scratch_dir(
            SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        )
