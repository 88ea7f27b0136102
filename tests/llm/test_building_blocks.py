import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm import exchange
from reelwright.llm.components import EDGE_SCHEMA, connected_components
from reelwright.llm.hash_arrays import HashTable, remap_to_shards, write_shard
from reelwright.llm.kernels import argsort_hashes, mix64
from reelwright.llm.shared_storage import MappedFiles, store
from reelwright.runtime.files import TemporaryFolder
from tests.llm.support import row_counts
from tests.support import make_df


def test_argsort_hashes_is_stable_for_uniform_and_clustered_hashes():
    for hashes in (
        mix64(np.arange(5000) % 700),
        np.random.default_rng(1).integers(0, 90, 5000, np.uint64),
    ):
        assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))


def test_multi_stage_shuffle_routes_records_to_correct_shards(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)

    def partition_batches(batches):
        for batch in batches:
            ids = np.asarray(batch["id"])
            yield exchange.partition_records([ids, ids**5], ids % 11, 11)

    def build_shard_table(shard, columns):
        return pa.table(
            [np.full(columns.shape[1], shard), *columns.view(np.int64)],
            ["shard", "number", "power"],
        )

    blocks_df = spark.range(0, 3000, numPartitions=4).mapInArrow(
        partition_batches, exchange.BLOCK_SCHEMA
    )
    result_df = exchange.gather(
        blocks_df, 11, build_shard_table, "shard bigint, number bigint, power bigint"
    )
    assert row_counts(result_df) == Counter((i % 11, i, i**5) for i in range(3000))


def test_hot_key_keeps_all_records_without_partition_skew(spark):
    keys = np.where(np.arange(9000) % 3 == 0, 0, np.arange(9000) % 8000)

    def make_records(batches):
        return (
            [mix64(keys[batch["id"]]), np.asarray(batch["id"])] for batch in batches
        )

    df = spark.range(0, 9000, numPartitions=5)
    duplicates_df = exchange.find_duplicate_key_records(
        df, make_records, ["key", "number"], 8 * exchange.RECORDS_PER_SHARD
    )
    actual = row_counts(
        duplicates_df.selectExpr("number", "spark_partition_id() AS task")
    )
    assert (
        sorted(row_id for row_id, _ in actual.elements())
        == np.flatnonzero(np.bincount(keys)[keys] > 1).tolist()
    )
    assert (
        max(Counter(partition_id for _, partition_id in actual).values())
        < len(actual) / 6
    )


def test_hash_table_finds_exactly_the_stored_keys(tmp_path):
    folder = tmp_path.as_uri()
    hashes = mix64(np.arange(20_000))
    shards = exchange.hash_to_shard(hashes, 3)
    values = np.arange(600).reshape(300, 2) * 1000
    stored_rows = [
        np.flatnonzero((shards == shard) & (np.arange(20_000) < 15_000))
        for shard in range(2)
    ]
    shard_files = [
        *(
            write_shard(folder, 3, hashes[rows], rows % 300, values)
            for rows in stored_rows
        ),
        None,
    ]

    indices, actual_values = HashTable(MappedFiles(folder), shard_files, 2).look_up(
        hashes
    )
    present = np.isin(np.arange(20_000), np.concatenate(stored_rows))
    assert np.array_equal(indices >= 0, present)
    assert np.array_equal(
        actual_values, values[np.arange(20_000) % 300] * present[:, None]
    )


@pytest.mark.parametrize("n_shards", [1, 7, 1000])
def test_hashes_can_be_remapped_to_any_shard(n_shards):
    hashes = np.append(mix64(np.arange(1000)), np.array([0, 2**64 - 1], np.uint64))
    for shard in {0, n_shards - 1}:
        assert set(
            exchange.hash_to_shard(
                remap_to_shards(hashes, np.uint64(shard), n_shards), n_shards
            )
        ) == {shard}


def test_connected_components_of_chain_star_and_pairs_with_small_tasks(spark):
    expected = [
        set(range(600)),
        set(range(1000, 1500)),
        *({-node, -node - 1} for node in range(1, 100, 2)),
    ]
    edges = [(node, node + 1) for node in range(599)] + [
        (1000, node) for node in range(1001, 1500)
    ]
    edges += [tuple(pair) for pair in expected[2:]] * 2
    random.Random(1).shuffle(edges)
    actual = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, EDGE_SCHEMA, edges).repartition(8), 150
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_store_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    assert store(spark.range(5).distinct()).count() == 5
    assert spark.conf.getAll == original_conf


def test_gather_in_parts_routes_records_and_deletes_spill_files_incrementally(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    monkeypatch.setattr(
        exchange,
        "temporary_folder",
        lambda session, label: TemporaryFolder(session, str(tmp_path), label),
    )

    def partition_batches(batches):
        for batch in batches:
            yield exchange.partition_records(
                [np.asarray(batch["id"])], np.asarray(batch["id"]) % 8, 8
            )

    def build_shard_table(shard, columns):
        return pa.table(
            [np.full(columns.shape[1], shard), *columns.view(np.int64)],
            ["shard", "number"],
        )

    blocks_df = spark.range(0, 900, numPartitions=2).mapInArrow(
        partition_batches, exchange.BLOCK_SCHEMA
    )
    actual = Counter()
    parts_remaining = []
    for part_df in exchange.gather_in_parts(
        blocks_df, 8, build_shard_table, "shard bigint, number bigint"
    ):
        actual += row_counts(part_df)
        parts_remaining.append(len(list(tmp_path.rglob("part=*"))))
    assert actual == Counter((i % 8, i) for i in range(900))
    assert parts_remaining == [3, 2, 1] and not list(tmp_path.rglob("*.parquet"))


def test_hash_table_handles_directory_slot_collisions(tmp_path):
    hashes = np.arange(400, dtype=np.uint64) << 20
    values = np.arange(200)[:, None]
    shard_file = write_shard(tmp_path.as_uri(), 1, hashes[::2], np.arange(200), values)
    indices, _ = HashTable(MappedFiles(tmp_path.as_uri()), [shard_file], 1).look_up(
        hashes
    )
    assert indices.tolist() == [-1 if i % 2 else i // 2 for i in range(400)]
