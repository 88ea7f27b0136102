import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelwright.llm.simhash import (
    to_bit_planes,
    match_lanes_within_radius,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_components,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    row_counts,
    split_words,
)
from tests.support import make_df


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(1, len(words))))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components(
        {fp for _, fp in doc_fingerprints}, lambda a, b: (a ^ b).bit_count() <= 3
    )
    member_ids = {
        fp: [
            i for i, other_fp in doc_fingerprints if other_fp in group and i is not None
        ]
        for fp, group in components.items()
    }
    return [
        (doc_id, f"{fp:016x}", min(member_ids[fp], default=None))
        for doc_id, fp in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, small_dir):
    near_duplicates = [
        (1000 + seed, replace_random_words(random_text(1, 300), seed, seed % 4))
        for seed in range(80)
    ]
    rows = read_parquet_rows(small_dir) + near_duplicates + edge_case_rows()
    expected = brute_force(rows)
    assert len({fp for _, fp, component in expected if component == 1000}) > 20
    assert row_counts(
        find_near_duplicate_groups(documents(spark, rows), bucket_rows=30)
    ) == Counter(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9, 40])
def test_bit_sliced_counters_match_popcount(radius):
    rng = random.Random(radius)
    flip_masks = (
        sum({1 << rng.randrange(64) for _ in range(rng.randrange(radius + 2))})
        for _ in range(128)
    )
    fingerprints = np.array(
        [0xF0F0_1234_5678_9ABC ^ flip_mask for flip_mask in flip_masks], np.uint64
    )
    probes = fingerprints.repeat(2)
    blocks = np.tile([0, 1], 128)
    indices, lane_masks = match_lanes_within_radius(
        to_bit_planes(fingerprints),
        probes,
        blocks,
        np.full(256, 2**64 - 1, np.uint64),
        radius,
    )
    actual = {
        (i // 2, i % 2 * 64 + lane)
        for i, mask in zip(indices, lane_masks)
        for lane in range(64)
        if mask >> lane & 1
    }
    assert actual == set(
        zip(
            *np.nonzero(
                np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= radius
            )
        )
    )


def test_splitting_oversized_buckets_preserves_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    low_bits = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), 5)) for _ in range(700)
    )
    fingerprints = {bits - 2**63 * rng.randrange(2) for bits in low_bits}
    edges = set(
        row_counts(
            find_near_duplicate_edges(
                make_df(spark, "fingerprint bigint", zip(fingerprints)),
                radius=3,
                bucket_rows=200,
            )
        )
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    )
    assert 1 < max(map(len, expected.values())) < 300
    assert (
        brute_force_components(
            fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text(1, 900)
    other_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    rows = [
        (5, text),
        (3, text.upper().replace("É", "é")),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, random_text(4, 50)),
    ]
    docs = documents(
        spark, [*rows, (None, null_id_text), (None, null_id_text), (8, None), (9, " ")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_counts(deduplicated, "doc_id", "text") == Counter(
        [rows[1], rows[3], rows[5], (None, null_id_text), (8, None)]
    )


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
