import os
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.llm.induced_sorting import build_suffix_array
from reelwright.llm.passages import remove_repeated_passages
from reelwright.llm.spilling import NO_LIMIT, DiskQueue, Workspace
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                removed[start : start + window] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), tuple(map(tuple, spans)), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert all(row.text == row.kept.decode(errors="replace") for row in result)
    assert Counter(actual) == Counter(brute_force(rows, window))


def test_passage_removal_matches_brute_force(spark, small_dir):
    exact = random_text(1, 60).replace("é", "e")[:200]
    short = random_text(2, 60).replace("é", "e")[:199]
    boundary_cases = [
        f"1{exact}2",
        f"3{exact}4{exact}{exact}",
        f"5{short}6",
        f"7{short}8",
        short[:100],
        short[100:] + "6",
    ]
    boundary_cases += [
        "a" * 200,
        "b" * 201,
        "cd" * 3000,
        "é" * 150 + "è",
        "é" * 150 + "ê",
    ]
    assert_matches_brute_force(
        spark,
        read_parquet_rows(small_dir)
        + edge_case_rows()
        + list(enumerate(boundary_cases, 1000)),
        200,
    )


def test_sharding_skewed_input_preserves_all_matches(spark):
    passage = random_text(1, 12)
    base_text = random_text(2, 60)
    rows = [
        (seed, f"{random_text(seed, 9)} {passage} {random_text(-seed - 0.5, 9)}")
        for seed in range(10, 250)
    ]
    rows += [
        (1000 + seed, replace_random_words(base_text, seed, 3)) for seed in range(60)
    ] + [(2000, base_text)] * 50
    assert_matches_brute_force(spark, rows, 40, shard_bytes=6000, memory_bytes=2000)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short"), (3, random_text(1, 200))]]
)
def test_removes_nothing_without_repeated_passages(spark, rows):
    assert_matches_brute_force(spark, rows, 200)


def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path):
    repeats_strategy = st.lists(
        st.tuples(
            st.lists(st.integers(1, 3), min_size=1, max_size=9), st.integers(1, 9)
        ),
        min_size=1,
    )

    @given(repeats_strategy, st.sampled_from([1, 4, 300]), st.sampled_from([5, 1000]))
    @settings(max_examples=120, deadline=None)
    def check(repeats, max_lcp, block_size):
        text = [
            symbol for pattern, count in repeats for symbol in pattern * count
        ] * 2 + [0]
        suffix_array, lcp = build_suffix_array(
            np.array(text, np.uint16),
            4,
            max_lcp,
            Workspace(str(tmp_path), 512, block_size),
        )
        expected_order = sorted(range(len(text)), key=lambda start: text[start:])
        assert suffix_array.tolist() == expected_order
        prefix_lengths = (
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i, j in pairwise(expected_order)
        )
        assert lcp.tolist() == [0, *(min(max_lcp, length) for length in prefix_lengths)]

    check()


def test_spilling_to_disk_reduces_peak_memory(tmp_path):
    text = np.append(
        np.frombuffer((random_text(1, 40_000) * 3).encode(), np.uint8), 0
    ).astype(np.uint16)

    def profile_build(workspace):
        tracemalloc.start()
        try:
            result = build_suffix_array(text, 256, 200, workspace)
            return tracemalloc.get_traced_memory()[1], result
        finally:
            tracemalloc.stop()

    in_memory_peak, expected = profile_build(Workspace(None))
    spilling_peak, actual = profile_build(
        Workspace(str(tmp_path), memory_bytes=1 << 16, block=1 << 12)
    )
    assert all(map(np.array_equal, actual, expected))
    assert spilling_peak < in_memory_peak / 10


def test_disk_queue_is_stable_across_merges_and_spills(tmp_path):
    queue = DiskQueue(Workspace(str(tmp_path), 256, 16))
    keys = np.random.default_rng(1).integers(0, 30, 3000)
    records = np.stack((keys, np.arange(3000)), axis=1)
    for batch in np.split(records, 200):
        queue.push(batch)
    low, high = (
        np.concatenate(list(queue.pop_below(limit))) for limit in (10, NO_LIMIT)
    )
    assert low[-1, 0] == 9
    assert np.array_equal(
        np.concatenate((low, high)), records[np.argsort(keys, kind="stable")]
    )
