import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm import minhash
from reelwright.llm.lines import cells_by_rare_shingles, remove_duplicate_lines
from reelwright.llm.minhash import LineSimilarity
from reelwright.llm.rare_shingles import bucket_by_rare_shingles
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

LINES_SCHEMA = "node bigint, line string"


@cache
def shingles(line):
    normalized = line.strip().lower()
    return {
        normalized[start : start + 5] for start in range(max(1, len(normalized) - 4))
    }


def jaccard(one, other):
    n_shared = len(shingles(one) & shingles(other))
    return n_shared / (len(shingles(one)) + len(shingles(other)) - n_shared)


def brute_force(rows, is_near_duplicate=lambda one, other: jaccard(one, other) >= 0.8):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    lines = {
        line
        for _, text in distinct_rows
        for line in (text or "").split("\n")
        if split_words(line)
    }
    components = brute_force_components(lines, is_near_duplicate)
    lines_to_drop = set()
    results = {}
    for doc_id, text in distinct_rows:
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in doc_lines:
            if line not in lines_to_drop:
                retained_lines.append(line)
                lines_to_drop |= components.get(line, set())
        results[doc_id, text] = (
            doc_id,
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return Counter(results[row] for row in rows)


def make_templated_lines(n_lines):
    """Generate synthetic order notifications with a pairwise Jaccard similarity of about 0.7."""
    rng = random.Random(1)
    template = "Thank you for shopping with us, order {} is packed and will leave our depot by Friday"
    return [template.format(rng.randbytes(6).hex()) for _ in range(n_lines)]


def test_line_deduplication_matches_brute_force(spark, small_dir):
    chain = [random_text(1, 30)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    assert jaccard(chain[0], chain[-1]) < 0.5
    long_line = random_text(2, 30_000)
    synthetic_rows = [
        (500, "\n\n".join(chain[::-2])),
        (501, "\n".join(chain[::2])),
        (502, "Ok\n ok \n\n \nOK.\n"),
        (503, "ok"),
    ]
    synthetic_rows += [
        (504, long_line),
        (505, replace_random_words(long_line, 1, 500)),
        (506, "same\n" * 20_000),
    ]
    rows = read_parquet_rows(small_dir)[:90] + synthetic_rows + edge_case_rows()[:-1]
    assert row_counts(remove_duplicate_lines(documents(spark, rows))) == brute_force(
        rows
    )


def test_finds_near_duplicates_across_tiles_of_oversized_bucket(spark):
    # With one hash per band, nearly all these lines share a bucket, in which each has a single near-duplicate.
    variants = [
        f"{random_text(1, 40)} {random_text(seed, 9)}" for seed in range(100, 160)
    ]
    rows = list(enumerate(variants + [line + "!" for line in variants]))
    similarity = LineSimilarity(n_bands=2, band_rows=1)
    assert max(Counter(similarity.band_keys(pa.array(variants)).ravel()).values()) > 30
    assert row_counts(
        remove_duplicate_lines(documents(spark, rows), similarity, tile_lines=8)
    ) == brute_force(rows)


def test_finds_templated_near_duplicates_by_rare_shingles(spark):
    lines = make_templated_lines(400)
    rows = list(
        enumerate(lines + [line[: -1 - i % 14] for i, line in enumerate(lines[:150])])
    )
    with patch(
        "reelwright.llm.lines.cells_by_rare_shingles", wraps=cells_by_rare_shingles
    ) as rare_shingles_spy:
        assert row_counts(
            remove_duplicate_lines(documents(spark, rows), tile_lines=8)
        ) == brute_force(rows)
    assert rare_shingles_spy.called


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_near_duplicate_pairs_share_a_bucket_where_at_least_one_is_a_leader(
    spark, threshold
):
    texts = [
        random_text(1, 30)[start:end]
        for start in range(0, 24, 3)
        for end in range(24, 90, 2)
    ] + ["ok", " OK"]
    members_df = bucket_by_rare_shingles(
        make_df(spark, LINES_SCHEMA, enumerate(texts)), LineSimilarity(threshold)
    )
    buckets = defaultdict(set)
    leader_buckets = defaultdict(set)
    for bucket, node, is_leader in members_df.collect():
        buckets[node].add(bucket)
        leader_buckets[node].update([bucket] * is_leader)
    pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if jaccard(*(texts[i] for i in pair)) >= threshold
    ]
    assert len(pairs) > 1000
    assert all(
        leader_buckets[left] & buckets[right] or leader_buckets[right] & buckets[left]
        for left, right in pairs
    )


def test_templated_lines_have_low_replication_factor(spark):
    lines_df = make_df(spark, LINES_SCHEMA, enumerate(make_templated_lines(8000)))
    empty_components_df = make_df(spark, "node bigint, component bigint", [])
    assert (
        cells_by_rare_shingles(
            lines_df, empty_components_df, LineSimilarity(), 256
        ).count()
        < 5 * 8000
    )


def test_links_exactly_the_near_duplicates_that_share_a_band(spark):
    # With so few bands, many near-duplicates share no band and co-occur only in a third line's candidate pool.
    similarity = LineSimilarity(n_bands=4, band_rows=4)
    lines = [
        replace_random_words(random_text(seed // 8, 30), seed, 1 + seed % 3)
        for seed in range(800)
    ]
    keys = dict(zip(lines, map(set, similarity.band_keys(pa.array(lines)).T)))
    rows = list(enumerate(lines))
    expected = brute_force(
        rows, lambda one, other: keys[one] & keys[other] and jaccard(one, other) >= 0.8
    )
    assert (
        row_counts(remove_duplicate_lines(documents(spark, rows), similarity))
        == expected
    )


def test_similarity_is_exact_for_large_alphabets_and_many_shingles(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 1000)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 9004)))
    # The three lines have nested shingle sets of sizes 9000, 7200 and 7199.
    left, right = LineSimilarity().similar_pairs(
        pa.array([cjk_text, cjk_text[:7204], cjk_text[:7203]]), np.array([0, 3])
    )
    assert list(zip(left, right)) == [(0, 1), (1, 2)]


def test_lsh_banding_has_high_recall_at_threshold():
    rng = random.Random(1)
    lines = [random_text(seed, rng.randint(12, 120)) for seed in range(6000)]
    pairs = [
        (line, replace_random_words(line, seed, len(line) // 85 + 1))
        for seed, line in enumerate(lines)
    ]
    left_lines, right_lines = zip(
        *(pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.83)
    )
    left_keys, right_keys = (
        LineSimilarity().band_keys(pa.array(side)) for side in (left_lines, right_lines)
    )
    assert len(left_lines) > 1500
    assert (left_keys == right_keys).any(axis=0).mean() > 0.997
    assert not (left_keys == np.roll(right_keys, 1, axis=1)).any()


@pytest.mark.parametrize("n_words", [1, 3, 20, 400])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    left_lines, right_lines = (
        [
            random_text(seed, n_words) + random_text(seed + offset, n_words)
            for seed in range(300)
        ]
        for offset in (300, 600)
    )
    left_signatures, right_signatures = (
        LineSimilarity(n_bands=144, band_rows=1).band_keys(pa.array(side))
        for side in (left_lines, right_lines)
    )
    errors = (left_signatures == right_signatures).mean(axis=0) - list(
        map(jaccard, left_lines, right_lines)
    )
    assert abs(errors.mean()) < 0.01
    assert abs(errors).max() < 0.17


def test_band_keys_are_independent_of_batching():
    lines = [
        "a",
        "\x00" * 5,
        random_text(1, 4),
        random_text(2, 50_000),
        "b" * 9000,
        random_text(3, 60),
    ]
    unbatched_keys = np.hstack(
        [LineSimilarity().band_keys(pa.array([line])) for line in lines]
    )
    assert (LineSimilarity().band_keys(pa.array(lines)) == unbatched_keys).all()
    assert len(np.unique(unbatched_keys)) == unbatched_keys.size


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n \n"), (3, "alone")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert row_counts(remove_duplicate_lines(documents(spark, rows))) == brute_force(
        rows
    )
