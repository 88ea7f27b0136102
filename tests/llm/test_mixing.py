from collections import Counter, defaultdict

import numpy as np
import pytest

from reelwright.llm.block_draws import (
    allocate_capped_targets,
    permute,
    sample_shard_counts,
)
from reelwright.llm.mixing import mix_sources
from reelwright.llm.queries import source_mixture
from tests.llm.support import (
    documents,
    edge_case_rows,
    read_parquet_rows,
    row_counts,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_capped_targets_redistribute_excess_to_other_sources():
    assert allocate_capped_targets([10, 40, 1000, 1000], [3, 3, 1, 2], 250, 2) == [
        20,
        80,
        50,
        100,
    ]
    assert allocate_capped_targets([10, 0, 5], [1, 1, 0], 100, 2) == [20, 0, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_a_permutation_for_each_key(size):
    perm_a, perm_b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2**63)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        size < 1000
        or abs(np.corrcoef([perm_a, perm_b, np.arange(size)]) - np.eye(3)).max() < 0.15
    )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([60_000, 39_997, 3, 0])
    offsets, counts = map(
        np.array,
        zip(*(sample_shard_counts(quotas, shard, 200, seed=1) for shard in range(200))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts.sum(axis=1)) == {500}
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert counts[:, 0].std() == pytest.approx(np.sqrt(500 * 0.6 * 0.4), rel=0.6)


def test_standard_mixture_meets_targets(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, columns=["doc_id", "text", "source"])
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    capped = set()
    for _ in sizes:
        remaining_words = 1.5 * sizes.total() - 2 * sum(
            sizes[source] for source in capped
        )
        words_per_weight = remaining_words / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        capped |= {
            source
            for source in sizes
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
    assert capped

    usage = {row.doc_id: row for row in source_mixture(spark, medium_dir).collect()}
    sampled_counts = Counter()
    for doc_id, text, source in rows:
        row = usage.pop(doc_id)
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(
            min(words_per_weight * weights[source], 2 * sizes[source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[source, row.target] += row.taken
    assert not usage and all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_counts.items()
    )


def test_blocks_documents_and_usage_are_consistent(spark):
    sources = ["hot"] * 6 + ["rare", None, "unwanted"]
    rows = [
        (n, " \n".join(f"{n}:{word}" for word in range(n * 7 % 53)), sources[n % 9])
        for n in range(90)
    ]
    settings = {
        "weights": {"hot": 1, "rare": 1, None: 0.5},
        "total_share": 0.7,
        "block_words": 16,
        "shard_blocks": 20,
    }
    docs = documents(spark, rows, SCHEMA)
    mixture = mix_sources(docs, **settings)

    blocks = mixture.blocks().collect()
    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
        assert {sources[int(word.split(":")[0]) % 9] for word in block.words} == {
            block.source
        }
        assert block.words == sorted(
            block.words, key=lambda word: tuple(map(int, word.split(":")))
        )
    assert len(slots_by_shard) > 3 and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 2
    )

    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2 and "unwanted" not in {
        block.source for block in blocks
    }
    assert mixture.documents().columns == docs.columns
    assert (
        Counter(
            word
            for (text,) in row_counts(mixture.documents(), "text").elements()
            for word in text.split()
        )
        == word_counts
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    reordered = mix_sources(
        documents(spark, rows[::-1], SCHEMA).repartition(5), **settings
    )
    assert row_counts(reordered.usage(), "doc_id", "taken") == Counter(
        (doc_id, words_per_doc[doc_id]) for doc_id, _, _ in rows
    )


def test_mixing_handles_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    mixture = mix_sources(documents(spark, rows, SCHEMA), {None: 1}, total_share=5)
    expected = Counter(
        (doc_id, len(split_words(text)), 2 * len(split_words(text)))
        for doc_id, text, _ in rows
    )
    assert row_counts(mixture.usage(), "doc_id", "size", "taken") == expected
    non_empty_rows = [row for row in rows if split_words(row[1])]
    assert row_counts(mixture.documents(), "doc_id", "text", "source") == Counter(
        2 * non_empty_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", "b")]])
def test_usage_is_zero_for_empty_or_blank_input(spark, rows):
    usage = mix_sources(documents(spark, rows, SCHEMA), {"a": 1}).usage()
    assert row_counts(usage, "target", "taken") == Counter([(0.0, 0)] * len(rows))
