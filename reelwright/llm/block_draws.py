"""Block sampling for a source mixture: per-source targets and the assignment of blocks to output slots.

Everything is deterministic given a seed, so any task can compute any output shard independently and recompute it
after a failure.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from reelwright.functions.arrays import concat_ranges
from reelwright.llm.kernels import extend_hashes, hash_rows

_FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    limits = [Fraction(max_epochs) * size for size in sizes]
    shares = list(map(Fraction, weights))
    targets = [0.0] * len(sizes)
    remaining_total = Fraction(total)
    remaining_weight = sum(shares)
    active_sources = [source for source, share in enumerate(shares) if share]
    for source in sorted(
        active_sources, key=lambda source: limits[source] / shares[source]
    ):
        target = min(
            limits[source], remaining_total * shares[source] / remaining_weight
        )
        targets[source], remaining_total, remaining_weight = (
            float(target),
            remaining_total - target,
            remaining_weight - shares[source],
        )
    return targets


def assign_shard_slots(
    sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard: int,
    n_shards: int,
    seed: int,
) -> dict[str, np.ndarray]:
    """Assign blocks to one output shard's slots. Sources have ``sizes`` words and contribute ``targets`` across all shards.

    Each source's blocks are reshuffled every epoch, with its partial block always last. The final sampled
    block is truncated so that the source meets its target word count exactly.
    """
    n_blocks = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(targets, sizes.clip(1))
    offsets, counts = sample_shard_counts(
        full_epochs * n_blocks - (-remainder // block_words), shard, n_shards, seed
    )
    source = np.repeat(np.arange(len(sizes)), counts)
    epoch, position = np.divmod(concat_ranges(offsets, counts), n_blocks[source])

    block = position.copy()
    n_full = sizes[source] // block_words
    is_full = position < n_full
    keys = hash_rows([np.full(len(position), seed), source, epoch])
    block[is_full] = permute(position[is_full], n_full[is_full], keys[is_full])
    remaining_words = (
        np.minimum(sizes[source], targets[source] - epoch * sizes[source])
        - position * block_words
    )
    return {
        "shard": np.full(len(position), shard),
        "slot": np.random.default_rng([seed, shard]).permutation(len(position)),
        "source_no": source,
        "epoch": epoch,
        "block": block,
        "n_used": np.minimum(block_words, remaining_words),
    }


def sample_shard_counts(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards combined and for this shard.

    The shard range is bisected repeatedly, with one multinomial sample for the slots of each lower half. This
    keeps the shards evenly sized and makes their counts sum exactly to ``quotas``.
    """
    start = 0
    end = n_shards
    offsets = np.zeros_like(quotas)
    while end - start > 1:
        middle = (start + end) // 2
        n_slots = int(quotas.sum()) * (middle - start) // (end - start)
        lower_counts = _sample_capped_multinomial(
            np.random.default_rng([seed, start, end]), n_slots, quotas
        )
        if shard < middle:
            end, quotas = middle, lower_counts
        else:
            start = middle
            quotas = quotas - lower_counts
            offsets = offsets + lower_counts
    return offsets, quotas


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``0 .. size - 1`` that its key selects.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ extend_hashes(keys[pending], right * _FEISTEL_ROUNDS + round_no)
                & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial source counts in proportion to the quotas, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            capacity, rng.multinomial(n_unfilled, capacity / capacity.sum())
        )
    return counts
