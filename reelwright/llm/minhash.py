"""MinHash band keys and exact Jaccard similarity over the character shingles of lines.

Signatures are filled in rounds (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017). In each round, every
shingle is hashed to slots and values, and a slot keeps the minimum value from the first round that hits it. As with
one permutation per slot, the probability that two lines match in a slot equals their Jaccard similarity. However, a
signature is complete once it has no empty slot, so the shingles of a long line are hashed once rather than once per slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelwright.functions.arrays import iter_chunk_slices, owners, concat_ranges
from reelwright.llm.kernels import (
    as_bytes,
    mix64,
    iter_bounded_slices,
    sizes_to_offsets,
)

# Combined number of shingles and slots per chunk, sized to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 17
_MATRIX_CELLS = 1 << 22
# A slot packs the round number into its high bits and a value into this many low bits.
_VALUE_BITS = 27
_EMPTY_SLOT = np.uint32(2**32 - 1)
# An odd number with evenly spread bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LineSimilarity:
    """Detects near-duplicate lines: those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_chars``-character substrings of the trimmed, lowercased line; a shorter line is a single
    shingle. A pair with similarity ``s`` is found with a probability of about ``1 - (1 - s ** band_rows) ** n_bands``:
    by default 99.93% at the threshold, and 99.999% at 0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    n_bands: int = 24
    band_rows: int = 6
    seed: int = 42

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Hash each band of each line's signature, returning an array of shape (n_bands, n_lines)."""
        points, starts = self._code_points(lines)
        weights = mix64(np.arange(self._n_slots)).reshape(self.n_bands, self.band_rows)
        keys = np.empty((self.n_bands, len(lines)), np.uint64)
        for chunk in iter_bounded_slices(
            starts + self._n_slots * np.arange(len(starts)), _VALUES_PER_CHUNK
        ):
            chunk_starts = starts[chunk.start : chunk.stop + 1]
            positions, shingle_offsets = self._shingle_places(
                chunk_starts - chunk_starts[0]
            )
            hashes = self._shingle_hashes(points[chunk_starts[0] : chunk_starts[-1]])[
                positions
            ]
            signatures = self._signatures(hashes, np.diff(shingle_offsets)).reshape(
                -1, self.n_bands, self.band_rows
            )
            keys[:, chunk] = np.einsum("lbr,br->bl", signatures, weights)
        return mix64(keys)

    def similar_pairs(
        self, lines: pa.Array, group_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of near-duplicate lines within each contiguous group, using exact Jaccard similarity."""
        points, starts = self._code_points(lines)
        positions, shingle_offsets = self._shingle_places(starts)
        (codes, n_codes), line_ids = _dictionary_encode(
            self._shingle_codes(points)[positions]
        ), owners(shingle_offsets)

        pairs, last_seen = [], np.empty(n_codes, np.int64)
        for start, end in pairwise(group_starts.tolist()):
            group = slice(shingle_offsets[start], shingle_offsets[end])
            last_seen[codes[group]] = indices = np.arange(group.stop - group.start)
            last_indices = last_seen[codes[group]]
            columns = ((last_indices == indices).cumsum() - 1)[last_indices]
            intersections = _count_intersections(
                line_ids[group] - start, columns, end - start
            )
            sizes = intersections.diagonal()
            left, right = (
                intersections
                >= self.threshold * (sizes + sizes[:, None] - intersections) - 1e-9
            ).nonzero()
            pairs.append((left + start, right + start))
        left, right = map(np.concatenate, zip(*pairs))
        return left[left < right], right[left < right]

    def shingle_sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and hash of each line's distinct shingles. Hash collisions remain separate entries."""
        points, starts = self._code_points(lines)
        positions, shingle_offsets = self._shingle_places(starts)
        (codes, n_codes), line_ids = _dictionary_encode(
            self._shingle_codes(points)[positions]
        ), owners(shingle_offsets)
        _, unique_indices = np.unique(line_ids * n_codes + codes, return_index=True)
        return (
            line_ids[unique_indices],
            self._shingle_hashes(points)[positions[unique_indices]],
        )

    @property
    def _n_slots(self) -> int:
        return self.n_bands * self.band_rows

    def _signatures(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one signature row per line from concatenated shingle hashes and per-line shingle counts."""
        signatures = np.full((len(counts), self._n_slots), _EMPTY_SLOT)
        pending = np.arange(len(counts))
        slot_offsets = np.repeat(pending.astype(np.uint32) * self._n_slots, counts)
        for round_no, multipliers in enumerate(self._rounds()):
            values = multipliers[:, None] * hashes
            slots = values >> 16
            slots *= self._n_slots
            slots >>= 16
            slots += slot_offsets
            values &= (1 << _VALUE_BITS) - 1
            values |= round_no << _VALUE_BITS
            np.minimum.at(signatures.ravel(), slots.ravel(), values.ravel())
            has_empty_slot = (signatures[pending] == _EMPTY_SLOT).any(axis=1)
            if not has_empty_slot.any():
                return signatures
            is_active = has_empty_slot.repeat(counts[pending])
            hashes = hashes[is_active]
            slot_offsets = slot_offsets[is_active]
            pending = pending[has_empty_slot]

    def _rounds(self) -> Iterator[np.ndarray]:
        """Yield each round's odd multipliers. Only short lines need many hashes, so rounds start small and grow."""
        start = 0
        while True:
            end = start * 3 // 2 + 1
            yield mix64(np.arange(start, end) + (self.seed << 32)).astype(np.uint32) | 1
            start = end

    def _code_points(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (line.decode(errors="replace") for line in as_bytes(lines))
        normalized = [
            line.strip().lower().ljust(self.shingle_chars, "\n") for line in decoded
        ]
        return np.frombuffer(
            "".join(normalized).encode("utf-32-le"), "<u4"
        ), sizes_to_offsets(list(map(len, normalized)))

    def _shingle_places(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(starts) - self.shingle_chars + 1
        return concat_ranges(starts[:-1], counts), sizes_to_offsets(counts)

    def _shingle_codes(self, points: np.ndarray) -> np.ndarray:
        """Encode the shingle at each position as an integer. Unlike hashes, these codes are collision-free."""
        char_codes, alphabet_size = _dictionary_encode(points)
        codes = np.zeros(len(points) - self.shingle_chars + 1, np.int64)
        n_codes = 1
        for column in sliding_window_view(char_codes, len(codes)):
            if n_codes * alphabet_size >= 2**63:
                codes, n_codes = _dictionary_encode(codes)
            codes *= alphabet_size
            codes += column
            n_codes *= alphabet_size
        return codes

    def _shingle_hashes(self, points: np.ndarray) -> np.ndarray:
        """Hash the shingle at each position. Hashes are odd so that their multiples cover every slot."""
        hashes = np.zeros(len(points) - self.shingle_chars + 1, np.uint32)
        for column in sliding_window_view(points, len(hashes)):
            hashes += column
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 15
        return hashes | 1


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, int]:
    encoded = pa.array(values).dictionary_encode()
    return np.asarray(encoded.indices).astype(np.int64), len(encoded.dictionary)


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows, multiplying the incidence matrix by its transpose in chunks."""
    intersections = np.zeros((n_rows, n_rows))
    chunks = list(iter_chunk_slices(columns.max() + 1, _MATRIX_CELLS // n_rows))
    for chunk in chunks:
        incidence = np.zeros((n_rows, chunk.stop - chunk.start), np.float32)
        indices = rows * incidence.shape[1] + (columns - chunk.start)
        incidence.ravel()[
            (
                indices[(columns >= chunk.start) & (columns < chunk.stop)]
                if len(chunks) > 1
                else indices
            )
        ] = 1
        intersections += incidence @ incidence.T
    return intersections
