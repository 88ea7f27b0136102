"""Anchors: position-independent fingerprints shared by identical byte windows.

A window's anchor is the minimum hash of its n-grams, which are its substrings of a fixed, shorter length
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from reelwright.functions.arrays import iter_chunk_slices
from reelwright.llm.kernels import is_run_start, mix64

_POSITION_MASK = np.uint64(2**20 - 1)
_WINDOWS_PER_CHUNK = 1 << 15
_MAX_RUN_LENGTH = 512
# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of ``n_windows`` consecutive windows sharing an ``anchor``, from byte ``first`` of the text at index ``owner``.

    ``recurs`` is true if the anchor occurs at multiple positions within the run itself.
    """

    anchor: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, starts: np.ndarray, window_size: int, ngram_size: int
) -> AnchorRuns:
    """Group the windows of concatenated texts into anchor runs. Each text must be at least one window long."""
    change_offsets, positions, anchors = _find_anchor_changes(
        data, window_size, ngram_size
    )
    ends = starts[1:] - window_size + 1
    boundaries = np.sort(np.concatenate((change_offsets, starts[:-1], ends)))
    boundaries = boundaries[is_run_start(boundaries)]
    text_index = starts.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < ends[text_index]
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds]
    text_index = text_index[in_bounds]
    change_index = change_offsets.searchsorted(start, "right") - 1
    anchor = anchors[change_index]
    position = positions[change_index]

    is_start = is_run_start(text_index, anchor)
    is_start |= is_run_start(
        (start - np.maximum.accumulate(start * is_start)) // _MAX_RUN_LENGTH
    )
    is_end = np.roll(is_start, -1)
    text_index = text_index[is_start]
    start = start[is_start]
    recurs = position[is_start] != position[is_end]
    return AnchorRuns(
        anchor[is_start],
        text_index,
        start - starts[text_index],
        end[is_end] - start,
        recurs,
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the minimum-hash n-gram changes, with that n-gram's position and hash."""
    results = []
    for chunk in iter_chunk_slices(len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_ngrams(
            data[chunk.start : chunk.stop + window_size - 1], ngram_size
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, window_size - ngram_size + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_offsets = np.flatnonzero(is_run_start(minima))
        positions = (minima[change_offsets] & _POSITION_MASK).view(np.int64)
        results.append(
            (
                chunk.start + change_offsets,
                chunk.start + positions,
                mix64(hashes[positions]),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram: read eight bytes at each offset (one for shorter n-grams), then repeatedly double the width."""
    width = 8 if ngram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while step := min(width, ngram_size - width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed *= _HASH_MULTIPLIER + 2 * width
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    hashes *= _HASH_MULTIPLIER
    return hashes
