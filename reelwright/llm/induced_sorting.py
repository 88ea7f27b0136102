"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory", 2013. A leftmost S-type
(LMS) suffix, or *valley*, is smaller than both adjacent suffixes in the text. Once the LMS suffixes are sorted, an
ascending pass through a priority queue induces the order of the L-type suffixes, and a descending pass induces
that of the S-type suffixes. The LMS suffixes are sorted by assigning lexicographic names to the LMS substrings
and recursively sorting the suffixes of the reduced text.

Each queue tuple is two 64-bit integers, each packing two 32-bit fields: (symbol, repeats) and (position, link).
``repeats`` counts the equal symbols that follow, so that a whole run is induced at once. For a seed tuple it is
complemented, which sorts the seed after everything induced into its bucket, and ``link`` is the LCP with the
previous seed. For an induced tuple, ``link`` is the rank of the tuple that induced it; a range minimum query
over the LCPs between two such ranks gives the LCP of the tuples they induced.

All arrays are allocated in the workspace and processed in blocks, so memory usage is independent of text length.
"""

from collections.abc import Iterator

import numpy as np

from reelwright.functions.arrays import concat_ranges
from reelwright.llm.kernels import (
    is_run_start,
    segment_sums,
    iter_bounded_slices,
    sizes_to_offsets,
)
from reelwright.llm.spilling import DiskQueue, Workspace

MAX_SYMBOLS = 2**31 - 1
_HALF, _LOW = 32, 2**32 - 1


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor, capped at ``max_lcp``.

    The text must have 2 to ``MAX_SYMBOLS`` symbols, all below ``alphabet_size``, and end with a unique 0 sentinel.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a text of {len(text)} symbols must be split into shards")
    level = _RecursionLevel(text, alphabet_size, workspace)
    names, n_names = level.name_valleys()
    if n_names < len(names):
        lms_order, reduced_lcp = build_suffix_array(names, n_names, max_lcp, workspace)
    else:
        lms_order = workspace.zeros(n_names, np.int32)
        reduced_lcp = workspace.zeros(n_names, np.uint8)
        for block in workspace.blocks(n_names):
            lms_order[names[block]] = np.arange(block.start, block.stop)
    queue = DiskQueue(workspace)
    queue.push_sorted(
        workspace.concatenate(level.sorted_valleys(lms_order, reduced_lcp, max_lcp))
    )

    suffix_array = workspace.zeros(len(text), np.int32)
    lcp = workspace.zeros(len(text) + 1, np.min_scalar_type(max_lcp))
    suffix_array[0], end = len(text) - 1, len(text)
    for _, positions, successor_lcp in level.induce(queue, max_lcp):
        start = end - len(positions)
        suffix_array[start:end], lcp[start + 1 : end + 1], end = (
            positions[::-1],
            successor_lcp[::-1],
            start,
        )
    return suffix_array, lcp[:-1]


class _RecursionLevel:
    """The text at one recursion level, with its LMS positions and the length of the run ending at each position."""

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: Workspace):
        self.text = text
        self.alphabet = alphabet_size
        self.space = workspace
        self.mirrored = workspace.concatenate(
            alphabet_size - 1 - text[block] for block in workspace.blocks(len(text))
        )
        self.run_lengths = workspace.concatenate(self._run_lengths())
        self.valleys, self.valley_repeats = workspace.concatenate(self._valleys()).T
        self.safe_upwards, self.safe_downwards = self._safe_limits(
            text
        ), self._safe_limits(self.mirrored)

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Rank the distinct LMS substrings. Inducing from unsorted LMS suffixes is enough to sort these substrings."""
        queue = DiskQueue(self.space)
        lms_ordinals = self.space.zeros(len(self.text), np.int32)
        for block in self.space.blocks(len(self.valleys)):
            queue.push(self._seeds(np.arange(block.start, block.stop), 0))
            lms_ordinals[self.valleys[block]] = np.arange(block.start, block.stop) + 1

        names = self.space.zeros(len(self.valleys), np.int32)
        n_names = 0
        prev_substring = np.zeros((2, 1), np.int64)
        for _, positions, _ in self.induce(queue, 0):
            lms_indices = lms_ordinals[positions]
            if len(lms_indices := lms_indices[lms_indices > 0] - 1):
                starts = self.valleys[lms_indices]
                substrings = np.hstack(
                    (
                        prev_substring,
                        [starts, self.valleys[lms_indices + 1] - starts + 1],
                    )
                )
                names[lms_indices] = descending_ranks = n_names + np.cumsum(
                    self._differ_from_previous(*substrings)
                )
                n_names = int(descending_ranks[-1])
                prev_substring = substrings[:, -1:]
        for block in self.space.blocks(len(names) - 1):
            names[block] = n_names + 1 - names[block]
        return names, n_names + 1

    def sorted_valleys(
        self, lms_order: np.ndarray, reduced_lcp: np.ndarray, max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Yield sorted LMS seeds. Each LCP spans the matching LMS substrings and extends into the first mismatch."""
        carry = self.valleys[:1] - 1
        for block in self.space.blocks(len(lms_order)):
            current = self.valleys[lms_order[block]]
            previous = np.concatenate((carry, current[:-1]))
            carry = current[-1:]
            lcp = np.minimum(
                self.valleys[lms_order[block] + reduced_lcp[block]] - current, max_lcp
            )
            active = np.flatnonzero(lcp < max_lcp)
            while len(active):
                active = active[
                    self.text[current[active] + lcp[active]]
                    == self.text[previous[active] + lcp[active]]
                ]
                lcp[active] += 1
                active = active[lcp[active] < max_lcp]
            yield self._seeds(lms_order[block], lcp)

    def induce(
        self, lms_queue: DiskQueue, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run both passes, yielding keys, positions and LCPs in descending suffix order, excluding the sentinel."""
        ascending = self._sweep(self.text, self.safe_upwards, lms_queue, max_lcp)
        l_type_tuples = self.space.concatenate(
            _build_tuples(*columns)[columns[0] & _LOW <= MAX_SYMBOLS]
            for columns in ascending
        )
        queue = DiskQueue(self.space)
        queue.push_sorted(
            self.space.concatenate(self._turned_around(l_type_tuples[::-1]))
        )
        return self._sweep(self.mirrored, self.safe_downwards, queue, max_lcp)

    def _sweep(
        self, text: np.ndarray, safe_limits: np.ndarray, queue: DiskQueue, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run one induction pass: pop suffixes in order and push each one's preceding run if its symbol is greater."""
        lcp_table = _LcpTable(len(text), max_lcp, self.space)
        symbol = 0
        n_popped = 0
        while symbol < self.alphabet:
            symbol = int(safe_limits[symbol])
            for tuples in queue.pop_below(symbol << _HALF):
                keys = tuples[:, 0]
                positions = tuples[:, 1] >> _HALF
                yield keys, positions, (
                    lcp_table.extend(keys, tuples[:, 1] & _LOW) if max_lcp else 0
                )
                preceding_keys = (
                    text.take(positions - 1, mode="clip").astype(np.int64) << _HALF
                )
                (inducing,) = (preceding_keys > keys).nonzero()
                self._push_runs(
                    queue,
                    preceding_keys[inducing],
                    positions[inducing] - 1,
                    inducing + n_popped,
                )
                n_popped += len(tuples)

    def _push_runs(
        self, queue: DiskQueue, keys: np.ndarray, ends: np.ndarray, ranks: np.ndarray
    ) -> None:
        tuples = _build_tuples(keys, ends, ranks)
        lengths = self.run_lengths[ends]
        if lengths.sum() == len(lengths):
            queue.push(tuples)
            return
        for chunk in iter_bounded_slices(sizes_to_offsets(lengths), self.space.block):
            runs = tuples[chunk].repeat(lengths[chunk], axis=0)
            repeats = concat_ranges(0, lengths[chunk])
            runs[:, 0] += repeats
            runs[:, 1] -= repeats << _HALF
            queue.push(runs)

    def _turned_around(self, l_type_tuples: np.ndarray) -> Iterator[np.ndarray]:
        """Convert L-type tuples into seeds for the descending pass. Each takes the LCP of the next larger tuple."""
        carry = np.zeros(1, np.int64)
        for block in self.space.blocks(len(l_type_tuples)):
            keys, payloads = l_type_tuples[block].T
            lcp = np.concatenate((carry, payloads & _LOW))
            yield _build_tuples(
                (self.alphabet << _HALF) - 1 - keys, payloads >> _HALF, lcp[:-1]
            )
            carry = lcp[-1:]

    def _safe_limits(self, text: np.ndarray) -> np.ndarray:
        """Return the lowest bucket induced from each symbol or any greater one. Lower buckets can be popped at once."""
        limits = self.space.zeros(self.alphabet, np.int32)
        limits[:] = self.alphabet
        for block in self.space.blocks(len(text) - 1):
            previous = text[block].astype(np.int32)
            current = text[block.start + 1 : block.stop + 1]
            np.minimum.at(
                limits, current, np.where(previous > current, previous, self.alphabet)
            )
        return np.minimum.accumulate(limits[::-1], out=limits[::-1])[::-1]

    def _run_lengths(self) -> Iterator[np.ndarray]:
        run_start = 0
        for block in self.space.blocks(len(self.text)):
            positions = np.arange(block.start, block.stop, dtype=np.int32)
            is_start = is_run_start(self.text[block])
            is_start[0] = self.text[block.start] != self.text[block.start - 1]
            starts = np.maximum.accumulate(np.where(is_start, positions, run_start))
            run_start = starts[-1]
            yield positions - starts + 1

    def _valleys(self) -> Iterator[np.ndarray]:
        for block in self.space.blocks(len(self.text) - 1):
            ends = block.start + np.flatnonzero(
                self.text[block] < self.text[block.start + 1 : block.stop + 1]
            )
            repeats = self.run_lengths[ends] - 1
            is_lms = self.text[ends - repeats - 1] > self.text[ends]
            yield np.stack((ends - repeats, repeats), axis=1, dtype=np.int32).compress(
                is_lms, axis=0
            )
        yield np.array([[len(self.text) - 1, 0]], np.int32)

    def _seeds(self, lms_indices: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        positions = self.valleys[lms_indices].astype(np.int64)
        repeats = self.valley_repeats[lms_indices].astype(np.int64)
        return _build_tuples(
            self.text[positions].astype(np.int64) << _HALF | _LOW - repeats,
            positions,
            lcp,
        )

    def _differ_from_previous(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        differs = lengths[1:] != lengths[:-1]
        same_length_pairs = np.flatnonzero(~differs)
        for chunk in iter_bounded_slices(
            sizes_to_offsets(lengths[same_length_pairs]), 4 * self.space.block
        ):
            pairs = same_length_pairs[chunk]
            left = concat_ranges(starts[pairs], lengths[pairs])
            right = left + np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
            differs[pairs] = segment_sums(
                self.text[left] != self.text[right], sizes_to_offsets(lengths[pairs])
            )
        return differs


class _LcpTable:
    """The LCPs of the tuples popped during a pass, with a sparse table for range minimum queries."""

    def __init__(self, capacity: int, max_lcp: int, workspace: Workspace):
        self._capacity = capacity
        self._limit = max_lcp
        self._space = workspace
        self._n_popped = 0
        self._last = np.array([[-1], [0]])
        # Row k stores the minimum of the 2**k values ending at each rank. All-zero updates are skipped.
        self._minima = workspace.zeros(
            capacity * capacity.bit_length() if max_lcp else 0,
            np.min_scalar_type(max_lcp),
        )

    def extend(self, keys: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Append a batch of popped tuples and return each one's LCP with its predecessor."""
        combined = np.concatenate((self._last, (keys, links)), axis=1)
        (keys, links), self._last = combined, combined[:, -1:]
        repeats = np.minimum(keys & _LOW, ~keys & _LOW)
        is_induced = keys[1:] & _LOW <= MAX_SYMBOLS
        same_key = keys[1:] == keys[:-1]
        same_symbol = keys[1:] ^ keys[:-1] <= _LOW

        # When the repeat counts differ, the LCP is the length of the shorter run.
        lcp = np.where(
            same_key,
            links[1:],
            (np.minimum(repeats[1:], repeats[:-1]) + 1) * same_symbol,
        )
        (tied,) = (is_induced & same_key).nonzero()
        lcp[tied] = repeats[tied] + 1 + self._least(links[tied], links[tied + 1])
        self._append(np.minimum(lcp, self._limit, out=lcp))
        return lcp

    def _least(
        self, start_exclusive: np.ndarray, end_inclusive: np.ndarray
    ) -> np.ndarray:
        rows = np.frexp(end_inclusive - start_exclusive)[1].astype(np.int64) - 1
        offsets = rows * self._capacity
        return np.minimum(
            self._minima[offsets + end_inclusive],
            self._minima[offsets + start_exclusive + (1 << rows)],
        )

    def _append(self, values: np.ndarray) -> None:
        start, width, self._n_popped = self._n_popped, 1, self._n_popped + len(values)
        row = self._minima
        while values.any():
            row[start : self._n_popped] = values
            # The first LCP is zero, so any window extending before it also has a minimum of zero.
            start = max(start, width)
            values = np.minimum(
                row[start : self._n_popped], row[start - width : self._n_popped - width]
            )
            row, width = row[self._capacity :], 2 * width


def _build_tuples(
    keys: np.ndarray, positions: np.ndarray, links: np.ndarray | int
) -> np.ndarray:
    tuples = np.empty((len(keys), 2), np.int64)
    tuples[:, 0], tuples[:, 1] = keys, positions << _HALF | links
    return tuples
