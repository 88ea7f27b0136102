"""Benchmark decontamination using word-level approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, so every match contains at least one segment
unchanged. Segments are looked up by hash, and Myers' bit-parallel algorithm computes the edit distance around
each hit. Words are case-folded and compared by their 64-bit hashes; non-alphanumeric characters act only as
separators.

The benchmark is indexed once, into sorted arrays in files of bounded size that tasks memory-map. Each text is
tokenized and hashed once regardless of the number of index files, and documents are never shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import concat_ranges
from reelwright.llm.corpus import text_or_empty
from reelwright.llm.kernels import (
    as_bytes,
    byte_view,
    digests,
    extend_hashes,
    mix64,
    iter_bounded_slices,
    sizes_to_offsets,
)
from reelwright.llm.shared_storage import MappedFiles
from reelwright.operators.partitioning import group_round_robin
from reelwright.runtime.array_files import resolve_shared_dir, write_arrays

# Kana and Han characters, which are written without spaces and so count as a word each.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "end_word": pa.int64(),
        "item_words": pa.int32(),
    }
)
# Maximum number of leading words of a segment used as its lookup key.
_KEY_WORDS = 8
_BATCH_BYTES = 1 << 20
# Number of index files each task caches when the storage does not support memory mapping.
_FILES_IN_MEMORY = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.15,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``min_distance`` and benchmark ``matches`` for each document.

    An item (``item_id``, ``text``) matches if some passage of the document can be turned into it by inserting,
    deleting or replacing at most ``error_rate`` of the item's words, rounded down, so short items must match
    exactly. Each match holds the item ID, the minimum edit distance, the exclusive end offset (in words) of the
    first passage at that distance, and the item's length, which callers can use to discount short items.

    Items and texts with no words, including null and empty ones, never match. Duplicate documents each produce a
    row, duplicate items count once, and empty input produces no rows. Each text is searched as a whole, using
    memory proportional to its length.
    """
    matches_df = docs.select(
        "doc_id",
        _build_matches_column(benchmark, error_rate, block_bytes).alias("matches"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_min(matches.distance) AS min_distance",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.15,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving all columns."""
    return docs.filter(
        F.size(_build_matches_column(benchmark, error_rate, block_bytes)) == 0
    )


def plain_words(text: bytes) -> list[str]:
    """Tokenize text into the case-folded words used to compute edit distance."""
    return _WORD_PATTERN.findall(text.decode(errors="replace").casefold())


def find_closest_passage(
    item: Sequence[Hashable], words: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage of ``words`` closest to ``item``, the first on ties.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas,
    ``vp`` and ``vn`` (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    match_masks: dict[Hashable, int] = {}
    for position, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vp = full_mask
    vn = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = hp << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _HashedTexts:
    """A batch of texts as a flat array of word hashes (``words``) with per-text offsets (``starts``)."""

    def __init__(self, texts: pa.Array):
        words = list(map(plain_words, as_bytes(texts)))
        encoded = pa.array(
            list(chain.from_iterable(words)), pa.large_string()
        ).dictionary_encode()
        self.words = digests(as_bytes(encoded.dictionary))[np.asarray(encoded.indices)]
        self.starts = sizes_to_offsets(list(map(len, words)))
        self._runs = [mix64(self.words)]

    def runs(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram of ``length`` words starting at each position."""
        while len(self._runs) < length:
            self._runs.append(
                extend_hashes(self._runs[-1][:-1], self.words[len(self._runs) :])
            )
        return self._runs[length - 1]


def _build_matches_column(
    benchmark: DataFrame, error_rate: float, block_bytes: int
) -> Column:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    folder = resolve_shared_dir(benchmark.sparkSession, "benchmark")
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = (
        items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    bucketed_df = items_df.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(item_id, text), {n_blocks}))")
    )
    write = partial(_write_index, folder, error_rate)
    files_df = group_round_robin(bucketed_df, "block", n_blocks).applyInArrow(
        lambda block: write(block), "name string"
    )
    file_names = [name for (name,) in files_df.collect()]

    @F.arrow_udf(
        "array<struct<item_id: bigint, distance: int, end_word: bigint, item_words: int>>"
    )
    def match_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = MappedFiles(folder, _FILES_IN_MEMORY)
        for batch in batches:
            matches = [[] for _ in range(len(batch))]
            for chunk in iter_bounded_slices(byte_view(batch)[1], _BATCH_BYTES):
                texts = _HashedTexts(batch[chunk])
                for text_idx, *match in chain.from_iterable(
                    _search_index(indexes[name], texts) for name in file_names
                ):
                    matches[chunk.start + text_idx].append(tuple(match))
            yield pa.array(matches, pa.list_(_MATCH_TYPE))

    return F.sort_array(match_items(text_or_empty()))


def _write_index(folder: str, error_rate: float, block: pa.Table) -> pa.Table:
    """Write an index file of items, their segments sorted by key, and a prefilter (``sieve``) on the keys' low bits."""
    items = _HashedTexts(block["text"].combine_chunks())
    word_counts = np.diff(items.starts)
    edit_limits = np.floor(np.round(error_rate * word_counts, 9)).astype(np.int64)
    n_segments = np.minimum(edit_limits + 1, word_counts)
    item_idx = np.repeat(np.arange(len(word_counts)), n_segments)
    segment_idx = concat_ranges(0, n_segments)
    starts, ends = (
        word_counts[item_idx] * idx // n_segments[item_idx]
        for idx in (segment_idx, segment_idx + 1)
    )

    lengths = np.minimum(ends - starts, _KEY_WORDS)
    keys = np.empty(len(item_idx), np.uint64)
    for length in np.unique(lengths):
        keys[lengths == length] = items.runs(length)[
            (items.starts[item_idx] + starts)[lengths == length]
        ]
    prefilter = np.zeros(16 << len(keys).bit_length(), np.uint8)
    prefilter[keys & (len(prefilter) - 1)] = 1
    order = np.argsort(keys)
    segment_arrays = {
        "keys": keys[order],
        "owners": item_idx[order],
        "firsts": starts[order],
        "lengths": np.unique(lengths),
    }
    item_arrays = {
        "ids": block["item_id"].combine_chunks(),
        "words": items.words,
        "starts": items.starts,
        "budgets": edit_limits,
    }
    return pa.table(
        {
            "name": [
                write_arrays(folder, sieve=prefilter, **segment_arrays, **item_arrays)
            ]
        }
    )


def _search_index(index: dict[str, pa.Array], texts: _HashedTexts) -> Iterator[tuple]:
    """Yield ``(text_idx, item_id, distance, end_word, item_words)`` for each match against one index file."""
    item_words, item_starts, edit_limits = (
        np.asarray(index[name]) for name in ("words", "starts", "budgets")
    )
    for text_idx, candidates in _find_candidate_starts(index, texts):
        words = texts.words[texts.starts[text_idx] : texts.starts[text_idx + 1]]
        for item_idx, starts in candidates.items():
            item, max_edits = item_words[
                item_starts[item_idx] : item_starts[item_idx + 1]
            ].tolist(), int(edit_limits[item_idx])
            alignments = []
            for start, end in _merge_windows(
                (pos - max_edits, pos + len(item) + max_edits) for pos in sorted(starts)
            ):
                distance, end_offset = find_closest_passage(
                    item, words[start:end].tolist()
                )
                alignments.append((distance, start + end_offset))
            if min(alignments)[0] <= max_edits:
                yield text_idx, index["ids"][item_idx].as_py(), *min(alignments), len(
                    item
                )


def _find_candidate_starts(
    index: dict[str, pa.Array], texts: _HashedTexts
) -> Iterator[tuple[int, dict[int, set[int]]]]:
    """For each text with a segment hit, yield its index and each candidate item's start offsets, assuming no edits."""
    keys, item_indices, offsets, prefilter = (
        np.asarray(index[name]) for name in ("keys", "owners", "firsts", "sieve")
    )
    hits_by_text = defaultdict(list)
    for ngram_hashes in map(texts.runs, index["lengths"].to_pylist()):
        positions = np.flatnonzero(
            prefilter[ngram_hashes.view(np.int64) & (len(prefilter) - 1)]
        )
        lows, highs = (
            keys.searchsorted(ngram_hashes[positions], side)
            for side in ("left", "right")
        )
        text_indices = texts.starts.searchsorted(positions, "right") - 1
        candidates = np.column_stack(
            [text_indices, positions - texts.starts[text_indices], lows, highs]
        )
        for text_idx, *hit in candidates[lows < highs].tolist():
            hits_by_text[text_idx].append(hit)
    for text_idx, hits in hits_by_text.items():
        starts_by_item = defaultdict(set)
        for position, low, high in hits:
            for item_idx, offset in zip(
                item_indices[low:high].tolist(), offsets[low:high].tolist()
            ):
                starts_by_item[item_idx].add(position - offset)
        yield text_idx, starts_by_item


def _merge_windows(windows: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows so that no word is scanned twice. Windows must be sorted and of equal length."""
    merged: list[list[int]] = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([max(0, start), end])
    return merged
