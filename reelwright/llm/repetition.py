"""Repetition quality filters based on the fraction of a text in duplicate word n-grams and lines.

Each document is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import flatten, owners
from reelwright.llm.corpus import text_or_empty
from reelwright.llm.kernels import (
    byte_view,
    extend_hashes,
    argsort_hashes,
    is_in_multirow_run,
    is_run_start,
    segment_sums,
    mix64,
    iter_bounded_slices,
    split_words,
    sizes_to_offsets,
)

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al., "Scaling language models", 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet. Shares are fractions of its word characters, and limits are inclusive.

    Up to ``tolerated_chars`` may always repeat, so a short text is not dropped for repeating its heading in its footer.
    """

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    tolerated_chars: int = 100
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    @property
    def share_limits(self) -> dict[str, float]:
        ngram_limits = {
            f"dup_{n}gram_share": limit
            for n, limit in sorted(self.max_ngram_shares.items())
        }
        return {"dup_line_share": self.max_line_share, **ngram_limits}


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and the following metrics, computed over its full text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a repeated window of ``window_words``, including its first occurrence;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of word characters in lines or word n-grams
      that occurred earlier in the text. Characters in overlapping n-grams are counted once;
    - ``kept``: the base checks passed and every share is within its limit or the ``tolerated_chars`` allowance.

    Null text is treated as empty: its metrics are zero and it is not kept. Duplicate rows are preserved, and empty
    input returns no rows. Each text is processed whole, using memory proportional to its length.
    """
    return docs.select(
        "doc_id", repetition_metrics(text_or_empty(), rules).alias("measures")
    ).select("doc_id", "measures.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that ``measure_repetition`` marks as ``kept``, preserving all columns."""
    return docs.filter(repetition_metrics(text_or_empty(), rules)["kept"])


def repetition_metrics(text: Column, rules: RepetitionRules) -> Column:
    """Return a struct of repetition metrics for a non-null text column."""
    field_types = {
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "base_failed": "boolean",
        "kept": "boolean",
    }
    field_types |= dict.fromkeys(rules.share_limits, "double")

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in field_types.items()))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = [
            _evaluate_rules(texts[rows], rules)
            for rows in iter_bounded_slices(byte_view(texts)[1], _BATCH_BYTES)
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate([chunk[name] for chunk in chunks]) for name in field_types],
            field_types,
        )

    return compute_metrics(text)


def _evaluate_rules(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    data, offsets = byte_view(texts)
    metrics = {
        "n_symbols": segment_sums(_is_any_of(SYMBOLS, data), offsets),
        **_compute_word_metrics(texts, rules),
    }
    metrics["n_dup_lines"], dup_line_chars = _count_duplicate_lines(texts)
    metrics["dup_line_share"] = dup_line_chars / metrics["word_chars"].clip(1)
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    metrics["base_failed"] = (metrics["n_words"] < rules.min_words) | too_repetitive
    tolerated_share = rules.tolerated_chars / metrics["word_chars"].clip(1)
    within_limits = [
        metrics[name] <= np.maximum(limit, tolerated_share)
        for name, limit in rules.share_limits.items()
    ]
    return {**metrics, "kept": ~metrics["base_failed"] & np.all(within_limits, axis=0)}


def _compute_word_metrics(
    texts: pa.Array, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    row_idx = owners(words.starts)
    word_offsets = np.arange(len(row_idx) + 1)
    char_offsets = sizes_to_offsets(
        np.asarray(pc.utf8_length(words.distinct))[words.codes]
    )

    def count_covered(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        ends = np.minimum(starts + n, np.append(starts, len(row_idx))[1:])
        return np.bincount(
            row_idx[starts], offsets[ends] - offsets[starts], len(texts)
        ).astype(np.int64)

    metrics = {
        "n_words": np.diff(words.starts),
        "word_chars": np.diff(char_offsets[words.starts]),
    }
    doc_word_ids = row_idx * len(words.distinct) + words.codes
    for n, starts, seen_before in _find_repeated_ngrams(
        doc_word_ids, max([rules.window_words, *rules.max_ngram_shares])
    ):
        if n == rules.window_words:
            metrics["n_repeat_words"] = count_covered(starts, n, word_offsets)
        if n in rules.max_ngram_shares:
            metrics[f"dup_{n}gram_share"] = count_covered(
                starts[seen_before], n, char_offsets
            ) / metrics["word_chars"].clip(1)
    return metrics


def _find_repeated_ngrams(
    word_ids: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start positions of repeated n-grams, and a mask of the occurrences after the first.

    Word ids are disjoint across texts, so an n-gram spanning two texts is always unique. The rolling hash is
    extended only for n-grams that are still repeated, which keeps large values of n cheap.
    """
    starts = np.arange(len(word_ids))
    hashes = mix64(word_ids)
    word_ids = np.append(word_ids, -1)
    for n in range(1, max_n + 1):
        order = argsort_hashes(hashes)
        is_first = is_run_start(hashes[order])
        is_repeated, seen_before = np.empty((2, len(order)), bool)
        is_repeated[order], seen_before[order] = is_in_multirow_run(is_first), ~is_first
        starts = starts[is_repeated]
        yield n, starts, seen_before[is_repeated]
        hashes = extend_hashes(hashes[is_repeated], word_ids[starts + n])


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and the word characters in those lines."""
    lines, offsets = flatten(pc.split_pattern(texts, "\n"))
    row_idx = owners(offsets)
    _, first_idx = np.unique(
        row_idx * len(lines) + np.asarray(lines.dictionary_encode().indices),
        return_index=True,
    )
    dup_idx = np.delete(np.arange(len(lines)), first_idx)
    dup_lines = lines.take(dup_idx)
    data, dup_offsets = byte_view(dup_lines)
    n_chars = np.asarray(pc.utf8_length(dup_lines)) - segment_sums(
        _is_any_of(WHITE_SPACE, data), dup_offsets
    )
    return np.bincount(
        row_idx[dup_idx[n_chars > 0]], minlength=len(texts)
    ), np.bincount(row_idx[dup_idx], n_chars, len(texts))


def _is_any_of(byte_values: bytes, data: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]
