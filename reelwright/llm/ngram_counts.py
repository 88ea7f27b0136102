"""Unpruned token and n-gram counts for a corpus, stored as sorted hash arrays.

A text's tokens are its ASCII-lowercased words followed by one end token. Words are counted first, and frequent
words are assigned small ids, which compress well. The highest-order n-grams are counted next. Each lower order
is then derived from the one above: an n-gram counts once toward its suffix, which gives the Kneser-Ney
continuation counts, and contributes to the context statistics of its prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwright.functions.arrays import concat_ranges
from reelwright.llm.exchange import (
    BLOCK_SCHEMA,
    EMPTY_BLOCKS,
    Spool,
    partition_records,
    gather,
    gather_in_parts,
    hash_to_shard,
)
from reelwright.llm.hash_arrays import remap_to_shards, write_shard
from reelwright.llm.kernels import (
    as_bytes,
    digests,
    argsort_hashes,
    is_run_start,
    hash_rows,
    split_batches,
    split_words,
)
from reelwright.llm.lookups import Lookup, LookupStep, map_with_lookups
from reelwright.llm.shared_storage import NumberedFiles, store
from reelwright.runtime.array_files import publish_arrays

# For lower orders, a row holds the n-gram's count, the total count of its continuations,
# and the number of continuations seen once, twice and more than twice.
CONTEXT_WIDTH = 5
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_PADDING_ID, _FIRST_WORD_ID = 0, 2
_SUMMARY_SCHEMA = (
    "shard bigint, total bigint, n_distinct bigint, n_with_count array<bigint>"
)
_PARTS_PER_SHARD = 8


@dataclass(frozen=True)
class CountTable:
    """A persisted count table: its shard files, total count, number of entries, and counts of counts for 1 to 4."""

    files: NumberedFiles
    total: int
    n_distinct: int
    n_with_count: list[int]


class Tokens(NamedTuple):
    """Token ``ids`` for a batch of left-padded texts, with their training ``counts``.

    ``places`` holds the indices of the non-padding tokens, and ``starts`` holds each text's offset into ``places``.
    """

    ids: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    starts: np.ndarray


def build_vocabulary_step(word_counts: CountTable) -> LookupStep:
    """Build the vocabulary lookup step required by ``read_tokens``."""
    return LookupStep(
        [(word_counts.files, 1)], lambda batch, _: _encode_tokens(batch["text"])[:1]
    )


def read_tokens(texts: pa.Array, vocabulary: Lookup, order: int) -> Tokens:
    """Tokenize texts and look up their ids. Out-of-vocabulary words share one id; padding gets the end token's count."""
    hashes, codes, starts = _encode_tokens(texts)
    row_numbers, counts = vocabulary.look_up(hashes)
    positions = concat_ranges(
        starts[:-1] + (order - 1) * np.arange(1, len(starts)), np.diff(starts)
    )
    ids = np.full(positions[-1] + 1, _PADDING_ID, np.uint64)
    padded_counts = np.full(positions[-1] + 1, counts[-1, 0])
    ids[positions], padded_counts[positions] = (row_numbers + _FIRST_WORD_ID)[
        codes
    ], counts[:, 0][codes]
    return Tokens(ids, padded_counts, positions, starts)


def assign_longest_ngram_shards(
    hashes: np.ndarray, tokens: Tokens, ends: np.ndarray, word_counts: CountTable
) -> np.ndarray:
    """Return the shard of each highest-order n-gram, given its hash and end position.

    N-grams are partitioned by their second-to-last word, which they share with their prefix and suffix, so those
    are mostly pre-aggregated before the next shuffle. Each word is salted in proportion to its frequency.
    """
    n_shards = len(word_counts.files)
    n_salts = (
        tokens.counts[ends - 1]
        // (word_counts.total // (n_shards * _PARTS_PER_SHARD) + 1)
        + 1
    )
    return hash_to_shard(
        hash_rows([tokens.ids[ends - 1], hashes % n_salts.view(np.uint64)]), n_shards
    )


def count_words(
    texts: DataFrame, folder: str, n_shards: int, batch_bytes: int
) -> CountTable:
    """Count the tokens in the ``text`` column."""
    files = NumberedFiles.new(n_shards)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", batch_bytes):
            hashes, codes, _ = _encode_tokens(batch["text"])
            yield partition_records(
                [hashes, np.bincount(codes)], hash_to_shard(hashes, n_shards), n_shards
            )

    def write_counts(shard: int, columns: np.ndarray) -> pa.Table:
        first_indices, (counts,) = _sum_by_hash(columns[0], columns[1:])
        rank_order = np.lexsort((columns[0][first_indices], ~counts))
        file_name = write_shard(
            folder,
            n_shards,
            columns[0][first_indices[rank_order]],
            np.arange(len(counts)),
            counts[rank_order, None],
        )
        publish_arrays(folder, file_name, files[shard])
        return _summarize_shard(shard, counts)

    return _finalize_table(
        store(
            gather(
                texts.mapInArrow(emit_partial_counts, BLOCK_SCHEMA),
                n_shards,
                write_counts,
                _SUMMARY_SCHEMA,
            )
        ),
        folder,
        files,
        1,
    )


def count_ngrams(
    texts: DataFrame, folder: str, word_counts: CountTable, order: int, batch_bytes: int
) -> list[CountTable]:
    """Build count tables for n-gram lengths 1 to ``order``. Each length is materialized as a separate step."""
    n_shards = len(word_counts.files)

    def emit_partial_counts(
        batch: pa.RecordBatch, lookups: list[Lookup]
    ) -> pa.RecordBatch:
        tokens = read_tokens(batch["text"], lookups[0], order)
        ngrams = np.stack(
            [tokens.ids[tokens.places - lag] for lag in reversed(range(order))]
        )
        hashes = hash_rows(ngrams)
        first_indices, counts = _sum_by_hash(
            hashes, np.ones((1, len(hashes)), np.uint64)
        )
        shards = assign_longest_ngram_shards(
            hashes[first_indices], tokens, tokens.places[first_indices], word_counts
        )
        return partition_records(
            [*ngrams.take(first_indices, axis=1), *counts], shards, n_shards
        )

    blocks = map_with_lookups(
        texts,
        folder,
        [build_vocabulary_step(word_counts)],
        emit_partial_counts,
        BLOCK_SCHEMA,
        batch_bytes,
    )
    gather_shards = partial(gather_in_parts, blocks, n_shards)
    schema = f"{_SUMMARY_SCHEMA}, {BLOCK_SCHEMA}"
    tables = []
    for length in range(order, 0, -1):
        files = NumberedFiles.new(n_shards)
        width = 1 if length == order else CONTEXT_WIDTH
        write_counts = partial(_write_ngrams, folder, files, length, length == order)
        spool = Spool(
            texts.sparkSession, gather_shards(write_counts, schema), schema, n_shards
        )
        tables.insert(0, _finalize_table(spool.other_rows(), folder, files, width))
        gather_shards = spool.gather
    return tables


def _encode_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes (end token last), each token's index into them, and each text's start offset."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.starts[1:], len(words.distinct))
    return (
        digests([*as_bytes(words.distinct), _END_TOKEN]),
        codes,
        words.starts + np.arange(len(words.starts)),
    )


def _write_ngrams(
    folder: str,
    files: NumberedFiles,
    length: int,
    is_longest: bool,
    shard: int,
    columns: np.ndarray,
) -> pa.Table:
    """Aggregate and write one shard, returning its summary and the partial counts for the next lower order."""
    n_shards = len(files)
    hashes = hash_rows(columns[:length])
    first_indices, values = _sum_by_hash(hashes, columns[length:])
    hashes = (
        remap_to_shards(hashes[first_indices], np.uint64(shard), n_shards)
        if is_longest
        else hashes[first_indices]
    )
    publish_arrays(
        folder,
        write_shard(folder, n_shards, hashes, *_factorize_rows(values)),
        files[shard],
    )
    summary = _summarize_shard(shard, values[0])
    nonzero = np.flatnonzero(values[0])
    if length == 1:
        blocks = EMPTY_BLOCKS
    else:
        blocks = _partition_lower_order_ngrams(
            columns[:length].take(first_indices[nonzero], axis=1),
            values[0][nonzero],
            n_shards,
        )
    return pa.concat_tables([summary, pa.table(blocks)], promote_options="default")


def _partition_lower_order_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    lower_order = np.hstack((ngrams[1:], ngrams[:-1]))
    hashes = hash_rows(lower_order)
    first_indices, codes = _factorize_hashes(hashes)
    suffixes, prefixes = np.split(codes, 2)
    bincount = partial(np.bincount, minlength=len(first_indices))
    masks = (counts == 1, counts == 2, counts > 2)
    values = [
        bincount(suffixes),
        bincount(prefixes, counts).astype(np.int64),
        *(bincount(prefixes[mask]) for mask in masks),
    ]
    return partition_records(
        [*lower_order.take(first_indices, axis=1), *values],
        hash_to_shard(hashes[first_indices], n_shards),
        n_shards,
    )


def _sum_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by hash and return each group's first index and its sum of each value column."""
    sort_order = argsort_hashes(hashes)
    starts = np.flatnonzero(is_run_start(hashes[sort_order]))
    return sort_order[starts], np.add.reduceat(
        values.take(sort_order, axis=1), starts, axis=1
    )


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, and each element's index into the distinct hashes."""
    sort_order = argsort_hashes(hashes)
    codes = np.empty(len(hashes), np.int64)
    is_first = is_run_start(hashes[sort_order])
    codes[sort_order] = np.cumsum(is_first) - 1
    return sort_order[is_first], codes


def _factorize_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first_indices, codes = _factorize_hashes(hash_rows(values))
    return codes, values[:, first_indices].T


def _summarize_shard(shard: int, counts: np.ndarray) -> pa.Table:
    stats = {"total": int(counts.sum()), "n_distinct": int(np.count_nonzero(counts))}
    n_with_count = [int(np.count_nonzero(counts == count)) for count in (1, 2, 3, 4)]
    return pa.Table.from_pylist(
        [{"shard": shard, **stats, "n_with_count": n_with_count}]
    )


def _finalize_table(
    summaries: DataFrame, folder: str, files: NumberedFiles, width: int
) -> CountTable:
    """Aggregate a table's shard summaries. Empty shards also get a file, so a missing file is always an error."""

    def write_empty_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.uint64)
        zeros = np.zeros((1, width), np.uint64)
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                publish_arrays(
                    folder,
                    write_shard(folder, len(files), empty, empty, zeros),
                    files[shard],
                )
            yield batch

    sum_columns = ["total", "n_distinct", *(f"n_with_count[{i}]" for i in range(4))]
    sums = summaries.selectExpr(
        "count(*)", *(f"nvl(sum({column}), 0)" for column in sum_columns)
    )
    n_written, total, n_distinct, *n_with_count = sums.first()
    if n_written < len(files):
        missing_shards = (
            summaries.sparkSession.range(len(files))
            .toDF("shard")
            .join(summaries, "shard", "left_anti")
        )
        store(missing_shards.mapInArrow(write_empty_shards, "shard bigint"))
    return CountTable(files, total, n_distinct, n_with_count)
