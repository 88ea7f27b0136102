"""Token alignment between two vocabularies, A and B, for cross-tokenizer distillation.

A text is split into *groups* at the byte offsets where both tokenizations have a token boundary. The last A and B
tokens of a group form a *link*. Most groups have one token on each side with identical bytes, so an *identity map*
gives the B id from the A id. These links are counted in dense vectors indexed by A id; only the rest are shuffled
as pairs.

When two tokens end at the same offset, one is a suffix of the other. The number of distinct links is therefore
roughly bounded by the total bytes in both vocabularies, regardless of corpus size, so the counts are small enough
to send to every task. Texts and their tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import concat_ranges, to_lists
from reelwright.llm.corpus import text_or_empty
from reelwright.llm.kernels import (
    byte_view,
    from_byte_view,
    segment_sums,
    split_batches,
    sizes_to_offsets,
)
from reelwright.llm.shared_storage import store
from reelwright.llm.tokenizing import vocabulary_file
from reelwright.llm.vocabularies import Vocabulary, load_vocabulary

DEFAULT_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# A text's token ids in each vocabulary, plus a flag byte per token that is 1 at a group end. All four are binary,
# which Spark transfers and stores several times faster than numeric arrays; ``Aligner.groups`` unpacks them.
ALIGNMENT_COLUMNS = ("a_ids", "a_ends", "b_ids", "b_ends")

_SIZE_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups")
_LINK_COUNTS_SCHEMA = pa.schema(
    {
        "a_id": pa.int32(),
        "b_id": pa.int32(),
        "count": pa.int64(),
        "vector": pa.list_(pa.int64()),
    }
)
_BATCH_BYTES = 2 << 20
# Count vectors are shuffled in slices of this many ids to spread the aggregation across tasks.
_IDS_PER_SLICE = 256


class Aligner:
    """Aligns the tokenizations produced by two vocabulary files, which are read on the driver.

    Each file is a byte-level ``tokenizers`` definition or a SentencePiece model. The defaults are the
    ``DEFAULT_VOCABULARIES`` in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, a_file: str | None = None, b_file: str | None = None):
        paths = map(vocabulary_file, (a_file, b_file), DEFAULT_VOCABULARIES)
        self._files = [(path.suffix, path.read_bytes()) for path in paths]
        self.a_tokens, self.b_tokens = (
            load_vocabulary(*file).tokens.to_pylist() for file in self._files
        )
        self._n_ids = max(len(self.a_tokens), len(self.b_tokens))
        self._id_type = "<u2" if self._n_ids <= 1 << 16 else "<u4"

    @cached_property
    def identity_map(self) -> np.ndarray:
        """Map each A id to the last B id with the same bytes, or -1. Pieces come after their byte fallbacks."""
        b_id_by_token = {
            token: token_id for token_id, token in enumerate(self.b_tokens)
        }
        return np.array(
            [b_id_by_token.get(token, -1) for token in self.a_tokens], np.int32
        )

    @cached_property
    def max_links(self) -> int:
        """Upper bound on the number of distinct links in any corpus."""
        a_counts = Counter(self.a_tokens)
        b_counts = Counter(self.b_tokens)
        n_a_suffix_matches = sum(
            b_counts[token[start:]]
            for token in self.a_tokens
            for start in range(len(token))
        )
        return n_a_suffix_matches + sum(
            a_counts[token[start:]]
            for token in self.b_tokens
            for start in range(1, len(token))
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and the ``ALIGNMENT_COLUMNS`` for each space-prefixed text.

        A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip exactly through both
        vocabularies. Duplicate rows are preserved, other columns are ignored, and empty input gives empty
        output. Each text is aligned as a whole, using memory proportional to its length.
        """
        # Python workers cache broadcast values, so vocabularies stored in this dict are reused by later tasks.
        vocabulary_cache = docs.sparkSession.sparkContext.broadcast(
            {"files": self._files}
        )
        prefixed_text = F.concat(
            F.lit(" "), F.coalesce(F.try_validate_utf8(text_or_empty()), F.lit(""))
        )
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in _SIZE_COLUMNS),
                *(f"{name} binary" for name in ALIGNMENT_COLUMNS),
            ]
        )
        texts = docs.select(F.col("doc_id").cast("bigint"), prefixed_text.alias("text"))
        return texts.mapInArrow(
            partial(_align_batches, vocabulary_cache, self._id_type), schema
        )

    def count_links(self, aligned: DataFrame) -> DataFrame:
        """Return the ``count`` of each linked (``a_id``, ``b_id``) pair across all aligned texts."""
        count_partition = partial(_count_links, self.identity_map, self._id_type)
        schema = "a_id int, b_id int, count bigint, vector array<bigint>"
        partial_counts = store(
            aligned.select(*ALIGNMENT_COLUMNS).mapInArrow(count_partition, schema)
        )
        pair_counts = (
            partial_counts.filter("vector IS NULL")
            .groupBy("a_id", "b_id")
            .agg(F.sum("count").alias("count"))
        )

        slices = (
            partial_counts.filter("vector IS NOT NULL")
            .select("a_id", "vector")
            .repartition("a_id")
        )
        exploded = slices.selectExpr(
            "a_id", "posexplode(vector) AS (place, count)"
        ).filter("count > 0")
        slice_counts = exploded.groupBy("a_id", "place").agg(
            F.sum("count").alias("count")
        )
        identity_lookup = pa.table(
            {
                "a_id": np.arange(len(self.a_tokens), dtype=np.int32),
                "b_id": self.identity_map,
            }
        )
        identity_counts = slice_counts.selectExpr("a_id + place AS a_id", "count")
        return pair_counts.unionByName(
            identity_counts.join(
                aligned.sparkSession.createDataFrame(identity_lookup), "a_id"
            )
        )

    def agreement(self, counts: DataFrame) -> Column:
        """Score an aligned text by link frequency, using ``count_links`` output from this or another corpus.

        Returns a struct of ``count_sum``, the sum of its links' counts, and ``n_best``, the number of its links with
        the highest count for their B id, ties included. Links missing from ``counts`` contribute to neither.
        """
        table = (
            counts.select("a_id", "b_id", "count").limit(self.max_links + 1).toArrow()
        )
        if table.num_rows > self.max_links:
            raise ValueError("these are not the link counts of these vocabularies")
        lookup = _LinkCounts(
            self.identity_map, len(self.b_tokens), *map(np.asarray, table.columns)
        )

        def score_links(a: _AlignmentSide, b: _AlignmentSide) -> pa.Array:
            link_counts = lookup.look_up(a.linked, b.linked)
            starts = a.closers.searchsorted(a.starts)
            sums = [
                segment_sums(link_counts == lookup.highest[b.linked], starts),
                segment_sums(link_counts, starts),
            ]
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        return self._derive("n_best bigint, count_sum bigint", score_links)

    def groups(self) -> Column:
        """Return an aligned text's groups in order, each as a struct of its ``a`` and ``b`` token ids."""

        def build_groups(a: _AlignmentSide, b: _AlignmentSide) -> pa.Array:
            id_lists = [
                _as_lists(side.ids.astype(np.int32), np.append(0, side.closers + 1))
                for side in (a, b)
            ]
            return _as_lists(
                pa.StructArray.from_arrays(id_lists, ["a", "b"]),
                a.closers.searchsorted(a.starts),
            )

        return self._derive("array<struct<a: array<int>, b: array<int>>>", build_groups)

    def notation(self) -> Column:
        """Format an aligned text's groups as ``a1,a2|b1;a3|b2,b3``, or as an empty string if it has none."""
        id_strings = pa.array(
            [
                f"{token_id}{delimiter}"
                for delimiter in (",", "|", ";", "")
                for token_id in range(self._n_ids)
            ]
        )
        return self._derive("string", partial(_format_groups, id_strings))

    def _derive(self, result_type: str, work: Callable[..., pa.Array]) -> Column:
        id_type = self._id_type

        @F.arrow_udf(result_type)
        def unpack_and_apply(
            a_ids: pa.Array, a_ends: pa.Array, b_ids: pa.Array, b_ends: pa.Array
        ) -> pa.Array:
            return work(
                _AlignmentSide(a_ids, a_ends, id_type),
                _AlignmentSide(b_ids, b_ends, id_type),
            )

        return unpack_and_apply(*ALIGNMENT_COLUMNS)


class _AlignmentSide:
    """One side of an aligned batch: flattened ``ids``, text offsets (``starts``) and group end indices (``closers``)."""

    def __init__(self, ids: pa.Array, ends: pa.Array, id_type: str):
        self.ids, (flags, self.starts) = byte_view(ids)[0].view(id_type), byte_view(
            ends
        )
        self.closers = np.flatnonzero(flags.view(bool))
        self.linked = self.ids[self.closers].astype(np.int64)


class _Tokens(NamedTuple):
    """A tokenized batch: flattened token ``ids``, their byte ``lengths`` and each text's token offset (``starts``)."""

    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray

    def only(self, text_mask: np.ndarray) -> Self:
        """Keep the tokens of the texts selected by ``text_mask``, leaving the other texts empty."""
        if text_mask.all():
            return self
        sizes = np.diff(self.starts)
        token_mask = np.repeat(text_mask, sizes)
        return _Tokens(
            self.ids[token_mask],
            self.lengths[token_mask],
            sizes_to_offsets(sizes * text_mask),
        )


class _LinkCounts:
    """Executor-side lookup of link counts, keyed by A id for identity links and by packed id pair for the rest."""

    def __init__(
        self,
        identity_map: np.ndarray,
        n_b_ids: int,
        a: np.ndarray,
        b: np.ndarray,
        counts: np.ndarray,
    ):
        self._identity_map = identity_map
        is_identity = identity_map[a] == b
        self._regular = np.zeros(len(identity_map), np.int64)
        self._regular[a[is_identity]] = counts[is_identity]
        self._pairs = _pack_id_pairs(a, b)[~is_identity]
        self._irregular = np.append(counts[~is_identity], 0)
        self.highest = np.full(n_b_ids, -1)
        np.maximum.at(self.highest, b, counts)

    def look_up(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        counts = self._regular[a]
        non_identity = np.flatnonzero(self._identity_map[a] != b)
        pair_indices = pc.index_in(
            _pack_id_pairs(a[non_identity], b[non_identity]),
            value_set=pa.array(self._pairs),
        )
        counts[non_identity] = self._irregular[np.asarray(pair_indices.fill_null(-1))]
        return counts


def _align_batches(
    kept: Broadcast, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if "opened" not in kept.value:
        kept.value["opened"] = [load_vocabulary(*file) for file in kept.value["files"]]
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        texts = batch["text"].cast(pa.large_binary())
        (a, a_round_trips), (b, b_round_trips) = (
            _tokenize(vocabulary, texts) for vocabulary in kept.value["opened"]
        )
        is_aligned = (
            a_round_trips & b_round_trips & (np.asarray(pc.binary_length(texts)) > 1)
        )
        a, b = a.only(is_aligned), b.only(is_aligned)
        a_ends, b_ends = _find_group_ends(a, b)
        sizes = [np.diff(a.starts), np.diff(b.starts), segment_sums(a_ends, a.starts)]
        parts = [
            (a.ids.astype(id_type), a),
            (a_ends, a),
            (b.ids.astype(id_type), b),
            (b_ends, b),
        ]
        packed = [
            from_byte_view(part.view(np.uint8), side.starts * part.itemsize).cast(
                pa.binary()
            )
            for part, side in parts
        ]
        yield pa.record_batch(
            [batch["doc_id"], *sizes, *packed], [*_SIZE_COLUMNS, *ALIGNMENT_COLUMNS]
        )


def _tokenize(vocabulary: Vocabulary, texts: pa.Array) -> tuple[_Tokens, np.ndarray]:
    """Tokenize texts, returning the tokens and a mask of the texts that round-trip exactly."""
    ids, starts = vocabulary.encode(texts)
    data, offsets = byte_view(vocabulary.tokens.take(ids))
    return _Tokens(ids, np.diff(offsets), starts), np.asarray(
        pc.equal(from_byte_view(data, offsets[starts]), texts)
    )


def _find_group_ends(*sides: _Tokens) -> list[np.ndarray]:
    """Flag the tokens that end a group on each side.

    Both sides decode to the same bytes and share every text boundary, so the whole batch can be split at once.
    """
    end_offsets = [np.cumsum(side.lengths) for side in sides]
    boundary_counts = np.zeros(sides[0].lengths.sum() + 1, np.int8)
    for offsets in end_offsets:
        boundary_counts[offsets] += 1
    return [boundary_counts[offsets] == len(sides) for offsets in end_offsets]


def _count_links(
    identity_map: np.ndarray, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's link counts: ``vector`` slices keyed by their first id, then one row per non-identity pair."""
    identity_counts = np.zeros(
        -(-len(identity_map) // _IDS_PER_SLICE) * _IDS_PER_SLICE, np.int64
    )
    pairs, counts = np.empty((2, 0), np.int64)
    for batch in batches:
        a, b = (
            _AlignmentSide(batch[f"{side}_ids"], batch[f"{side}_ends"], id_type).linked
            for side in "ab"
        )
        is_identity = identity_map[a] == b
        identity_counts += np.bincount(a[is_identity], minlength=len(identity_counts))
        new_pairs, new_counts = np.unique(
            _pack_id_pairs(a[~is_identity], b[~is_identity]), return_counts=True
        )
        pairs, inverse = np.unique(
            np.concatenate([pairs, new_pairs]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, new_counts])).astype(
            np.int64
        )

    slices = identity_counts.reshape(-1, _IDS_PER_SLICE)
    nonzero = np.flatnonzero(slices.any(axis=1))
    null_slices = pa.nulls(len(pairs))
    null_pairs = pa.nulls(len(nonzero))
    yield pa.record_batch(
        [nonzero * _IDS_PER_SLICE, null_pairs, null_pairs, to_lists(slices[nonzero])],
        _LINK_COUNTS_SCHEMA.names,
    ).cast(_LINK_COUNTS_SCHEMA)
    yield pa.record_batch(
        [pairs >> 32, pairs & 0xFFFFFFFF, counts, null_slices],
        _LINK_COUNTS_SCHEMA.names,
    ).cast(_LINK_COUNTS_SCHEMA)


def _format_groups(
    spellings: pa.Array, a: _AlignmentSide, b: _AlignmentSide
) -> pa.Array:
    """Format each text's groups as a string.

    ``spellings`` lists all ids four times: followed by a comma, a pipe, a semicolon and no delimiter.
    """
    a_sizes = np.diff(a.closers, prepend=-1)
    b_sizes = np.diff(b.closers, prepend=-1)
    n_ids = len(spellings) // 4
    group_offsets = sizes_to_offsets(a_sizes + b_sizes)
    text_offsets = a.starts + b.starts
    b_offsets = group_offsets[:-1] + a_sizes
    codes = np.empty(group_offsets[-1], np.int32)
    (
        codes[concat_ranges(group_offsets[:-1], a_sizes)],
        codes[concat_ranges(b_offsets, b_sizes)],
    ) = (a.ids, b.ids)
    codes[b_offsets - 1] += n_ids
    codes[group_offsets[1:] - 1] += 2 * n_ids
    codes[np.unique(text_offsets)[1:] - 1] += n_ids
    data, offsets = byte_view(spellings.take(codes))
    return from_byte_view(data, offsets[text_offsets]).cast(pa.string())


def _pack_id_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def _as_lists(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(starts.astype(np.int32), values)
