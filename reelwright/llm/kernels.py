"""NumPy and Arrow kernels used by the corpus operators on executors."""

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelwright.functions.arrays import flatten

# The seed of Spark's xxhash64 function.
SPARK_SEED = 42
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``; ``starts`` holds each text's offset in ``codes``."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens, offsets = flatten(pc.ascii_split_whitespace(texts))
    is_word = np.asarray(pc.binary_length(tokens)) > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        np.asarray(encoded.indices),
        encoded.dictionary,
        offsets - np.flatnonzero(~is_word).searchsorted(offsets),
    )


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Convert strings to Python bytes without requiring valid UTF-8."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most ``max_size`` elements. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``target_bytes`` of the given string column."""
    for batch in batches:
        for row_slice in iter_bounded_slices(byte_view(batch[column])[1], target_bytes):
            yield batch[row_slice]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    run_start_mask = np.zeros(len(columns[0]), bool)
    run_start_mask[:1] = True
    for column in columns:
        run_start_mask[1:] |= column[1:] != column[:-1]
    return run_start_mask


def is_in_multirow_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking the rows that belong to a run of two or more rows."""
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def digests(strings: list[bytes]) -> np.ndarray:
    """Hash each string with XXH64, matching Spark's ``xxhash64`` but returning unsigned values."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(SPARK_SEED)),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += _INCREMENT
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one value to each sequence."""
    return mix64(hashes + values.astype(np.uint64, copy=False))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given integer columns."""
    first, *rest = columns
    hashes = mix64(first)
    for column in rest:
        hashes = extend_hashes(hashes, column)
    return hashes


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys by their high bits, packing indices into the low bits so a faster value sort can be used."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster than NumPy's for uniformly distributed hashes."""
    order = approximate_argsort(hashes)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )
