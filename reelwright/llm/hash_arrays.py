"""Lookup tables too large to broadcast, kept in shared storage as sorted hash arrays that tasks memory-map.

A table has one file per shard of the hash range. Each entry is a single 64-bit word: the high bits hold the hash's
position within the shard, and the low bits hold the index of its value row. Value rows are deduplicated. Since
hashes are uniformly distributed, a small directory indexed by their leading bits narrows a search to a few entries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelwright.functions.arrays import iter_chunk_slices
from reelwright.llm.exchange import hash_to_shard
from reelwright.llm.kernels import argsort_hashes
from reelwright.llm.shared_storage import MappedFiles
from reelwright.runtime.array_files import write_arrays

_END_SENTINEL = np.uint64(2**64 - 1)
_ENTRIES_PER_DIRECTORY_SLOT = 8
# Number of entries compared per vectorized probe, which keeps per-shard overhead low even for small lookups.
_WINDOW = 16
_CHUNK_KEYS = 2048


def remap_to_shards(
    hashes: np.ndarray, shard_ids: np.ndarray, n_shards: int
) -> np.ndarray:
    """Remap hashes into the hash ranges of the given shards, for tables sharded by a different key."""
    shard_width = int(_END_SENTINEL) // n_shards
    return shard_ids * shard_width + n_shards + hashes % (shard_width - n_shards)


def write_shard(
    folder: str,
    n_shards: int,
    hashes: np.ndarray,
    row_ids: np.ndarray,
    values: np.ndarray,
) -> str:
    """Write one shard that maps each hash to ``values[row_id]``, and return the file name."""
    entries = np.append(
        np.sort(
            hashes * n_shards & ~_row_mask(len(values)) | row_ids.astype(np.uint64)
        ),
        _END_SENTINEL,
    )
    n_bits = max(1, (len(hashes) // _ENTRIES_PER_DIRECTORY_SLOT).bit_length())
    directory = entries.searchsorted(
        np.arange(1 << n_bits, dtype=np.uint64) << 64 - n_bits
    ).astype(np.uint32)
    downcast_values = values.astype(np.min_scalar_type(values.max())).ravel()
    return write_arrays(
        folder, entries=entries, directory=directory, values=downcast_values
    )


class HashTable:
    """A per-task reader for a table with ``width`` values per row. ``names`` lists each shard's file, if any."""

    def __init__(self, files: MappedFiles, names: Sequence[str | None], width: int):
        self._files = files
        self._names = names
        self._width = width
        self._opened: dict[int, _Shard | None] = {}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the table-wide row ID and the row's values for each hash, or -1 and zeros if it is missing."""
        n_shards = len(self._names)
        order = argsort_hashes(hashes)
        hashes = hashes[order]
        shard_ids = hash_to_shard(hashes, n_shards).view(np.int64)
        keys = hashes * n_shards
        offsets = shard_ids.searchsorted(np.arange(n_shards + 1))
        row_ids = np.full(len(hashes), -1)
        values = np.zeros((len(hashes), self._width), np.int64)
        for shard_id in np.flatnonzero(np.diff(offsets)).tolist():
            if shard := self._open(shard_id):
                shard_slice = slice(offsets[shard_id], offsets[shard_id + 1])
                row_ids[shard_slice] = shard.rows_of(keys[shard_slice])
                values[shard_slice] = shard.values.take(row_ids[shard_slice], axis=0)
        values[row_ids < 0] = 0
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        return np.where(row_ids < 0, -1, row_ids * n_shards + shard_ids)[
            inverse
        ], values.take(inverse, axis=0)

    def _open(self, shard_id: int) -> "_Shard | None":
        if shard_id not in self._opened:
            file_name = self._names[shard_id]
            self._opened[shard_id] = (
                _Shard(self._files[file_name], self._width) if file_name else None
            )
        return self._opened[shard_id]


class _Shard:
    """A searchable view of the arrays in one shard file."""

    def __init__(self, arrays: dict[str, pa.Array], width: int):
        self.values = np.asarray(arrays["values"]).reshape(-1, width)
        self._entries = np.asarray(arrays["entries"])
        self._directory = np.asarray(arrays["directory"])
        self._mask, self._shift = (
            _row_mask(len(self.values)),
            65 - len(self._directory).bit_length(),
        )
        self._windows = sliding_window_view(
            self._entries, min(_WINDOW, len(self._entries))
        )

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index in ``values``, or -1 if the key is missing."""
        keys, positions = keys & ~self._mask, np.empty(len(keys), np.int64)
        for chunk in iter_chunk_slices(len(keys), _CHUNK_KEYS):
            positions[chunk] = self._first_from(keys[chunk])
        row_ids = self._entries.take(positions) ^ keys
        return np.where(
            (row_ids <= self._mask) & (positions < len(self._entries) - 1),
            row_ids.view(np.int64),
            -1,
        )

    def _first_from(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's lower bound: the index of the first entry greater than or equal to it."""
        starts = np.minimum(
            self._directory.take((keys >> self._shift).view(np.int64)),
            len(self._windows) - 1,
        )
        is_at_least_key = self._windows[starts] >= keys[:, None]
        positions = starts + is_at_least_key.argmax(axis=1)
        is_past_window = ~is_at_least_key[:, -1]
        positions[is_past_window] = self._entries.searchsorted(keys[is_past_window])
        return positions


def _row_mask(n_rows: int) -> np.uint64:
    return np.uint64((1 << (n_rows - 1).bit_length()) - 1)
