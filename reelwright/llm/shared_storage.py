"""Store the corpus operators' large intermediate tables and lookup files in the cluster's shared directory."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.runtime.array_files import map_arrays, mounted_path
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import SHUFFLE_CLEANUP_SETTINGS, with_settings

LOW_DISK_USAGE_CONFIG = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# About half of the default Linux per-process limit (vm.max_map_count).
MAX_MEMORY_MAPS = 32_768


def store(table: DataFrame) -> DataFrame:
    """Materialize a table with compression, and delete its shuffle files without waiting for garbage collection."""
    with with_settings(table.sparkSession, LOW_DISK_USAGE_CONFIG):
        return materialize(table)


@dataclass(frozen=True)
class NumberedFiles(Sequence):
    """A sequence of file names derived from their index, so no file list has to be collected or broadcast."""

    stem: str
    n_files: int

    @classmethod
    def new(cls, n_files: int) -> Self:
        return cls(uuid.uuid4().hex, n_files)

    def __len__(self) -> int:
        return self.n_files

    def __getitem__(self, number: int) -> str:
        return f"{self.stem}-{range(self.n_files)[number]}.arrow"


class MappedFiles:
    """A per-task cache of lazily memory-mapped files, capped at ``max_in_memory`` if the directory is not mounted."""

    def __init__(self, folder: str, max_in_memory: int = 1):
        self._folder = folder
        self._capacity = MAX_MEMORY_MAPS if mounted_path(folder) else max_in_memory
        self._open: dict[str, dict[str, pa.Array]] = {}

    def __getitem__(self, name: str) -> dict[str, pa.Array]:
        if name not in self._open:
            if len(self._open) == self._capacity:
                self._open.popitem()
            self._open[name] = map_arrays(f"{self._folder}/{name}")
        return self._open[name]
