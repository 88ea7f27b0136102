"""Offload large columns to avoid copying them repeatedly through joins and shuffles.

The columns are written once to shared storage and replaced by a pointer in each row. The task that needs
the values fetches only its own rows from the memory-mapped files. Files in remote storage cannot be
memory-mapped, so in that case the columns stay inline.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelwright.functions.arrays import ArrowColumn, to_contiguous_array
from reelwright.runtime.array_files import (
    map_arrays,
    mounted_path,
    publish_arrays,
    resolve_shared_dir,
    write_arrays,
)
from reelwright.runtime.scratch import materialize

_FILE_BYTES = 64 << 20
# A pointer packs the writer's task attempt ID, the file index within that attempt, and the row index.
_FILE_BITS, _ROW_BITS = 10, 24


class OffloadedColumnReader:
    """Resolves the ``parked`` column back to the original column values inside a task."""

    def __init__(self, folder: str | None, values_type: pa.StructType):
        self._folder, self._type = folder, values_type
        self._files: dict[int, pa.StructArray] = {}

    def __call__(self, offloaded: ArrowColumn) -> dict[str, pa.Array]:
        """Return the offloaded columns by name. Null pointers resolve to nulls."""
        values = (
            self._fetch(to_contiguous_array(offloaded))
            if self._folder
            else to_contiguous_array(offloaded)
        )
        return {
            field.name: column for field, column in zip(self._type, values.flatten())
        }

    def restore(self, table: pa.Table) -> pa.Table:
        """Return the table with ``parked`` replaced by the offloaded columns."""
        other_columns = {
            name: table[name] for name in table.column_names if name != "parked"
        }
        return pa.table(other_columns | self(table["parked"]))

    def _fetch(self, pointers: pa.Array) -> pa.StructArray:
        encoded = pointers.dictionary_encode()
        if not len(encoded.dictionary):
            return pa.nulls(len(pointers), self._type)
        unique_pointers, inverse_indices = np.unique(
            np.asarray(encoded.dictionary), return_inverse=True
        )
        file_ids, file_starts = np.unique(
            unique_pointers >> _ROW_BITS, return_index=True
        )
        rows_by_file = np.split(unique_pointers & (1 << _ROW_BITS) - 1, file_starts[1:])
        values = pa.concat_arrays(
            [
                self._file(file_id).take(rows)
                for file_id, rows in zip(file_ids.tolist(), rows_by_file)
            ]
        )
        return values.take(pa.array(inverse_indices).take(encoded.indices))

    def _file(self, number: int) -> pa.StructArray:
        if number not in self._files:
            self._files[number] = map_arrays(f"{self._folder}/{number}.arrow")["values"]
        return self._files[number]


def offload_columns(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, OffloadedColumnReader]:
    """Materialize ``df`` with ``columns`` replaced by one ``parked`` column; also return a reader to restore them."""
    packed = df.select(*df.drop(*columns).columns, F.struct(*columns).alias("parked"))
    folder = resolve_shared_dir(df.sparkSession, "parked")
    values_type = to_arrow_type(packed.schema["parked"].dataType)
    if not mounted_path(folder):
        return materialize(packed), OffloadedColumnReader(None, values_type)
    schema = packed.withColumn("parked", F.expr("bigint(NULL)")).schema
    return materialize(
        packed.mapInArrow(partial(_offload_batches, folder), schema)
    ), OffloadedColumnReader(folder, values_type)


def _offload_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_id, table in enumerate(
        _coalesce_batches(batches), TaskContext.get().taskAttemptId() << _FILE_BITS
    ):
        publish_arrays(
            folder,
            write_arrays(folder, values=to_contiguous_array(table["parked"])),
            f"{file_id}.arrow",
        )
        pointers = pa.array((file_id << _ROW_BITS) + np.arange(table.num_rows))
        yield from table.drop_columns("parked").append_column(
            "parked", pointers
        ).to_batches()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _FILE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
