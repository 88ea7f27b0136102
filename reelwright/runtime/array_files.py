"""Arrow array files that tasks write directly to shared cluster storage and read via memory mapping."""

import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from reelwright.runtime.files import HadoopFileSystem
from reelwright.runtime.scratch import scratch_path


def resolve_shared_dir(
    spark: SparkSession, prefix: str, folder: str | None = None
) -> str:
    """Create ``folder`` if needed and return its fully qualified URI. Defaults to a new scratch directory."""
    folder = str(folder or scratch_path(spark, prefix))
    return HadoopFileSystem(spark, folder).create_folder(folder)


def mounted_path(uri: str) -> str | None:
    """Return the local path for a URI on a mounted file system, or ``None`` for remote storage."""
    return uri.removeprefix("file:") if urlparse(uri).scheme == "file" else None


def write_arrays(folder: str, **arrays: np.ndarray | pa.Array) -> str:
    """Write flat arrays to a new Arrow IPC file and return its name.

    Each call uses a unique name, so a failed or retried task never corrupts a file that is in use.
    """
    filename = f"{uuid.uuid4().hex}.arrow"
    columns = {
        key: pa.LargeListArray.from_arrays([0, len(values)], values)
        for key, values in arrays.items()
    }
    batch, (filesystem, path) = pa.record_batch(columns), _resolve_filesystem(
        f"{folder}/{filename}"
    )
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return filename


def publish_arrays(folder: str, temp_name: str, final_name: str) -> None:
    """Atomically rename a ``write_arrays`` file to the name other tasks expect, preventing partial reads.

    A task that runs twice overwrites its own file, so the output of either attempt must be valid.
    """
    filesystem, path = _resolve_filesystem(folder)
    filesystem.move(f"{path}/{temp_name}", f"{path}/{final_name}")


def map_arrays(uri: str) -> dict[str, pa.Array]:
    """Memory-map the arrays in a file. Files in remote storage cannot be mapped and are read into memory."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values for key in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(uri):
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
