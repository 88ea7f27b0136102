"""A directory of named outputs that a job publishes atomically.

Every run writes new data files and then one manifest, ``_releases/<number>.json``, listing the files
of all current outputs. Readers use the latest manifest. Nothing is overwritten or deleted, so a
failed run leaves the published state unchanged, and a retry cannot duplicate rows.

A keyed table is hash-partitioned into buckets on the first key column, so a lookup reads only the buckets of its
keys. A merge writes only its changes, as a new delta layer that is applied over older layers (merge-on-read). Once the
layers above a layer reach its size in total, the next merge compacts them into it. The number of layers and of rewrites
per row is therefore logarithmic, and the bytes written scale with the changes rather than with the table size.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from reelwright.errors import ConcurrentReleaseError, MissingInputError
from reelwright.runtime.files import HadoopFileSystem
from reelwright.runtime.scratch import scratch_path
from reelwright.runtime.session import run_concurrently, freeing_shuffles
from reelwright.sources.csv_files import CSV_OPTIONS

# Config key and default for the bucket count of a new keyed table.
BUCKETS_SETTING = "spark.reelwright.storeBuckets"
DEFAULT_BUCKETS = 16

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "timeZone": "UTC"},
    "csv": {**CSV_OPTIONS, "multiLine": "true"},
}


class Store:
    """The outputs published under ``root``. Without a root, they last only for the lifetime of the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "store")
        self.files = HadoopFileSystem(spark, self.root)
        self._number = self._newest_number()
        self._outputs = (
            json.loads(self.files.read_text(self._manifest(self._number)))
            if self._number
            else {}
        )

    def __contains__(self, name: str) -> bool:
        return name in self._outputs

    def __iter__(self) -> Iterator[str]:
        return iter(self._outputs)

    def table(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a published table. If ``near`` is given, prune a keyed table to the buckets of the keys in ``near``."""
        return _read(self, self._output(name), near)

    def document(self, name: str) -> Any:
        """Read a published JSON document."""
        return json.loads(self.files.read_text(self.paths(name)[0]))

    def paths(self, name: str) -> list[str]:
        """Return the paths of an output. External tools can read a keyed table from them once it is compacted."""
        return [f"{self.root}/{path}" for path in self._output(name)["paths"]]

    def live_paths(self) -> set[str]:
        """Return the paths referenced by the current outputs. Other versions may be expired externally."""
        return {path for name in self._outputs for path in self.paths(name)}

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage writes and publish them when the block exits without an exception."""
        release = Release(self, dict(self._outputs))
        yield release
        try:
            self.files.create_text(
                self._manifest(self._number + 1), json.dumps(release.outputs)
            )
        except FileExistsError as error:
            raise ConcurrentReleaseError(
                f"{self.root} changed while this run was writing"
            ) from error
        self._number, self._outputs = self._number + 1, release.outputs

    def _output(self, name: str) -> dict:
        if name not in self._outputs:
            raise MissingInputError(
                f"{self.root} holds no '{name}'; run the job that writes it first"
            )
        return self._outputs[name]

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_releases/{version:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest release by exponential search. Release numbers are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Release:
    """Staged outputs that are not yet published. Methods that write a table return it read back from storage."""

    def __init__(self, store: Store, outputs: dict[str, dict]):
        self.store = store
        self.outputs = outputs

    def table(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table like ``Store.table``, including this release's staged writes."""
        return _read(self.store, self.outputs[name], near)

    def table_or_none(
        self, name: str, near: DataFrame | None = None
    ) -> DataFrame | None:
        return self.table(name, near) if name in self.outputs else None

    def write_table(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Create or replace a table. The format is 'parquet', 'json' or 'csv'."""
        path = self._save(name, df, file_format)
        self.outputs[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "paths": [path],
        }
        return self.table(name)

    def write_keyed(
        self, name: str, df: DataFrame, key: Sequence[str], in_buckets: bool = False
    ) -> DataFrame:
        """Create or replace a keyed table that later runs can merge into.

        Set ``in_buckets`` to skip the shuffle when ``df`` is read directly from a table bucketed on the same key.
        """
        n_buckets = int(
            self.store.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        layout = {
            "key": list(key),
            "bucket": f"pmod(xxhash64({key[0]}), {n_buckets})",
            "layers": {},
            "paths": [],
        }
        self._add_layer(
            name,
            {"format": "parquet", "schema": df.schema.jsonValue(), **layout},
            df,
            in_buckets,
        )
        return self.table(name)

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Create or replace several Parquet tables concurrently."""
        write_fns = [partial(self.write_table, name, df) for name, df in tables.items()]
        return run_concurrently(self.store.spark, *write_fns)

    def append_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. For a keyed table, the rows are upserted."""
        if name not in self.outputs:
            return self.write_table(name, df)
        output = self.outputs[name]
        if "key" in output:
            self.merge_rows(
                name, df.selectExpr("*", "false AS is_deleted"), output["key"]
            )
        else:
            self.outputs[name] = {
                **output,
                "paths": [*output["paths"], self._save(name, df, output["format"])],
            }
        return self.table(name)

    def merge_rows(self, name: str, changes: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by their non-null key, and delete those whose ``is_deleted`` is true."""
        output = self.outputs.get(name, {})
        layer_sizes = list(output.get("layers", {}).values())
        n_retained = next(
            (
                i
                for i, size in enumerate(layer_sizes)
                if size <= sum(layer_sizes[i + 1 :])
            ),
            len(layer_sizes),
        )
        if n_retained:
            compacted = _read_changes(
                self.store, _with_layers(output, slice(n_retained, None))
            )
            self._add_layer(
                name,
                _with_layers(output, slice(n_retained)),
                _upsert(key, compacted, changes),
            )
            return
        merged = _apply_changes(
            key,
            self.table(name) if output else changes.drop("is_deleted").limit(0),
            changes,
        )
        if layer_sizes:
            self._add_layer(name, _with_layers(output, slice(0)), merged)
        else:
            self.write_keyed(name, merged, key)

    def compact(self, name: str) -> int:
        """Compact all layers of a table into one so that reads need no join. Return the previous layer count."""
        output = self.outputs[name]
        if (n_layers := len(output.get("layers", ()))) > 1:
            self._add_layer(name, _with_layers(output, slice(0)), self.table(name))
        return n_layers

    def write_document(self, name: str, content: Any) -> None:
        """Create or replace a small JSON document."""
        path = f"{name}/{uuid.uuid4().hex}.json"
        self.store.files.create_text(
            f"{self.store.root}/{path}", json.dumps(content, indent=2, default=str)
        )
        self.outputs[name] = {"format": "document", "paths": [path]}

    def _add_layer(
        self, name: str, output: dict, df: DataFrame, in_buckets: bool = False
    ) -> None:
        layer = f"{name}/{uuid.uuid4().hex}"
        fs = self.store.files
        bucketed_df = df.selectExpr("*", f"{output['bucket']} AS key_bucket")
        if not in_buckets:
            # Rebalancing writes a small bucket as one file and spreads a skewed bucket across many tasks.
            bucketed_df = bucketed_df.hint("rebalance", "key_bucket")
        # The writer must sort by bucket anyway, and sorting by key improves compression.
        sorted_df = bucketed_df.sortWithinPartitions("key_bucket", *output["key"])
        layer_dir = f"{self.store.root}/{layer}"
        with freeing_shuffles(df.sparkSession):
            sorted_df.write.parquet(layer_dir, partitionBy="key_bucket")
        paths = [
            *output["paths"],
            *(f"{layer}/{bucket}" for bucket in fs.folders_in(layer_dir)),
        ]
        self.outputs[name] = {
            **output,
            "layers": {**output["layers"], layer: fs.size(layer_dir)},
            "paths": paths,
        }

    def _save(self, name: str, df: DataFrame, file_format: str) -> str:
        path = f"{name}/{uuid.uuid4().hex}"
        with freeing_shuffles(df.sparkSession):
            df.write.save(
                f"{self.store.root}/{path}", file_format, **_FORMAT_OPTIONS[file_format]
            )
        return path


def publish(
    df: DataFrame, name: str, root: str | None, file_format: str = "parquet"
) -> DataFrame:
    """Publish a single table and return it read back from storage."""
    with Store(df.sparkSession, root).release() as release:
        return release.write_table(name, df, file_format)


def _read(store: Store, output: dict, near: DataFrame | None = None) -> DataFrame:
    output = {**output, "paths": _prune_bucket_paths(output, near)}
    if len(output.get("layers", ())) < 2:
        return _read_files(store, output)
    changes = _read_changes(store, _with_layers(output, slice(1, None)))
    return _apply_changes(
        output["key"], _read_files(store, _with_layers(output, slice(1))), changes
    )


def _read_changes(store: Store, output: dict) -> DataFrame:
    """Return the latest change for each key across the given delta layers, which exclude the base layer."""
    delta_output = {
        **output,
        "schema": StructType.fromJson(output["schema"])
        .add("is_deleted", BooleanType())
        .jsonValue(),
    }
    layers = (
        _with_layers(delta_output, slice(i, i + 1))
        for i in range(max(1, len(output["layers"])))
    )
    return reduce(
        partial(_upsert, output["key"]), (_read_files(store, layer) for layer in layers)
    )


def _upsert(key: Sequence[str], older: DataFrame, newer: DataFrame) -> DataFrame:
    return (
        older.join(newer, list(key), "left_anti")
        .unionByName(newer, True)
        .select(*older.columns)
    )


def _apply_changes(key: Sequence[str], df: DataFrame, changes: DataFrame) -> DataFrame:
    merged = _upsert(key, df.selectExpr("*", "false AS is_deleted"), changes)
    return merged.filter("NOT is_deleted").drop("is_deleted")


def _with_layers(output: dict, layer_slice: slice) -> dict:
    layers = dict(list(output["layers"].items())[layer_slice])
    paths = [path for path in output["paths"] if path.rpartition("/")[0] in layers]
    return {**output, "layers": layers, "paths": paths}


def _read_files(store: Store, output: dict) -> DataFrame:
    paths = [f"{store.root}/{path}" for path in output["paths"]]
    schema = StructType.fromJson(output["schema"])
    file_format = output["format"]
    if not paths:
        return store.spark.createDataFrame([], schema).limit(0)
    return store.spark.read.load(
        paths, file_format, schema, **_FORMAT_OPTIONS[file_format]
    )


def _prune_bucket_paths(output: dict, lookup_df: DataFrame | None) -> list[str]:
    if lookup_df is None or "bucket" not in output:
        return output["paths"]
    buckets = {
        str(bucket)
        for (bucket,) in lookup_df.selectExpr(output["bucket"]).distinct().collect()
    }
    return [path for path in output["paths"] if path.rpartition("=")[2] in buckets]
