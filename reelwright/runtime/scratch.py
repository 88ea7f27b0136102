"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from reelwright.errors import ReelwrightError
from reelwright.runtime.files import TemporaryFolder
from reelwright.runtime.session import freeing_shuffles

# Limit on the total number of rows read by steps running concurrently over a table.
MAX_ROWS_AT_ONCE = 12_000_000

# Maps each shared directory to this application's scratch subdirectory.
_APP_SCRATCH_DIRS: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or ``scratch_scope`` ends."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a directory accessible to all executors that can be deleted before the application ends."""
    return TemporaryFolder(spark, _get_app_scratch_dir(spark), prefix)


def materialize(table: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write a table to shared storage as Parquet and read it back.

    This truncates the lineage, so losing an executor only recomputes the current step. It also gives Spark
    accurate size statistics: in a join the table is broadcast only if it is small enough, and is otherwise
    reshuffled, which lets adaptive query execution (AQE) split the skewed keys on the other side.
    """
    path = (
        f"{folder.path}/table" if folder else scratch_path(table.sparkSession, "table")
    )
    with freeing_shuffles(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def materialized(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize a table and delete it on context exit, for streaming and other long-running applications."""
    folder = temporary_folder(table.sparkSession, "batch")
    try:
        yield materialize(table, folder)
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in this context, including by ``run_concurrently`` steps."""
    folder = temporary_folder(spark, "scope")
    scope_var = _get_scope_var(spark)
    token = scope_var.set(folder.path)
    try:
        yield
    finally:
        scope_var.reset(token)
        folder.remove()


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete the intermediate tables used to compute it."""
    folder = temporary_folder(spark, "table")
    with scratch_scope(spark):
        return materialize(steps(), folder)


def choose_concurrency(materialized_df: DataFrame) -> int:
    """Return the number of steps to run concurrently over a materialized table.

    On a large table a single step saturates the cores, so running more would only increase disk usage.
    """
    return max(1, MAX_ROWS_AT_ONCE // max(1, materialized_df.count()))


def default_scratch_dir(sc: SparkContext) -> str:
    """Where intermediate tables go if ``spark.checkpoint.dir`` is not set."""
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ReelwrightError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_scope_var(spark: SparkSession) -> ContextVar[str | None]:
    # Not a global, because globals are serialized with task functions and a ContextVar cannot be pickled.
    return vars(spark.sparkContext).setdefault(
        "_scratch_scope", ContextVar("scratch_scope", default=None)
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    if scope_dir := _get_scope_var(spark).get():
        return scope_dir
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or default_scratch_dir(
        spark.sparkContext
    )
    if shared_dir not in _APP_SCRATCH_DIRS:
        folder = TemporaryFolder(spark, shared_dir, "reelwright")
        folder.remove_at_exit()
        _APP_SCRATCH_DIRS[shared_dir] = folder.path
    return _APP_SCRATCH_DIRS[shared_dir]
