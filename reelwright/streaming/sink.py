"""Streaming sink that merges micro-batches into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwright.sources.store import Release, Store

FILES_PER_BATCH = 1000

MergeFn = Callable[[Release, DataFrame], None]


def merge_stream(
    stream: DataFrame, store: Store, merge_fn: MergeFn, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges micro-batches every ``interval`` or, if omitted, until all available data is merged.

    The checkpoint is kept in the store, so a restarted query resumes where it stopped.
    """
    root = store.root

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with Store(batch.sparkSession, root).release() as release:
            merge_fn(release, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", f"{root}/_progress"
    )
    return writer.trigger(**trigger).start()


def merge_available_now(
    stream: DataFrame, store: Store, merge_fn: MergeFn, table_name: str
) -> DataFrame:
    """Merge all available data into the store and return the named table."""
    merge_stream(stream, store, merge_fn).awaitTermination()
    store = Store(store.spark, store.root)
    if table_name not in store:
        with store.release() as release:
            merge_fn(release, store.spark.createDataFrame([], stream.schema))
    return store.table(table_name)
