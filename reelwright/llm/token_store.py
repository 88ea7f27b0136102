"""ORC storage for token ids, sorted by document id or by custom sort columns.

A store is a directory with two tables. ``tokens`` has one row per document and one file per range partition.
ORC run-length encodes the ids into stripes, which Spark reads in parallel; its row indexes and
Bloom filters on ``doc_id`` let filtered reads skip stripes and row groups. ``shards`` holds the
global token offset of each file. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.corpus import ROW_KEY, row_key, text_or_empty
from reelwright.llm.kernels import split_batches
from reelwright.llm.tokenizing import Encoder, vocabulary_file

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_SHARD_SCHEMA = "shard int, first_token bigint"
_ORC_OPTIONS = {
    "compression": "zstd",
    # This file version supports delta and bit-packed run-length encoding.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size frequently.
    "orc.rows.between.memory.checks": "100",
}
_BATCH_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = 2,
    stripe_bytes: int = 16 << 20,
    order: Sequence[str] = (),
) -> None:
    """Tokenize each document, append ``eos_token_id``, and write a new token store at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` definition on the driver and defaults to ``DEFAULT_VOCABULARY`` in
    the directory set by the TOKENIZER_DIR environment variable. Null text is treated as empty and yields only
    the EOS token; invalid UTF-8 is replaced with U+FFFD. Every row is written: rows with duplicate ids are
    ordered deterministically, and null ids sort last. Empty input produces an empty store.
    The integer columns in ``order`` take precedence over ``doc_id`` as sort keys and are also stored.
    Each text is encoded in full, using memory proportional to its length.
    """
    spark = docs.sparkSession
    definition = vocabulary_file(tokenizer_file, DEFAULT_VOCABULARY).read_text("utf-8")
    # Each worker process keeps its copy of a broadcast value, so later tasks reuse an encoder cached in it.
    vocabulary = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache, n_written = vocabulary.value, 0
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = worker_cache["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            span_columns = {
                "offset": n_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            sort_columns = {name: batch[name] for name in order}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **span_columns,
                    "ids": id_lists,
                    **sort_columns,
                }
            )
            n_written += len(ids)

    bigint_columns = [F.col(name).cast("bigint") for name in ("doc_id", *order)]
    keyed_docs = docs.select(*bigint_columns, text_or_empty().alias("text"), *row_key())
    sorted_docs = keyed_docs.repartitionByRange(*order, *ROW_KEY).sortWithinPartitions(
        *order, *ROW_KEY
    )
    schema = ", ".join([_ENCODED_SCHEMA, *(f"`{name}` bigint" for name in order)])
    encoded_docs = sorted_docs.select(
        *bigint_columns, F.make_valid_utf8("text").alias("text")
    ).mapInArrow(encode, schema)
    writer = encoded_docs.withColumn("shard", F.spark_partition_id()).write
    writer.options(**_ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        f"{path}/tokens"
    )

    token_counts = spark.read.schema("shard int, n_tokens bigint").orc(f"{path}/tokens")
    shard_sizes = dict(sorted(token_counts.groupBy("shard").sum("n_tokens").collect()))
    shard_offsets = list(accumulate(shard_sizes.values(), initial=0))[:-1]
    shards = pa.table(
        {
            "shard": pa.array(list(shard_sizes), pa.int32()),
            "first_token": pa.array(shard_offsets, pa.int64()),
        }
    )
    spark.createDataFrame(shards).coalesce(1).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and any sort columns.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is read only if it is selected.
    """
    # Small enough to broadcast: one short row per file.
    shards = F.broadcast(spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards"))
    tokens = spark.read.orc(f"{path}/tokens").join(shards, "shard")
    return tokens.selectExpr(
        "doc_id",
        "first_token + offset AS start",
        "* EXCEPT (doc_id, first_token, offset, shard)",
    )
