"""Shared helpers for the corpus operators: input tables, and row keys for joining results back to documents.

A documents table has at least ``doc_id`` and ``text``. Both may contain nulls and duplicates,
and other columns may have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.errors import MissingInputError
from reelwright.operators.partitioning import repartition_small_scan
from reelwright.runtime.files import HadoopFileSystem
from reelwright.sources.schemas import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url"),
    "benchmark": ("item_id", "text"),
}
# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Non-null composite key that identifies documents and sorts them by id, with null ids last.
ROW_KEY = ["_id", "_digest"]
_MAX_ID = 2**63 - 1
# Spark's default batch sizes suit short rows. With documents, every copy of a batch held by a task takes 64 MB.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
    "spark.sql.orc.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply any ``SMALL_BATCH_CONFIG`` settings not already set. They limit memory use without affecting results."""
    for name, value in SMALL_BATCH_CONFIG.items():
        spark.conf.set(name, spark.conf.get(name, value))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a data directory, and configure the session for small batches."""
    use_small_batches(spark)
    path = f"{data_dir}/{name}.parquet"
    if not HadoopFileSystem(spark, path).exists(path):
        raise MissingInputError(f"{data_dir} does not hold {name}.parquet")
    df = spark.read.parquet(path)
    require_columns(path, df.columns, REQUIRED_COLUMNS[name])
    return repartition_small_scan(df)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(*extra_columns: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns. Rows share a key only if their id, text and ``extra_columns`` match."""
    doc_id = F.col("doc_id").cast("bigint")
    hash_inputs = [
        part
        for name in ("text", *extra_columns)
        for part in (F.isnull(name), text_or_empty(name))
    ]
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("_id"),
        F.xxhash64(doc_id, *hash_inputs).alias("_digest"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the row key."""
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *row_key()
    )


def select_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the row key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *row_key(*extra_columns))
