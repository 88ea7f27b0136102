"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Usage: ``spark-submit corpus_pipeline.py <data_dir> <new output_dir>``. The data directory must contain
``documents.parquet`` and ``benchmark.parquet``. Each stage's output is checkpointed to shared storage as Parquet
and read back by the next stage, so losing an executor recomputes at most part of one stage.

All stages process full texts of any length and return empty output for empty input. Other columns are passed
through until the final stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.corpus import read_corpus_table, use_small_batches
from reelwright.llm.decontamination import drop_contaminated
from reelwright.llm.mixing import MIXTURE_ORDER
from reelwright.llm.queries import standard_mixture, write_and_verify_tokens
from reelwright.llm.repetition import drop_repetitive
from reelwright.llm.shared_storage import store
from reelwright.llm.simhash import drop_near_duplicates
from reelwright.runtime.session import build_session


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones.

    Rows are evaluated independently, so duplicate rows and rows with a null id get no special treatment.
    """
    use_small_batches(spark)
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates, as do all texts that are null, empty or contain no words. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Nothing is dropped if the benchmark is empty.

    Null and empty texts are kept, and duplicate rows are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the sources to match their mixture weights.

    Returns one row per document per sampled block, with the ``MIXTURE_ORDER`` columns. Texts that are null, empty
    or contain no words contribute to no block and are dropped. A null source is treated as its own source, and
    duplicate rows as separate documents.
    """
    mixed = standard_mixture(docs).pieces()
    if "n_chars" not in mixed.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", F.length("text").cast(mixed.schema["n_chars"].dataType)
    )


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids to ORC in mixture order, then read them back and return them.

    Unmixed input is ordered by id. Duplicate rows are all written, and a null or empty text produces only the
    end-of-sequence token id.
    """
    use_small_batches(spark)
    return write_and_verify_tokens(
        docs,
        output_dir,
        MIXTURE_ORDER if set(MIXTURE_ORDER) <= set(docs.columns) else (),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Token files are temporary unless ``output_dir`` is set."""
    docs = read_corpus_table(spark, data_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = store(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    written = run(build_session(), **vars(parser.parse_args()))
    written.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()
