"""Queries that run the corpus operators with default settings on the tables in a data directory."""

import zlib
from collections.abc import Sequence
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.arrays import flatten
from reelwright.functions.columns import literal
from reelwright.llm.alignment import Aligner
from reelwright.llm.corpus import read_corpus_table
from reelwright.llm.decontamination import find_leaks
from reelwright.llm.infilling import fill_in_middle, restore_text
from reelwright.llm.language_model import LanguageModel
from reelwright.llm.licenses import scan_licenses, standard_templates
from reelwright.llm.lines import remove_duplicate_lines
from reelwright.llm.minhash import LineSimilarity
from reelwright.llm.mixing import Mixture, mix_sources
from reelwright.llm.passages import remove_repeated_passages
from reelwright.llm.repetition import RepetitionRules, measure_repetition
from reelwright.llm.shared_storage import store
from reelwright.llm.simhash import find_near_duplicate_groups
from reelwright.llm.token_store import read_tokens, write_tokens
from reelwright.llm.url_rules import build_rule_index, classify_urls
from reelwright.runtime.scratch import scratch_path

# Weights assigned to the sources in name order, cycling if there are more sources than weights.
SOURCE_WEIGHTS = (3, 1, 2)
# Default URL rules as (host, path, action).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Hold out one in seven documents from language model training, based on a hash of the id.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 7 <=> 2"
# License phrases whose match counts and positions are reported separately from other matches.
BASE_PHRASES = ["under the MIT License", "Apache License, Version 2", "CC BY-NC"]


def repetition_quality(
    spark: SparkSession,
    data_dir: str,
    tolerated_chars: int = RepetitionRules.tolerated_chars,
) -> DataFrame:
    """Compute each document's repetition metrics and ``kept`` flag. Up to ``tolerated_chars`` may always repeat."""
    return measure_repetition(
        read_corpus_table(spark, data_dir),
        RepetitionRules(tolerated_chars=tolerated_chars),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Allow or block the URL of each page. ``rules_file`` is a Parquet file with columns host, path and action."""
    default_rules = pa.table(list(zip(*URL_RULES)), ["host", "path", "action"])
    rules = (
        spark.read.parquet(rules_file)
        if rules_file
        else spark.createDataFrame(default_rules)
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), build_rule_index(rules)
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group near-duplicate documents by the distance between their SimHash fingerprints."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words, radius
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 200
) -> DataFrame:
    """Report how much of each document is removed as repeated passages, with a hash of the remaining bytes."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), window
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return remove_duplicate_lines(
        read_corpus_table(spark, data_dir), LineSimilarity(threshold)
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_rate: float = 0.15
) -> DataFrame:
    """Report which benchmark items each document contains, allowing for a few word-level edits."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        error_rate,
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Score all documents with a Kneser-Ney model fit on the training split, which includes those with a null id."""
    docs = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(docs.filter(f"NOT {HOLDOUT_PREDICATE}"), order, model_dir)
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.words.total}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    return standard_mixture(read_corpus_table(spark, data_dir)).usage()


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ORC files, read them back and return a per-document summary."""
    return write_and_verify_tokens(read_corpus_table(spark, data_dir), output_dir).drop(
        "ids"
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two vocabularies and score its links against corpus-wide link counts."""
    aligner = Aligner(a_file, b_file)
    aligned = store(aligner.align(read_corpus_table(spark, data_dir)))
    summary_columns = {
        "agreement": aligner.agreement(aligner.count_links(aligned)),
        "notation": aligner.notation(),
    }
    return aligned.withColumns(summary_columns).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_groups AS n_links",
        "agreement.*",
        "if(notation = '', '', sha2(notation, 256)) AS groups_sha256",
    )


def infilling_examples(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Convert each document to a fill-in-the-middle example, with hashes of the example and the restored text."""
    examples = fill_in_middle(read_corpus_table(spark, data_dir), seed=seed)
    return examples.select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(examples["text"], examples["form"]), 256).alias(
            "restored_sha256"
        ),
    )


def license_labels(
    spark: SparkSession, data_dir: str, templates_file: str | None = None
) -> DataFrame:
    """Label each document with the licenses it names or quotes, and score it by its highest match similarity.

    ``templates_file`` is a Parquet file of additional templates, with columns template, label, text and min_similarity.
    """
    templates = standard_templates(spark)
    if templates_file:
        templates = templates.unionByName(
            spark.read.parquet(templates_file).select(*templates.columns)
        )
    scanned = scan_licenses(read_corpus_table(spark, data_dir), templates)
    base_matches_expr = f"filter(matches, found -> array_contains({literal(BASE_PHRASES)}, found.template)) AS base"
    return scanned.selectExpr("*", base_matches_expr).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "nvl(array_max(matches.similarity), 0D) AS score",
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources by ``SOURCE_WEIGHTS``, targeting 1.5 times the corpus word count with at most two epochs."""
    return mix_sources(
        docs,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        1.5,
        max_epochs=2,
    )


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Write a token store (to a scratch path by default) and read it back with each document's ``ids_crc32``."""
    path = output_dir or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, order=order)
    tokens = read_tokens(docs.sparkSession, path)
    return tokens.select(
        "doc_id",
        "start",
        "n_tokens",
        _checksum(tokens["ids"]).alias("ids_crc32"),
        "ids",
        *order,
    )


def _checksum(ids: Column) -> Column:
    """Compute the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten(id_lists)
        packed = np.asarray(values).astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(packed[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return compute_checksums(ids)
