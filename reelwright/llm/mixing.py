"""Weighted mixing of corpus sources, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its
slots each source fills, a permutation maps each sample to a block index, and the blocks are joined on that
index. Only positions are shuffled until the text itself is requested, and a source that dominates the
corpus is distributed like any other, which avoids skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.llm.block_draws import allocate_capped_targets, assign_shard_slots
from reelwright.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    select_keyed_rows,
    row_key,
    text_or_empty,
)
from reelwright.llm.kernels import sizes_to_offsets
from reelwright.llm.shared_storage import store
from reelwright.operators.partitioning import MAX_TASKS
from reelwright.operators.ranking import exclusive_running_sum
from reelwright.sources.schemas import require_columns

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
# Sort key of a document span in a mixture: its shard, its block's slot in that shard, and its word offset in the block.
MIXTURE_ORDER = ["mix_shard", "mix_slot", "mix_place"]
_WORDS_WITH_WHITESPACE = (
    f"regexp_extract_all(row.text, {literal(WORD_PATTERN + r'[\x20\x09-\x0D]*')}, 0)"
)
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, n_used bigint"


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of ``docs``.

    ``placed`` has one row per document, with its global word offset in ``position``. ``spans`` has one row per
    sampled document span: ``n_words`` words starting at ``first_word`` (zero-based), written at offset ``place``
    of the block identified by ``shard`` and ``slot``.
    """

    docs: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per row."""
        sampled_counts = self.spans.groupBy("position", "size").agg(
            F.sum("n_words").alias("taken")
        )
        return self.placed.join(
            sampled_counts, ["position", "size"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per block: ``shard``, ``slot``, ``source``, and its ordered ``words`` and ``doc_ids``."""
        span_expr = "struct(shard, slot, source, place, first_word, n_words)"
        doc_spans = self.spans.groupBy(*ROW_KEY).agg(
            *to_aliased_columns(spans=f"collect_list({span_expr})")
        )
        words_col = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0)
        slice_expr = "struct(span, slice(words, int(span.first_word + 1), int(span.n_words)) AS words)"
        # Explode a single-element array so that Spark does not re-tokenize the text for every span.
        tokenized = (
            self._rows()
            .join(doc_spans, ROW_KEY)
            .withColumn("words", F.explode(F.array(words_col)))
        )
        parts = tokenized.selectExpr(
            "row.doc_id",
            f"inline(transform(spans, span -> {slice_expr})) AS (span, part)",
        )
        sorted_parts = parts.groupBy("span.shard", "span.slot", "span.source").agg(
            *to_aliased_columns(
                parts="sort_array(collect_list(struct(span.place, doc_id, part)))"
            )
        )
        return sorted_parts.selectExpr(
            "shard",
            "slot",
            "source",
            "flatten(parts.part) AS words",
            "parts.doc_id AS doc_ids",
        )

    def documents(self) -> DataFrame:
        """Return the mixture as rows of ``docs``, one per document and epoch in which it is sampled.

        If an epoch samples only some of a document's blocks, ``text`` holds just those words, each with trailing whitespace.
        """
        epoch_spans = self.spans.groupBy(*ROW_KEY, "position", "size", "epoch").agg(
            *to_aliased_columns(
                taken="sum(n_words)",
                spans="sort_array(collect_list(struct(first_word, n_words)))",
            )
        )
        slice_expr = "flatten(transform(spans, span -> slice(words, int(span.first_word + 1), int(span.n_words))))"
        partial_text_expr = f"array_join(transform(array({_WORDS_WITH_WHITESPACE}), words -> {slice_expr})[0], '')"
        text_col = F.expr(f"if(taken = size, row.text, {partial_text_expr})")
        sampled_docs = self._rows().join(epoch_spans, ROW_KEY)
        return sampled_docs.select(
            F.col("row").withField("text", text_col).alias("row")
        ).select("row.*")

    def pieces(self) -> DataFrame:
        """Return the mixture as rows of ``docs`` with the ``MIXTURE_ORDER`` columns, one per document and block.

        ``text`` holds the document's words in that block, each with trailing whitespace. Sorted by ``MIXTURE_ORDER``,
        the rows have the same word sequence as ``blocks``. Existing columns with those names are overwritten.
        """
        doc_spans = self.spans.groupBy(*ROW_KEY, "position", "size").agg(
            *to_aliased_columns(
                shortest="min(n_words)",
                spans="collect_list(struct(shard, slot, place, first_word, n_words))",
            )
        )
        span_text_expr = (
            "array_join(slice(words, int(span.first_word + 1), int(span.n_words)), '')"
        )
        parts_expr = f"transform(spans, span -> struct(span, if(span.n_words = size, row.text, {span_text_expr}) AS text))"
        split_once_expr = f"transform(array(if(shortest = size, NULL, {_WORDS_WITH_WHITESPACE})), words -> {parts_expr})[0]"
        metadata_col = F.col("row").withField("text", F.lit("")).alias("rest")
        parts = (
            self._rows()
            .join(doc_spans, ROW_KEY)
            .select(metadata_col, F.expr(split_once_expr).alias("parts"))
        )
        row_col = F.col("rest").withField("text", F.col("text"))
        for name, field in zip(MIXTURE_ORDER, ("shard", "slot", "place")):
            row_col = row_col.withField(name, F.col("span")[field])
        return (
            parts.select("rest", F.inline("parts"))
            .select(row_col.alias("row"))
            .select("row.*")
        )

    def _rows(self) -> DataFrame:
        return select_keyed_rows(self.docs, "source").dropDuplicates(ROW_KEY)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 16_384,
    seed: int = 42,
) -> Mixture:
    """Deterministically sample ``total_share`` times the word count of ``docs``, weighted by source.

    ``weights`` maps each ``source`` to its weight (0 if omitted), or is a function of all sources, sorted with
    null last. No document is sampled more than ``ceil(max_epochs)`` times; a source's shortfall is redistributed
    among the others. Each source contributes exactly its target, rounded to a whole word. All blocks are full,
    except a source's final block and the last block sampled from it.

    Null is treated as a regular source. A null text has no words and is never sampled, and duplicate rows count as
    separate documents. Empty input returns an empty mixture. The driver holds the weights and one size per
    source. Each text is split into blocks in one piece, using memory proportional to its length.
    """
    require_columns("the documents", docs.columns, ["source"])
    spark = docs.sparkSession
    size_col = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = store(
        docs.select(
            "doc_id", F.col("source").cast("string"), size_col, *row_key("source")
        )
    )
    plan = _plan_mixture(
        dict(doc_sizes.groupBy("source").sum("size").collect()),
        weights,
        total_share,
        max_epochs,
    )
    docs_with_plan = doc_sizes.join(
        spark.createDataFrame(plan), F.expr("source <=> name")
    ).drop("name")
    doc_positions = store(
        exclusive_running_sum(
            docs_with_plan, ["source_no", *ROW_KEY], "size", "position"
        )
    )

    sizes = np.asarray(plan["source_size"])
    targets = np.rint(plan["target"]).astype(np.int64)
    n_shards = max(1, math.ceil(targets.sum() / (block_words * shard_blocks)))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.record_batch(
                    assign_shard_slots(
                        sizes, targets, block_words, shard, n_shards, seed
                    )
                )

    # Materialize the slots; otherwise Spark estimates their size from the small shard list and broadcasts them.
    slots = store(
        spark.range(0, n_shards, numPartitions=min(n_shards, MAX_TASKS)).mapInArrow(
            assign_slots, _SLOT_SCHEMA
        )
    )
    spans = (
        _explode_into_blocks(doc_positions, block_words)
        .join(slots, ["source_no", "block"])
        .filter("place < n_used")
    )
    return Mixture(
        docs,
        doc_positions,
        spans.withColumn("n_words", F.expr("least(size - first_word, n_used - place)")),
    )


def _plan_mixture(
    source_sizes: dict[str | None, int],
    weights: Weights,
    total_share: float,
    max_epochs: float,
) -> pa.Table:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    sizes = [source_sizes[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_start": sizes_to_offsets(sizes)[:-1],
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(
                allocate_capped_targets(
                    sizes, source_weights, total_share * sum(sizes), max_epochs
                ),
                pa.float64(),
            ),
        }
    )


def _explode_into_blocks(doc_positions: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block a document overlaps, with the overlap's word offsets in the document and the block."""
    offset_expr = "(position - source_start)"
    blocks_expr = f"sequence({offset_expr} DIV {block_words}, ({offset_expr} + size - 1) DIV {block_words})"
    doc_blocks = doc_positions.filter("size > 0").selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    )
    delta_expr = f"block * {block_words} - {offset_expr}"
    return doc_blocks.selectExpr(
        "*",
        f"greatest(0, {delta_expr}) AS first_word",
        f"greatest(0, -({delta_expr})) AS place",
    )
