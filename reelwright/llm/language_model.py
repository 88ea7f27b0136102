"""Document scoring with an interpolated modified Kneser-Ney n-gram model.

Follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
Spark aggregates the counts into sorted hash arrays. Scoring memory-maps these instead of broadcasting them, so workers
on the same host share one copy of the pages they access. See ``lookups`` for how a large model is split across workers.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.corpus import text_or_empty
from reelwright.llm.hash_arrays import remap_to_shards
from reelwright.llm.kernels import extend_hashes, segment_sums, mix64
from reelwright.llm.lookups import Lookup, LookupStep, count_parts, map_with_lookups
from reelwright.llm.ngram_counts import (
    CONTEXT_WIDTH,
    CountTable,
    Tokens,
    count_ngrams,
    count_words,
    assign_longest_ngram_shards,
    read_tokens,
    build_vocabulary_step,
)
from reelwright.llm.shared_storage import NumberedFiles
from reelwright.runtime.array_files import resolve_shared_dir
from reelwright.runtime.files import HadoopFileSystem

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MANIFEST = "model.json"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in ``folder``, with count tables for ``words`` and for ``ngrams`` of each order from 1."""

    folder: str
    words: CountTable
    ngrams: list[CountTable]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_bytes: int = 8 << 20,
    ) -> Self:
        """Count the n-grams in the full text of every document and persist the model.

        ``folder`` must be a new directory accessible to all executors; if omitted, the model lasts for the lifetime
        of the application. One shard is created per ``shard_bytes`` of text, and a task needs about 40 times that
        in memory. Null text is treated as empty and contributes one end token. Duplicate rows are each counted.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        spark = docs.sparkSession
        texts_df = docs.select(text_or_empty().alias("text"))
        folder = resolve_shared_dir(spark, "language-model", folder)
        word_counts = count_words(
            texts_df, folder, count_parts(texts_df, shard_bytes), shard_bytes
        )
        model = cls(
            folder,
            word_counts,
            count_ngrams(texts_df, folder, word_counts, order, shard_bytes // 2),
        )
        tables = [asdict(table) for table in (word_counts, *model.ngrams)]
        HadoopFileSystem(spark, folder).create_text(
            f"{folder}/{_MANIFEST}", json.dumps(tables)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by ``fit``."""
        tables = json.loads(
            HadoopFileSystem(spark, str(folder)).read_text(f"{folder}/{_MANIFEST}")
        )
        word_counts, *ngram_counts = (
            CountTable(NumberedFiles(**fields.pop("files")), **fields)
            for fields in tables
        )
        return cls(
            resolve_shared_dir(spark, "language-model", folder),
            word_counts,
            ngram_counts,
        )

    def score(self, docs: DataFrame, batch_bytes: int = 4 << 20) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

        ``score`` is the log10 probability of the full text, including the end token. ``base_score`` is the same under
        a unigram model with add-one smoothing. Out-of-vocabulary words map to a single unknown token. Null text is
        treated as empty, and duplicate rows are preserved. A model fitted on an empty corpus scores every text as 0.
        """
        widths = [CONTEXT_WIDTH] * (len(self.ngrams) - 1) + [1]
        tables = [(table.files, width) for table, width in zip(self.ngrams, widths)]
        ngram_step = LookupStep(
            tables,
            lambda batch, lookups: list(
                self._ngram_hashes(self._tokens(batch, lookups))
            ),
        )
        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        steps = [build_vocabulary_step(self.words), ngram_step]
        scores_df = map_with_lookups(
            texts_df, self.folder, steps, self._score_batch, _SCORES_SCHEMA, batch_bytes
        )
        return scores_df.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")

    def _tokens(self, batch: pa.RecordBatch, lookups: list[Lookup]) -> Tokens:
        return read_tokens(batch["text"], lookups[0], len(self.ngrams))

    def _score_batch(
        self, batch: pa.RecordBatch, lookups: list[Lookup]
    ) -> pa.RecordBatch:
        tokens = self._tokens(batch, lookups)
        counts = tokens.counts[tokens.places]
        token_metrics = {
            "n_known": counts > 0,
            "base_score": np.log10(
                (counts + 1) / (self.words.total + self.words.n_distinct + 1)
            ),
            "score": np.log10(self._probabilities(tokens, lookups[1:])),
        }
        doc_metrics = {
            name: segment_sums(values, tokens.starts)
            for name, values in token_metrics.items()
        }
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.starts),
                **doc_metrics,
            }
        )

    def _ngram_hashes(self, tokens: Tokens) -> Iterator[np.ndarray]:
        """Yield, per order, the hashes of the n-grams ending at each position. The highest order skips padding."""
        hashes = mix64(tokens.ids)
        for _ in self.ngrams[:-1]:
            yield hashes
            hashes = extend_hashes(np.roll(hashes, 1), tokens.ids)
        hashes = hashes[tokens.places]
        yield remap_to_shards(
            hashes,
            assign_longest_ngram_shards(hashes, tokens, tokens.places, self.words),
            len(self.words.files),
        )

    def _probabilities(self, tokens: Tokens, lookups: list[Lookup]) -> np.ndarray:
        """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

        Each n-gram also serves as the context for the next token.
        """
        positions = tokens.places
        unigrams = self.ngrams[0]
        n1, n2 = unigrams.n_with_count[:2]
        context_stats = np.array(
            [[unigrams.total, n1, n2, unigrams.n_distinct - n1 - n2]]
        )
        probabilities = np.full(len(positions), 1 / (self.words.n_distinct + 1))
        lookup_results = (
            lookup.look_up(hashes)[1]
            for lookup, hashes in zip(lookups, self._ngram_hashes(tokens))
        )
        for table, rows in zip(self.ngrams[:-1], lookup_results):
            probabilities = _interpolate(
                rows[:, 0][positions], context_stats, discounts(table), probabilities
            )
            context_stats = rows.take(positions - 1, axis=0)[:, 1:]
        return _interpolate(
            next(lookup_results)[:, 0],
            context_stats,
            discounts(self.ngrams[-1]),
            probabilities,
        )


def discounts(table: CountTable) -> np.ndarray:
    """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    count_freqs = table.n_with_count
    if all(count_freqs):
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    discount: np.ndarray,
    lower_probs: np.ndarray,
) -> np.ndarray:
    total, n1, n2, n3_plus = context_stats.T
    backoff_mass = discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus
    return np.where(
        total > 0,
        (counts - discount[counts.clip(max=3)] + backoff_mass * lower_probs)
        / total.clip(1),
        lower_probs,
    )
