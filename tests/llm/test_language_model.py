import math
import zlib
from collections import Counter, defaultdict

import pytest

from reelwright.llm import exchange, lookups, shared_storage
from reelwright.llm.language_model import LanguageModel
from reelwright.llm.queries import language_model_scores
from reelwright.runtime.array_files import map_arrays
from tests.llm.support import (
    documents,
    edge_case_rows,
    read_parquet_rows,
    row_counts,
    split_words,
)
from tests.support import assert_same_rows

START, END = 0, 1


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length - 1] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context)][min(count, 3)]
                    for count in next_counts.values()
                ),
            )
            for context, next_counts in self.following.items()
        }

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.following[context].get(word, 0),
            self.totals[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def row(self, doc_id, text):
        ngrams = self.ngrams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = math.fsum(
            math.log10((self.words[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
        )
        score = math.fsum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            doc_id,
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            base_score,
            score,
        )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(2, 1 << 30), (3, 40_000), (5, 150_000)]
)
def test_scores_match_reference_regardless_of_sharding(
    spark, small_dir, order, shard_bytes
):
    rows = read_parquet_rows(small_dir) + edge_case_rows()[: None if order == 3 else -1]
    train_rows = rows[40:-3]
    model = LanguageModel.fit(
        documents(spark, train_rows), order, shard_bytes=shard_bytes
    )
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    scores_df = model.score(documents(spark, rows), batch_bytes=100_000).drop(
        "perplexity"
    )
    assert_same_rows(scores_df, [reference.row(*row) for row in rows])


def test_scores_match_reference_with_multi_stage_shuffle_lookups(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_MAPPED_SHARDS", 1)
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    rows = read_parquet_rows(small_dir) + edge_case_rows()[:-1]
    model = LanguageModel.fit(documents(spark, rows[40:]), shard_bytes=80_000)
    reference = ReferenceKneserNey([text for _, text in rows[40:]], 3)
    assert len(model.words.files) > 2
    scores_df = model.score(documents(spark, rows), batch_bytes=100_000).drop(
        "perplexity"
    )
    assert_same_rows(scores_df, [reference.row(*row) for row in rows])


def test_files_are_read_once_across_batches_when_mmap_is_unavailable(
    spark, tmp_path, monkeypatch
):
    docs_df = documents(spark, [(doc_id, "to be or not to be") for doc_id in range(50)])
    log_path = str(tmp_path / "reads")
    # There are more shards than words, so some shards are empty.
    model = LanguageModel.fit(docs_df, shard_bytes=130)
    mmap_scores = row_counts(model.score(docs_df))

    def read_and_log(uri):
        with open(log_path, "a") as log_file:
            log_file.write(f"{uri}\n")
        return map_arrays(uri)

    monkeypatch.setattr(shared_storage, "map_arrays", read_and_log)
    for module in (lookups, shared_storage):
        monkeypatch.setattr(module, "mounted_path", lambda uri: None)
    assert row_counts(model.score(docs_df, batch_bytes=130)) == mmap_scores
    assert set(Counter((tmp_path / "reads").read_text().split()).values()) == {1}
    assert model.score(documents(spark, [])).isEmpty()


def test_reference_probabilities_sum_to_one(small_dir):
    reference = ReferenceKneserNey(
        [text for _, text in read_parquet_rows(small_dir)[:40]], 3
    )
    for context in [
        (START, START),
        ("of", "the"),
        ("unheard", "the"),
        ("never", "seen"),
    ]:
        assert math.fsum(
            reference.probability(context, word) for word in [*reference.words, None]
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores = language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_reloaded_model_is_sensitive_to_word_order(spark, tmp_path):
    train_df = documents(
        spark, [(1, "the cat sat"), (1, "the cat sat"), (2, "a dog ran")]
    )
    LanguageModel.fit(train_df, folder=str(tmp_path))
    docs_df = documents(spark, [(1, "The cat sat"), (2, "sat cat the")])
    original_row, reversed_row = (
        LanguageModel.load(spark, str(tmp_path))
        .score(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < reversed_row.perplexity / 4


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = LanguageModel.fit(documents(spark, []))
    scores_df = model.score(documents(spark, [(1, "a b"), (2, None)]))
    assert row_counts(scores_df) == Counter([(1, 3, 0, 0, 0, 1), (2, 1, 0, 0, 0, 1)])
    assert model.score(documents(spark, [])).isEmpty()


def test_mounted_model_with_many_shards_does_not_materialize_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        lookups, "store", lambda _: pytest.fail("the texts were copied")
    )
    step = lookups.LookupStep(
        [(shared_storage.NumberedFiles.new(5000), 1)] * 4, lambda batch, tables: []
    )
    texts_df = documents(spark, [(1, "to be")]).select("text")
    result_df = lookups.map_with_lookups(
        texts_df, tmp_path.as_uri(), [step], lambda batch, _: batch, "text string", 100
    )
    assert row_counts(result_df) == Counter([("to be",)])
