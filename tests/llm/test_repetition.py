from collections import Counter

from reelwright.llm.repetition import NGRAM_LIMITS, drop_repetitive, measure_repetition
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    row_counts,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_chars = sum(map(len, words))

    def find_repeated_positions(n, include_first):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        first_index = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or i > first_index[ngram])
        ]
        return {start + offset for start in starts for offset in range(n)}

    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in Counter(lines).items()
    )
    dup_ngram_chars = [
        sum(len(words[i]) for i in find_repeated_positions(n, False))
        for n in NGRAM_LIMITS
    ]
    ratios = [
        dup_chars / max(1, n_chars) for dup_chars in (dup_line_chars, *dup_ngram_chars)
    ]
    n_repeated = len(find_repeated_positions(3, True))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    checks = zip((dup_line_chars, *dup_ngram_chars), (0.2, *NGRAM_LIMITS.values()))
    passed = not base_failed and all(
        dup_chars <= 100 or dup_chars / n_chars <= limit for dup_chars, limit in checks
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
        passed,
        *ratios,
    )


def test_repetition_metrics_match_brute_force(spark, small_dir):
    rows = (
        read_parquet_rows(small_dir)
        + edge_case_rows()
        + [(1, "a a a a"), (2, "a b"), (3, "c a b c\n \n \nc a b c\r\nc a b c")]
    )
    assert_same_rows(
        measure_repetition(documents(spark, rows)), [brute_force(*row) for row in rows]
    )


def test_rejects_repeated_passage_that_passes_base_filter(spark):
    clean_text = random_text(1, 100)
    passage = random_text(2, 25)
    docs = documents(
        spark,
        [
            (1, clean_text),
            (2, f"{passage} {clean_text} {passage}"),
            (3, random_text(3, 49)),
            (4, None),
            (1, clean_text),
        ],
    )
    actual = row_counts(measure_repetition(docs), "doc_id", "base_failed", "kept")
    assert actual == {
        (1, False, True): 2,
        (2, False, False): 1,
        (3, True, False): 1,
        (4, True, False): 1,
    }
    assert row_counts(drop_repetitive(docs)) == row_counts(docs.filter("doc_id = 1"))


def test_keeps_short_text_with_repeated_heading(spark):
    (row,) = measure_repetition(
        documents(
            spark,
            [(1, f"{random_text(1, 12)}\n{random_text(2, 30)}\n{random_text(1, 12)}")],
        )
    ).collect()
    assert row.dup_line_share > 0.2 and row.kept


def test_keeps_documents_labelled_high_quality(spark, medium_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_parquet_rows(
            medium_dir, "labels", ["doc_id", "quality"]
        )
        if quality
    }
    metrics = measure_repetition(
        documents(
            spark,
            [
                row
                for row in read_parquet_rows(medium_dir)
                if row[0] in high_quality_ids
            ],
        )
    )
    assert (
        metrics.filter("NOT base_failed").selectExpr("avg(int(kept))").first()[0]
        > 0.998
    )


def test_handles_empty_text_and_empty_input(spark):
    assert row_counts(
        measure_repetition(documents(spark, [(1, None), (2, "")])), "n_words", "kept"
    ) == {(0, False): 2}
    assert measure_repetition(documents(spark, [])).isEmpty()
