"""Test queries that derive columns from an operator's output against that operator's brute-force reference."""

from collections import Counter
from hashlib import sha256

import pytest

from reelwright.llm import queries
from tests.llm import test_lines, test_passages, test_repetition, test_simhash
from tests.llm.support import documents, edge_case_rows, read_parquet_rows, row_counts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(small_dir):
    return read_parquet_rows(small_dir)[:40] + edge_case_rows()[:-1]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_simhash_groups(spark, rows, data_dir):
    assert row_counts(queries.simhash_groups(spark, data_dir)) == Counter(
        test_simhash.brute_force(rows)
    )


def test_repetition_quality(spark, rows, data_dir):
    assert_same_rows(
        queries.repetition_quality(spark, data_dir),
        [test_repetition.brute_force(*row) for row in rows],
    )


def test_repeated_passages(spark, rows, data_dir):
    assert row_counts(queries.repeated_passages(spark, data_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in test_passages.brute_force(
            rows, 200
        )
    )


def test_deduplicated_lines(spark, rows, data_dir):
    assert row_counts(
        queries.deduplicated_lines(spark, data_dir)
    ) == test_lines.brute_force(rows)
