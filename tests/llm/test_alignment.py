import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwright.llm import alignment, queries
from reelwright.llm.alignment import DEFAULT_VOCABULARIES, Aligner
from reelwright.llm.shared_storage import store
from reelwright.llm.tokenizing import vocabulary_file
from reelwright.llm.vocabularies import Vocabulary, load_vocabulary
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    row_counts,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)
standard_aligner = cache(Aligner)


def paths() -> list[str]:
    return [str(vocabulary_file(None, name)) for name in DEFAULT_VOCABULARIES]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(paths()[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=paths()[1])


@cache
def vocabularies() -> list[Vocabulary]:
    files = (vocabulary_file(None, name) for name in DEFAULT_VOCABULARIES)
    return [load_vocabulary(file.suffix, file.read_bytes()) for file in files]


def reference_token_ids(text: str) -> tuple[list[int], list[int]]:
    tokenizer, sp_model = libraries()
    return tokenizer.encode(f" {text}", add_special_tokens=False).ids, sp_model.encode(
        text
    )


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = reference_token_ids(text or "")
    token_bytes = [standard_aligner().a_tokens[a_id] for a_id in a], [
        standard_aligner().b_tokens[b_id] for b_id in b
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return []
    a_index, b_index = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a[a_index[start] : a_index[end]], b[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def reference_report(rows: list[tuple]) -> Counter:
    grouped = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = Counter()
    report = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in grouped:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        agreement = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        report[
            doc_id,
            *sizes,
            *agreement,
            serialized and sha256(serialized.encode()).hexdigest(),
        ] += 1
    return report


def test_token_bytes_and_identity_map():
    aligner, (tokenizer, sp_model) = standard_aligner(), libraries()
    for token, piece, token_bytes in [
        ("Ġthe", "▁the", b" the"),
        ("Ċ", "<0x0A>", b"\n"),
        ("Ã©", "é", "é".encode()),
    ]:
        a_id = tokenizer.token_to_id(token)
        b_id = sp_model.piece_to_id(piece)
        assert (
            aligner.a_tokens[a_id] == aligner.b_tokens[b_id] == token_bytes
            and aligner.identity_map[a_id] == b_id
        )
    assert (
        aligner.identity_map[tokenizer.token_to_id("A")]
        == sp_model.piece_to_id("A")
        != sp_model.piece_to_id("<0x41>")
    )
    assert aligner.identity_map[tokenizer.token_to_id("Ġ2016")] == -1
    assert aligner.max_links < 500_000


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"  \n\ta.é1😀▁\x00\xa0", "the", "<s>", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_per_word_encoding_matches_reference_tokenizers(texts):
    prefixed_texts = pa.array([f" {text}" for text in texts], pa.large_string())
    for side, vocabulary in enumerate(vocabularies()):
        ids, offsets = vocabulary.encode(prefixed_texts)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            reference_token_ids(t)[side] for t in texts
        ]


def test_query_matches_reference_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    rows = (
        read_parquet_rows(small_dir)[:60]
        + edge_case_rows()
        + [(1, "a ▁ b"), (2, " "), (3, "<s> ends with a space ")]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = row_counts(queries.token_alignment(spark, str(tmp_path)))
    assert result == reference_report(rows)
    assert all((doc_id, 0, 0, 0, 0, 0, 0, "") in result for doc_id in (1, 9001, 9002))


def test_tasks_emit_pairs_only_for_multi_token_groups(spark, monkeypatch):
    rows = [(doc_id, f"In 2016 the {random_text(doc_id, 30)}") for doc_id in range(30)]
    aligner, stored_dfs = standard_aligner(), []
    monkeypatch.setattr(
        alignment, "store", lambda df: stored_dfs.append(store(df)) or stored_dfs[-1]
    )
    counts_df = aligner.count_links(aligner.align(documents(spark, rows)))
    groups = [group for _, text in rows for group in plain_groups(text)]
    assert {(a, b): count for a, b, count in row_counts(counts_df)} == Counter(
        (a[-1], b[-1]) for a, b in groups
    )
    emitted_pairs = row_counts(stored_dfs[0].filter("vector IS NULL"), "a_id", "b_id")
    assert emitted_pairs.keys() == {(a[-1], b[-1]) for a, b in groups if len(a + b) > 2}


def test_agreement_ignores_unseen_links(spark):
    aligner = standard_aligner()
    counts_df = aligner.count_links(aligner.align(documents(spark, [(1, "the the")])))
    other_df = aligner.align(documents(spark, [(2, "the year 2016")]))
    assert row_counts(
        other_df.select(aligner.agreement(counts_df).alias("usual")).select("usual.*")
    ) == {(1, 2): 1}


def test_vocabularies_can_be_swapped(spark):
    texts = [random_text(1, 50), None, random_text(2, 5)]
    swapped = Aligner(*reversed(paths()))
    groups_df = swapped.align(documents(spark, enumerate(texts))).select(
        "doc_id", swapped.groups()
    )
    assert [
        [(a, b) for b, a in groups] for _, groups in sorted(groups_df.collect())
    ] == list(map(plain_groups, texts))


def test_handles_invalid_utf8_and_empty_input(spark, tmp_path):
    aligned_df = standard_aligner().align(
        spark.sql("SELECT 1L AS doc_id, string(x'61FF62') AS text")
    )
    assert aligned_df.collect() == [(1, 0, 0, 0, b"", b"", b"", b"")]
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.token_alignment(spark, str(tmp_path)).isEmpty()
