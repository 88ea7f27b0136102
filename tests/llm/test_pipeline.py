import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelwright.llm.mixing import MIXTURE_ORDER, mix_sources
from reelwright.llm.shared_storage import store
from reelwright.llm.token_store import DEFAULT_VOCABULARY, read_tokens
from reelwright.llm.tokenizing import vocabulary_file
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    row_counts,
    split_words,
)
from tests.support import arrow_table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = random_text(-1.5, 30)
    clean_rows = [(i, random_text(i, 2000 if i == 2 else 300)) for i in range(30)]
    bad_rows = [
        (100, "spam and eggs " * 40),
        (101, clean_rows[1][1]),
        (102, replace_random_words(clean_rows[2][1], 1, 1)),
    ]
    bad_rows += [
        (
            103,
            f"{random_text(103, 80)} {replace_random_words(benchmark_text, 1, 2)} {random_text(104, 80)}",
        )
    ]
    texts = clean_rows + bad_rows + edge_case_rows()
    rows = [(*row, ["web", "books", None][i % 3], None) for i, row in enumerate(texts)]
    pq.write_table(
        arrow_table("item_id bigint, text string", [(1, benchmark_text)]),
        tmp_path / "benchmark.parquet",
    )

    stage_dfs = [documents(spark, rows, SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(
        df.drop(*MIXTURE_ORDER).dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1]
    )
    ids = [
        Counter(doc_id for (doc_id,) in row_counts(df, "doc_id").elements())
        for df in stage_dfs
    ]
    assert ids[0] - ids[1] == Counter([100, 9001, 9002, 9003, 9004, 9005, None])
    assert ids[1] - ids[2] == Counter([101, 102, 9008])
    assert ids[2] - ids[3] == Counter([103])
    assert ids[5] == ids[4] and ids[4].keys() <= ids[3].keys()

    words_before, words_after = (
        sum(len(split_words(text)) for (text,) in row_counts(df, "text").elements())
        for df in stage_dfs[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert stage_dfs[4].filter("NOT n_chars <=> length(text)").isEmpty()


def test_token_files_decode_to_sampled_blocks_in_order(spark, tmp_path, monkeypatch):
    docs = documents(
        spark,
        [
            (n, random_text(n, n * 7 % 90), "books" if n % 3 else "web", None)
            for n in range(400)
        ],
        SCHEMA,
    )
    mixture = mix_sources(
        docs, {"web": 3, "books": 2}, block_words=16, shard_blocks=300
    )
    monkeypatch.setattr(corpus_pipeline, "standard_mixture", lambda docs: mixture)
    corpus_pipeline.encode(
        spark, store(corpus_pipeline.mix(spark, docs, "")), "", f"{tmp_path}/tokens"
    )

    decode = Tokenizer.from_file(str(vocabulary_file(None, DEFAULT_VOCABULARY))).decode
    decoded_blocks = defaultdict(list)
    for row in read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect():
        decoded_blocks[row.mix_shard, row.mix_slot] += split_words(decode(row.ids[:-1]))
    sampled = sorted(mixture.blocks().collect())
    assert list(decoded_blocks.items()) == [
        ((block.shard, block.slot), block.words) for block in sampled
    ]
    shard_sizes = Counter(block.shard for block in sampled)
    web_counts = Counter(b.shard for b in sampled if b.source == "web")
    assert [
        web_counts[shard] / size for shard, size in shard_sizes.items()
    ] == pytest.approx([0.6] * 4, abs=0.1)


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    pq.write_table(arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    pq.write_table(
        arrow_table("item_id bigint, text string", []), tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).isEmpty()
    assert (tmp_path / "tokens" / "shards" / "_SUCCESS").exists()
