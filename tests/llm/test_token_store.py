import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwright.llm.queries import write_and_verify_tokens
from reelwright.llm.token_store import DEFAULT_VOCABULARY, read_tokens, write_tokens
from reelwright.llm.tokenizing import Encoder
from tests.llm.support import documents, edge_case_rows, random_text, read_parquet_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)
FRAGMENTS = [
    *" \n\t\r\xa0\x85\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{OGHAM SPACE MARK}\x1c"
]
FRAGMENTS += [*".,Z'1éß漢😀", "  ", "'s", "the", "<|endoftext|>", "<|", "|>"]


def definition(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize(
    ("name", "memo_bytes"),
    [
        (DEFAULT_VOCABULARY, 2000),
        (DEFAULT_VOCABULARY, 1 << 20),
        ("word_bpe_49k.json", 2000),
    ],
)
def test_memoized_encoder_matches_full_text_tokenization(name, memo_bytes):
    tokenizer = Tokenizer.from_str(definition(name))
    encoder = Encoder(definition(name), memo_bytes=memo_bytes)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    @settings(max_examples=400, deadline=None)
    def check(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    check()


def test_token_store_round_trips_in_doc_id_order(spark, small_dir, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = read_parquet_rows(small_dir) + edge_case_rows()
    tokenizer = Tokenizer.from_str(definition())
    stored = (
        write_and_verify_tokens(documents(spark, rows), str(tmp_path / "store"))
        .toArrow()
        .sort_by("start")
    )
    doc_ids, offsets, sizes, checksums, token_ids = stored.to_pydict().values()

    assert len(list(tmp_path.glob("store/tokens/*.orc"))) > 4
    assert doc_ids == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sorted(zip(doc_ids, token_ids), key=str) == sorted(expected, key=str)
    assert sizes == list(map(len, token_ids))
    assert offsets == list(accumulate(sizes, initial=0))[:-1]
    assert checksums == [
        zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens))
        for doc_tokens in token_ids
    ]


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    docs = documents(spark, [(2 * i, random_text(i, 20)) for i in range(12_000)])
    write_tokens(docs, str(tmp_path), stripe_bytes=1 << 16)
    (orc_path,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(orc_path).nstripes > 4

    def count_scanned_rows(condition):
        filtered_df = spark.read.orc(str(orc_path)).filter(condition)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 7000") <= 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows("doc_id = 7001") == 0
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    partition_counts = (
        read_tokens(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 3
        and sum(count for _, count in partition_counts) == 12_000
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61FF62') AS text")
    assert (
        Tokenizer.from_str(definition()).decode(
            write_and_verify_tokens(invalid_df).first().ids[:-1]
        )
        == "a\ufffdb"
    )
    assert write_and_verify_tokens(documents(spark, [])).isEmpty()
