from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm import queries
from reelwright.llm.infilling import (
    Sentinels,
    rearrange_for_fim,
    fill_in_middle,
    restore,
    restore_text,
    rotate,
)
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    row_counts,
)
from tests.support import make_df


def reference_infill(doc_id: int | None, text: str | None) -> tuple:
    text, digest = (
        text or "",
        sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    split_draw_a, split_draw_b, fim_draw, form_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or fim_draw % 100 >= 90
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
    ):
        return doc_id, len(text), "plain", None, None, text
    low, high = sorted(draw % (len(text) + 1) for draw in (split_draw_a, split_draw_b))
    prefix = f"<P>{text[:low]}"
    middle = f"<M>{text[low:high]}"
    suffix = f"<S>{text[high:]}"
    form, output = (
        ("spm", suffix + prefix + middle)
        if form_draw % 100 < 20
        else ("psm", prefix + suffix + middle)
    )
    return doc_id, len(text), form, low, high - low, output


@given(st.lists(st.binary(max_size=9), min_size=4, max_size=4))
def test_rotate_swaps_adjacent_blocks_and_preserves_other_bytes(blocks):
    before, left, right, after = blocks
    buffer = bytearray(b"".join(blocks))
    rotate(buffer, len(before), len(before + left), len(before + left + right))
    assert buffer == before + right + left + after


@given(
    st.lists(st.text("<>PSMé漢😀\x00", max_size=5), min_size=3, max_size=3),
    st.sampled_from(["psm", "spm"]),
)
def test_any_split_round_trips_even_with_partial_sentinels(parts, form):
    text = "".join(parts).encode()
    sentinels = Sentinels().encoded()
    buffer = bytearray(text)
    rearrange_for_fim(buffer, form, len(parts[0]), len(parts[1]), sentinels)
    assert buffer.decode() == {
        "psm": "<P>{0}<S>{2}<M>{1}",
        "spm": "<S>{2}<P>{0}<M>{1}",
    }[form].format(*parts)
    if not any(sentinel in text for sentinel in sentinels):
        assert restore(buffer, form, sentinels) and buffer == text


def test_examples_match_reference_and_round_trip(spark):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 9)) for doc_id in range(200)
    ] + edge_case_rows()
    rows += [
        (300 + i, f"a{marker}b")
        for i, marker in enumerate(["<P>", "<S>", "<M>", "<M", "<p>"])
    ]
    rows += [(400, "😀é" * 100_000)]
    examples_df = fill_in_middle(documents(spark, rows))
    assert row_counts(examples_df) == Counter(reference_infill(*row) for row in rows)
    restored_df = examples_df.select(
        "doc_id", restore_text(F.col("text"), F.col("form"))
    )
    assert row_counts(restored_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs_df = documents(spark, [(doc_id, "some <P> text") for doc_id in range(2000)])
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_middle|>", "«s»")
    examples_df = fill_in_middle(
        docs_df, percent=50, spm_percent=50, seed=7, sentinels=sentinels
    )
    assert row_counts(examples_df, "form") == pytest.approx(
        {("plain",): 1000, ("psm",): 500, ("spm",): 500}, rel=0.15
    )
    assert row_counts(
        examples_df.select(restore_text(F.col("text"), F.col("form"), sentinels))
    ) == {("some <P> text",): 2000}
    assert row_counts(examples_df) != row_counts(
        fill_in_middle(docs_df, 50, 50, seed=8, sentinels=sentinels)
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("", "<M>", "<S>"),
        ("<P>", "<P>", "<S>"),
        ("|p|", "<M>", "<S>"),
        ("ab", "bc", "x"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_restore_text_returns_null_for_malformed_input(spark):
    rows = [
        ("<P>a<S>c<M>b", "spm"),
        ("x<P>a<S>c<M>b", "psm"),
        ("<P>a<S>c", "psm"),
        ("<P><S><M><M>", "psm"),
    ]
    rows += [(None, "plain"), ("<P>a<S>c<M>b", None)]
    malformed_df = make_df(spark, "text string, form string", rows)
    assert row_counts(
        malformed_df.select(restore_text(F.col("text"), F.col("form")))
    ) == {(None,): len(rows)}


def test_handles_invalid_utf8_and_empty_input(spark):
    examples_df = fill_in_middle(
        spark.sql("SELECT 1L AS doc_id, string(x'61FF62') AS text")
    )
    assert row_counts(examples_df) == {reference_infill(1, "a�b"): 1}
    assert fill_in_middle(documents(spark, [])).isEmpty()


def test_query_returns_digests_for_every_document(spark, small_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        *metadata, output = reference_infill(doc_id, text)
        return (
            *metadata,
            sha256(output.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = Counter(build_expected_row(*row) for row in read_parquet_rows(small_dir))
    assert row_counts(queries.infilling_examples(spark, small_dir)) == expected
