import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_leaks,
)
from reelwright.llm.queries import benchmark_leaks
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    row_counts,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_best_match(item, words):
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row), row.index(min(row))


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, words):
    assert find_closest_passage(item, words) == reference_best_match(item, words)


def test_find_leaks_matches_brute_force_across_multiple_blocks(spark):
    rng = random.Random(1)
    items = [
        (item_id, rng.choices("abcdef", k=rng.randint(5, 70))) for item_id in range(12)
    ]
    items += [(12, ["x"]), (13, ["a", "y"]), (14, list("abc"))]

    def add_noise(words):
        words = list(words)
        for _ in range(rng.randrange(len(words) // 3 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices("xy", k=rng.randrange(2))
        return rng.choices("abcdef", k=rng.randrange(9)) + words

    texts = [
        add_noise(rng.choice(items)[1]) + add_noise(rng.choice(items)[1])
        for _ in range(120)
    ]
    candidates = [
        (doc_id, item_id, *reference_best_match(item, text), len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    ]
    expected = Counter(
        match for match in candidates if match[2] <= match[4] * 15 // 100
    )
    assert 100 < len(expected) and max(match[2] for match in expected) > 5

    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(words)) for item_id, words in items * 2],
    )
    leaks_df = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df, block_bytes=500
    )
    assert row_counts(leaks_df.selectExpr("doc_id", "inline(matches)")) == expected


def test_drop_contaminated_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    item = random_text(1, 30)
    short_item = "Who discovered polonium first?"
    cjk_item = "吾輩は猫である名前はまだ無い"
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(None, item), (2, None), (3, ""), (4, "?!"), (5, cjk_item), (6, short_item)],
    )
    contaminated_rows = [
        (1, f"{random_text(2, 50)}\n{item.upper().replace(' ', '!! | ')}"),
        (None, item),
    ]
    contaminated_rows += [
        (2, "「吾輩は猫である。名前はまだない」"),
        (3, f"{random_text(3, 9)} {short_item} {random_text(4, 9)}"),
    ]
    docs_df = documents(spark, contaminated_rows + edge_case_rows())
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert row_counts(clean_df, "doc_id", "text") == Counter(edge_case_rows())


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark, medium_dir):
    items = [text for (text,) in read_parquet_rows(medium_dir, "benchmark", ["text"])]
    verbatim = {
        (doc_id,)
        for doc_id, text in read_parquet_rows(medium_dir)
        if any(item in text for item in items)
    }
    flagged = set(
        row_counts(benchmark_leaks(spark, medium_dir).filter("contaminated"), "doc_id")
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)


def test_zero_error_rate_requires_full_match_of_long_item(spark):
    item = random_text(1, 40)
    docs_df = documents(
        spark, [(1, f"{random_text(2, 9)} {item}"), (2, item.rpartition(" ")[0])]
    )
    leaks_df = find_leaks(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(1, item)]), error_rate=0
    )
    assert row_counts(leaks_df, "doc_id", "contaminated") == {
        (1, True): 1,
        (2, False): 1,
    }


def test_empty_inputs_produce_no_leaks(spark):
    assert row_counts(
        find_leaks(documents(spark, [(1, "a")]), make_df(spark, ITEMS_SCHEMA, [])),
        "contaminated",
    ) == {(False,): 1}
    assert find_leaks(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, random_text(1, 9))])
    ).isEmpty()
