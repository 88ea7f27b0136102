import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwright.llm import licenses, queries
from reelwright.llm.license_texts import NOTICES, PHRASES
from reelwright.llm.licenses import scan_licenses, standard_templates
from reelwright.llm.shared_storage import store
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    row_counts,
)
from tests.support import make_df

TEMPLATES_SCHEMA = "template string, label string, text string, min_similarity double"
BASE_PHRASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(phrase: str, words: list[str]) -> list[int]:
    phrase_words = tokenize_words(phrase)
    return [
        i
        for i, word in enumerate(words)
        if word == phrase_words[0] and words[i : i + len(phrase_words)] == phrase_words
    ]


def edit_distance(source: list[str], target: list[str]) -> int:
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def min_substring_distance(template: list[str], words: list[str]) -> int:
    """Return the minimum edit distance between `template` and any contiguous span of `words`."""
    row = [0] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    words: list[str], positions: list[int], rng: random.Random
) -> list[str]:
    """Randomly replace, delete or insert a word at each of the given positions."""
    words = list(words)
    for pos in sorted(positions, reverse=True):
        words[pos : pos + 1] = rng.choice([["zzz"], [], ["zzz", words[pos]]])
    return words


def scan_for_matches(
    spark, texts: list[str], templates_df=None, **kwargs
) -> list[list]:
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)),
        templates_df or standard_templates(spark),
        **kwargs,
    )
    return [row.matches for row in sorted(scanned_df.collect())]


def test_query_finds_all_phrase_occurrences(spark, medium_dir, tmp_path):
    rows = read_parquet_rows(medium_dir) + edge_case_rows()
    rows += [
        (-1, "CC_BY-NC cc by nc, CC\nBY NC under the MIT license"),
        (-2, "cc by nc"),
    ] * 2
    rows += [
        (None, "Apache License Version 2.0"),
        (None, "apache license version 20 or under the mit licenses"),
    ]
    rows += [
        (
            -3,
            "under the MİT license, cc by\xa0nc, écc by nc, under the new mit license",
        ),
        (-4, "cc by"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = tokenize_words(text)
        base_matches = [
            (pos, label)
            for phrase, label in BASE_PHRASE_LABELS.items()
            for pos in find_phrase_positions(phrase, words)
        ]
        starts = [pos for pos, _ in base_matches]
        base_labels = ",".join(sorted({label for _, label in base_matches}))
        labels = ",".join(
            sorted(
                label
                for label, phrases in PHRASES.items()
                if any(find_phrase_positions(p, words) for p in phrases)
            )
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            doc_id,
            len(words),
            len(base_matches),
            *start_bounds,
            base_labels,
            labels,
            float(bool(labels)),
        )

    result = row_counts(queries.license_labels(spark, str(tmp_path)))
    assert result == Counter(build_expected_row(*row) for row in rows)
    assert {"gpl-3", "all-rights-reserved", "cc-by-nc,mit"} <= {
        row[6] for row in result
    }


def test_each_notice_occurrence_matches_only_its_own_notice_template(spark):
    results = scan_for_matches(
        spark,
        [
            f"{random_text(1, 40)} {text}\n{text} {random_text(2, 40)}"
            for text in NOTICES.values()
        ],
    )
    for (label, text), matches in zip(NOTICES.items(), results):
        n_words = len(tokenize_words(text))
        expected = [
            (start, start + n_words, label, f"{label} notice", 1.0)
            for start in (40, 40 + n_words)
        ]
        assert [
            match for match in matches if match.template.endswith("notice")
        ] == expected


def test_similarity_matches_edit_distance_when_edits_shift_diagonals(spark):
    rng = random.Random(1)
    template = tokenize_words(NOTICES["mit"])
    positions = range(5, len(template) - 5, 5)
    spaced_variants = [
        apply_random_edits(template, rng.sample(positions, n_edits), rng)
        for n_edits in range(len(positions) + 1)
    ]
    random_variants = [
        apply_random_edits(template, rng.sample(range(len(template)), n_edits), rng)
        for n_edits in range(40)
    ]
    texts = [
        f"{random_text(3, 25)} {' '.join(words)} {random_text(4, 25)}"
        for words in spaced_variants + random_variants
    ]
    results = scan_for_matches(spark, texts)

    for words, (match,) in zip(spaced_variants, results):
        assert (match.first_word, match.end_word, match.label) == (
            25,
            25 + len(words),
            "mit",
        )
        assert match.similarity == pytest.approx(
            1 - edit_distance(words, template) / len(template)
        )
    for text, matches in zip(texts, results):
        for match in matches:
            span = tokenize_words(text)[match.first_word : match.end_word]
            assert (
                0.8
                <= match.similarity
                == pytest.approx(1 - edit_distance(span, template) / len(template))
            )
    assert all(results[len(spaced_variants) :][:10]) and not any(results[-10:])


@pytest.mark.parametrize("label", ["mit", "gpl-3", "bsd-3-clause"])
def test_scan_matches_brute_force_on_heavily_edited_notices(spark, label):
    rng = random.Random(2)
    template = tokenize_words(NOTICES[label])
    n_words, texts = len(template), []
    for n_edits in [*range(n_words // 4)] * 4:
        edited = " ".join(
            apply_random_edits(template, rng.sample(range(n_words), n_edits), rng)
        )
        texts.append(
            f"{random_text(6, rng.choice([0, 1, 30]))} {edited} {random_text(7, rng.choice([0, 1, 30]))}"
        )
    results = scan_for_matches(
        spark,
        texts,
        make_df(spark, TEMPLATES_SCHEMA, [(label, label, NOTICES[label], 0.8)]),
    )

    distances = [
        min_substring_distance(template, tokenize_words(text)) for text in texts
    ]
    expected = [
        [distance] if distance <= n_words // 5 else [] for distance in distances
    ]
    assert [
        [round((1 - match.similarity) * n_words) for match in matches]
        for matches in results
    ] == expected
    assert [n_words // 5] in expected and [] in expected


def test_duplicate_rows_report_each_edited_notice_once(spark):
    notice = NOTICES["mit"].replace("hereby", "now")
    text = " ".join([notice] * 200)
    n_words = len(tokenize_words(notice))
    results = scan_licenses(
        documents(spark, [(1, text), (1, text), (None, text)]),
        standard_templates(spark),
    ).collect()
    expected = [
        (start, start + n_words, "mit", "mit notice", 1 - 1 / n_words)
        for start in range(0, 200 * n_words, n_words)
    ]
    assert [row.matches for row in results] == [expected] * 3


def test_reordered_or_partial_notices_do_not_match(spark):
    words = tokenize_words(NOTICES["mit"])
    blocks = [words[start : start + 8] for start in range(0, len(words), 8)]
    swapped = [
        word
        for pair in zip(blocks[1::2], blocks[::2])
        for block in pair
        for word in block
    ]
    assert scan_for_matches(
        spark, [" ".join(swapped), " ".join(words[:50]), " ".join(words[:9] * 500)]
    ) == [[], [], []]


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_custom_templates_can_be_short_null_or_duplicated(spark, broadcast_words):
    rows = [("twice", "x", "la la", None)] * 2 + [
        ("none", "y", None, 0.5),
        (None, None, "One two three four 5", 0.8),
    ]
    texts = ["La la la", "one two 3 four 5", "la"]
    templates_df = make_df(spark, TEMPLATES_SCHEMA, rows)
    results = scan_for_matches(
        spark, texts, templates_df, broadcast_words=broadcast_words
    )
    assert results == [
        [(0, 2, "x", "twice", 1.0), (1, 3, "x", "twice", 1.0)],
        [(0, 5, None, None, 0.8)],
        [],
    ]


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_grams = licenses._grams
    monkeypatch.setattr(
        licenses,
        "_grams",
        lambda *args: original_grams(*args).withColumn("hash", F.col("hash") % 2),
    )
    assert scan_for_matches(spark, [random_text(5, 30), "a cc by nc"]) == [
        [],
        [(1, 4, "cc-by-nc", "CC BY-NC", 1.0)],
    ]


def test_handles_empty_inputs(spark):
    assert scan_for_matches(spark, []) == []
    assert scan_for_matches(
        spark, ["cc by nc"], make_df(spark, TEMPLATES_SCHEMA, [])
    ) == [[]]


def test_plans_use_broadcast_join_and_no_python_udfs(spark, small_dir, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        licenses, "store", lambda df: captured_dfs.append(df) or store(df)
    )
    captured_dfs.append(queries.license_labels(spark, small_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert "BroadcastHashJoin" in plans and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans
    )
