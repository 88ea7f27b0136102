"""Tests for secret scanning. All keys, tokens and passwords are synthetic values made of random characters."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from reelwright.errors import MissingInputError
from reelwright.llm.forest import Forest
from reelwright.llm.secret_candidates import find_candidates
from reelwright.llm.secret_features import (
    LanguageProfile,
    learn_evidence,
    with_features,
)
from reelwright.llm.secret_scan import SecretScanner
from tests.llm.support import documents, edge_case_rows, random_text, row_counts
from tests.support import make_df

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WORDS = "your insert value here change this before release service account default example".split()


def make_findings(seed, n):
    """Yield labelled findings. Each negative differs from the secrets only in its context, path or value."""
    rng = random.Random(seed)
    for _ in range(n):
        alphabet = rng.choice(
            [
                string.ascii_letters + string.digits,
                "0123456789abcdef",
                string.ascii_lowercase,
            ]
        )
        value = "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        path = "deploy/app.yml"
        prefix = rng.choice(['token = "', "password: ", "API_KEY="])
        kind = rng.randrange(5)
        if kind == 0:
            prefix = rng.choice(["commit ", 'checksum = "', "see "])
        elif kind == 1:
            path = "tests/fixtures.py"
        elif kind == 2:
            value = "".join(rng.choices(WORDS, k=5))
        yield value, f"{random_text(rng.random(), 9)} {prefix}", f" {random_text(rng.random(), 9)}", path, kind > 2


@pytest.fixture(scope="module")
def scanner(spark):
    incomplete_rows = [
        (None, None, None, None, True),
        ("x" * 20, None, None, None, None),
        ("y" * 20, None, None, None, False),
    ]
    train_df = make_df(
        spark, FINDINGS_SCHEMA, [*make_findings(1, 1500), *incomplete_rows]
    )
    dictionary_docs = documents(spark, [(1, " ".join(WORDS)), (2, None)])
    return SecretScanner.fit(train_df, dictionary_docs, max_findings=1200, n_trees=15)


def test_classifies_held_out_findings(spark, scanner):
    held_out = list(make_findings(2, 500))
    rows = [
        (doc_id, before + value + after, path)
        for doc_id, (value, before, after, path, _) in enumerate(held_out)
    ]
    predictions = row_counts(
        scanner.scan(documents(spark, rows, DOCUMENTS_SCHEMA)), "doc_id", "is_secret"
    )
    confusion_matrix = Counter(
        (held_out[doc_id][-1], predicted)
        for doc_id, predicted in predictions.elements()
    )
    assert confusion_matrix.total() == 500
    assert confusion_matrix[True, False] <= 3 and confusion_matrix[False, True] <= 3


def test_finds_candidates_in_edge_case_rows_without_python_udfs(spark, scanner):
    dense_text = " é😀 ".join(value for value, *_ in make_findings(3, 2000))
    rows = [
        *edge_case_rows(),
        (1, dense_text),
        (1, dense_text),
        (None, "A1" * 100_000 + "=="),
        (2, "a" * 15),
    ]
    report = scanner.scan(
        documents(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    pattern = re.compile(r"[\w+/-]{16,}=?=?", re.ASCII)
    matches = (
        (doc_id, match)
        for doc_id, text in set(rows)
        for match in pattern.finditer(text or "")
    )
    expected = Counter(
        (doc_id, match.start() + 1, len(match[0])) for doc_id, match in matches
    )
    assert row_counts(report, "doc_id", "start", "length") == expected
    assert not re.search(
        "Python|Pandas|Arrow|UDF",
        report._jdf.queryExecution().executedPlan().toString(),
    )
    assert scanner.scan(documents(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_assigned_values_of_any_length_and_alphabet_are_candidates(spark):
    expected = {
        'é password = "k3!#$&@ x" and pin:42; ok': ["k3!#$&@ x", "42"],
        "url='postgres://app:s3cr3t@host/db' http://a.b/c": ["s3cr3t"],
        'VERY_LONG_SETTING_NAME="é"': ["VERY_LONG_SETTING_NAME", "é"],
        'note: "use 0123456789abcdefg here"': ["0123456789abcdefg"],
        "-----BEGIN EC PRIVATE KEY-----\nAb+/\r\n  cD==\n-----END EC PRIVATE KEY-----": [
            "Ab+/\r\n  cD=="
        ],
        'a = "" or b = "unclosed\nc:': [],
    }
    texts = list(expected)
    candidates = find_candidates(
        documents(spark, [(*row, None) for row in enumerate(texts)], DOCUMENTS_SCHEMA)
    ).collect()
    assert [
        [row.candidate for row in sorted(candidates) if row.doc_id == n]
        for n in range(6)
    ] == list(expected.values())
    for row in candidates:
        text, offset = texts[row.doc_id], row.start - 1
        assert (
            text[offset:].startswith(row.candidate + row.after)
            and row.before == text[:offset][-40:]
        )


def test_features_match_hand_computed_values(spark):
    train_rows = [
        ("x", "dbKey=", "", "etc/a", True),
        ("x", "see ", " commit", "docs/b", False),
    ] * 4
    language = LanguageProfile.of(documents(spark, [(1, "Pass sword word words")]))
    finding = make_df(
        spark,
        FINDINGS_SCHEMA,
        [("MyPassword_77wordsx", 'new_key = "', '" commit', "docs/setup.md", False)],
    )
    row = with_features(
        finding, language, learn_evidence(make_df(spark, FINDINGS_SCHEMA, train_rows))
    ).first()
    assert (row.n_chars, row.transitions, row.dictionary_coverage, row.is_assigned) == (
        19,
        7 / 19,
        13 / 19,
        1,
    )
    assert (
        row.nearest_max,
        row.name_min,
        row.nearby_min,
        row.path_min,
        row.path_max,
    ) == (0.693, 0, -0.693, -0.693, 0)

    scores = dict(
        zip(
            (a + b for a in string.ascii_lowercase for b in string.ascii_lowercase),
            language.pair_scores,
        )
    )
    assert scores["wo"] == pytest.approx(math.log(3.5 / 16))
    bigrams = re.findall("(?=([a-z]{2}))", "mypassword_77wordsx")
    assert row.pair_likelihood == pytest.approx(
        sum(map(scores.get, bigrams)) / len(bigrams)
    )


def test_dictionary_is_not_truncated(spark):
    words = spark.range(100_000, 160_000).selectExpr(
        "translate(id * 100000001, '0123456789', 'abcdefghij') AS text"
    )
    assert LanguageProfile.of(words).dictionary.count() == 60_000


def test_sql_forest_probabilities_match_mllib(spark):
    examples = spark.range(0, 600, 1, 2).selectExpr(
        "id % 17 AS a", "id % 31 / 7 AS b", "a + b + id % 5 > 12 AS high"
    )
    forest = Forest.fit(examples, ["a", "b"], "high", n_trees=7, max_depth=4, seed=1)
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        examples
    )
    classifier = RandomForestClassifier(
        numTrees=7, maxDepth=4, minInstancesPerNode=3, seed=1
    )
    scored = classifier.fit(
        assembled.selectExpr("features", "double(high) AS label")
    ).transform(assembled)
    sql_probs, mllib_probs = zip(
        *scored.select(forest.probability(), "probability").collect()
    )
    assert len(set(sql_probs)) > 10 and sql_probs == pytest.approx(
        [class_probs[1] for class_probs in mllib_probs]
    )


def test_training_requires_both_labels(spark):
    with pytest.raises(MissingInputError):
        SecretScanner.fit(make_df(spark, FINDINGS_SCHEMA, []), documents(spark, []))
