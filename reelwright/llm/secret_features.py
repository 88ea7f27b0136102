"""Feature extraction for the secret scanner in Spark SQL functions. Word lists are learned rather than hard-coded.

The dictionary and letter bigram probabilities come from a corpus. Labelled findings provide the *weight of evidence*
of each word in a candidate, its context or its path: how much more likely the word is for secrets than non-secrets.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.llm.corpus import text_or_empty
from reelwright.llm.shared_storage import store
from reelwright.operators.partitioning import reshuffle_for_skew_join

# Shorter words occur by chance in random strings. Letter runs are split at 63 characters to fit in a bitmask.
_SHORTEST_WORD, _LONGEST_RUN = 4, 63
# Feature hashing on (role, word) keeps the evidence vector at this size regardless of the training data.
_HASH_BUCKETS = 1 << 16
# Smoothing pseudocount: shrinks weights toward zero as if adding this many findings at the overall class ratio.
_PRIOR_FINDINGS = 8


def _count(pattern: str) -> str:
    return f"regexp_count(candidate, {literal(pattern)})"


def _extract_words(text_expr: str) -> str:
    camel_case_split = f"regexp_replace({text_expr}, '(?<=[a-z])(?=[A-Z])', ' ')"
    return f"regexp_extract_all(lower({camel_case_split}), '[a-z]{{2,}}', 0)"


_ROLES = {
    "nearest": f"slice(reverse({_extract_words('before')}), 1, 1)",
    "name": f"slice(reverse({_extract_words('before')}), 1, 3)",
    "nearby": _extract_words("before || ' ' || after"),
    "path": _extract_words("path"),
    "own": f"filter({_extract_words('candidate')}, word -> length(word) >= {_SHORTEST_WORD})",
}
_LEXICAL_FEATURES = {
    "n_chars": "length(candidate)",
    "transitions": f"{_count('[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+')} / length(candidate)",
    "case_transitions": f"{_count('[a-z][A-Z]')} / length(candidate)",
    "digit_transitions": f"{_count('[0-9][a-zA-Z]')} / length(candidate)",
    "self_transitions": f"{_count(r'(.)(?=\1)')} / length(candidate)",
    "is_assigned": f"int(before RLIKE {literal(r'''[=:]\s*["']?$''')})",
}
_EVIDENCE_FEATURES = {
    f"{role}_{agg}": (role, agg) for role, agg in product(_ROLES, ("min", "max"))
}
FEATURES = [
    *_LEXICAL_FEATURES,
    "pair_likelihood",
    "dictionary_coverage",
    *_EVIDENCE_FEATURES,
]


@dataclass(frozen=True)
class LanguageProfile:
    """A corpus's materialized ``word`` dictionary and conditional letter bigram log probabilities, 'aa' to 'zz'."""

    dictionary: DataFrame
    pair_scores: list[float]

    @classmethod
    def of(cls, corpus: DataFrame) -> Self:
        pattern = rf"(?<![\p{{L}}0-9])[A-Za-z]{{{_SHORTEST_WORD},}}+(?![\p{{L}}0-9])"
        words = corpus.select(
            F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)).alias(
                "word"
            )
        )
        word_counts = store(words.groupBy(F.lower("word").alias("word")).count())
        bigrams = word_counts.selectExpr(
            "count", f"explode({_letter_bigrams('word')}) AS pair"
        )
        bigram_counts = Counter(dict(bigrams.groupBy("pair").sum("count").collect()))
        smoothed_counts = [
            [bigram_counts[first + second] + 0.5 for second in ascii_lowercase]
            for first in ascii_lowercase
        ]
        return cls(
            word_counts.select("word"),
            [math.log(count / sum(row)) for row in smoothed_counts for count in row],
        )


def learn_evidence(findings: DataFrame) -> list[float]:
    """Return each hash bucket's weight: the log odds of ``is_secret`` in its findings minus the overall log odds."""
    n_secret, n_total = findings.selectExpr(
        "count_if(is_secret) + 1", "count(*) + 2"
    ).first()
    base_rate = n_secret / n_total
    evidence = [0.0] * _HASH_BUCKETS
    bucket_expr = f"explode(array_distinct(concat({', '.join(map(_hash_to_buckets, _ROLES))}))) AS slot"
    counts = (
        findings.selectExpr("is_secret", bucket_expr)
        .groupBy("slot")
        .agg(F.count_if("is_secret"), F.count("*"))
    )
    for bucket, secrets, total in counts.collect():
        odds_ratio = (secrets / base_rate + _PRIOR_FINDINGS) / (
            (total - secrets) / (1 - base_rate) + _PRIOR_FINDINGS
        )
        evidence[bucket] = round(math.log(odds_ratio), 3)
    return evidence


def with_features(
    findings: DataFrame, language: LanguageProfile, evidence: list[float]
) -> DataFrame:
    """Add the ``FEATURES`` columns to ``findings``, which must not contain nulls."""
    digest = F.xxhash64("candidate").alias("_candidate")
    coverage = _count_covered_letters(
        findings.select("candidate").distinct().select(digest, "candidate"),
        language.dictionary,
    )
    bigram_index = (
        "26 * (ascii(pair) - ascii('a')) + ascii(right(pair, 1)) - ascii('a')"
    )
    bigram_indices = (
        f"transform({_letter_bigrams('candidate')}, pair -> {bigram_index})"
    )
    role_buckets = f"array({', '.join(map(_hash_to_buckets, _ROLES))})"
    scored = (
        findings.select("*", digest)
        .join(reshuffle_for_skew_join(coverage), "_candidate", "left")
        .withColumns(
            {
                "_pairs": F.transform(
                    F.expr(bigram_indices),
                    lambda idx: _constant_array(language.pair_scores)[idx],
                ),
                "_roles": F.transform(
                    F.expr(role_buckets),
                    lambda buckets: F.transform(
                        buckets, lambda idx: _constant_array(evidence)[idx]
                    ),
                ),
            }
        )
    )
    features = to_aliased_columns(
        **_LEXICAL_FEATURES,
        pair_likelihood="aggregate(_pairs, 0D, (total, score) -> total + score) / greatest(1, size(_pairs))",
        dictionary_coverage="nvl(_covered, 0) / length(candidate)",
        **{
            name: f"nvl(array_{agg}(_roles[{list(_ROLES).index(role)}]), 0)"
            for name, (role, agg) in _EVIDENCE_FEATURES.items()
        },
    )
    return scored.select(*findings.columns, *features)


def _count_covered_letters(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the letters in each distinct candidate that are covered by a dictionary word."""
    letter_runs = f"regexp_extract_all(lower(candidate), '[a-z]{{{_SHORTEST_WORD},{_LONGEST_RUN}}}', 0)"
    substrings = (
        candidates.selectExpr(
            "_candidate", f"posexplode({letter_runs}) AS (run_no, run)"
        )
        .selectExpr(
            "*", f"explode(sequence(0, length(run) - {_SHORTEST_WORD})) AS skip"
        )
        .selectExpr(
            "*", f"explode(sequence({_SHORTEST_WORD}, length(run) - skip)) AS size"
        )
        .withColumn("word", F.expr("substring(run, skip + 1, size)"))
    )
    return (
        substrings.join(dictionary, "word", "left_semi")
        .groupBy("_candidate", "run_no")
        .agg(
            *to_aliased_columns(
                letters="bit_count(bit_or(shiftleft(~shiftleft(-1L, size), skip)))"
            )
        )
        .groupBy("_candidate")
        .agg(F.sum("letters").alias("_covered"))
    )


def _hash_to_buckets(role: str) -> str:
    return f"transform({_ROLES[role]}, word -> int(pmod(xxhash64('{role}', word), {_HASH_BUCKETS})))"


def _letter_bigrams(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), '(?=([a-z]{{2}}))', 1)"


def _constant_array(values: list[float]) -> Column:
    """Build an array from one string that Spark constant-folds, avoiding a literal expression per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")
