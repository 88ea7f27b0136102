"""Detect credentials in text: broad regexes generate candidates, and a random forest filters out false positives.

The forest is trained on labelled findings. Its features cover a candidate's length, character transitions, dictionary
coverage, document path and surrounding words. The scan uses only Spark SQL functions and shuffles only candidates,
never full texts.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.corpus import text_or_empty
from reelwright.llm.forest import Forest
from reelwright.llm.secret_candidates import CONTEXT_CHARS, find_candidates
from reelwright.llm.secret_features import (
    FEATURES,
    LanguageProfile,
    learn_evidence,
    with_features,
)
from reelwright.llm.shared_storage import store
from reelwright.operators.ranking import among_first

_TRAINING_TASKS = 8


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest, with the ``language`` profile and ``evidence`` weights used to compute its features."""

    forest: Forest
    language: LanguageProfile
    evidence: list[float]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        corpus: DataFrame,
        max_findings: int = 100_000,
        n_trees: int = 40,
        max_depth: int = 8,
        seed: int = 42,
    ) -> Self:
        """Train a scanner to predict ``is_secret`` from a finding's ``candidate``, ``before``, ``after`` and ``path``.

        Uses a deterministic sample of at most ``max_findings`` rows. One half fits the evidence weights and the other
        trains the forest, so the forest learns how well those weights generalize to unseen findings.
        Findings are deduplicated, those missing a candidate or label are dropped, and other nulls are treated as
        empty strings. The dictionary and letter bigrams are learned from the entire ``text`` column of ``corpus``.
        """
        valid_findings = findings.filter(
            "length(candidate) > 0 AND is_secret IS NOT NULL"
        ).select(
            "candidate",
            F.right(text_or_empty("before"), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(text_or_empty("after"), F.lit(CONTEXT_CHARS)).alias("after"),
            text_or_empty("path").alias("path"),
            F.col("is_secret").cast("boolean"),
        )
        hashed = store(
            valid_findings.distinct().withColumn("draw", F.xxhash64(F.lit(seed), "*"))
        )
        sample = store(
            hashed.filter(among_first(hashed, ["draw"], max_findings, hashed.count()))
        )
        language = LanguageProfile.of(corpus)
        evidence = learn_evidence(sample.filter("draw % 2 = 0"))
        examples = store(
            with_features(sample.filter("draw % 2 != 0"), language, evidence)
        )
        # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
        training_df = examples.repartition(
            _TRAINING_TASKS, "draw"
        ).sortWithinPartitions("draw")
        return cls(
            Forest.fit(training_df, FEATURES, "is_secret", n_trees, max_depth, seed),
            language,
            evidence,
        )

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the predicted ``probability`` and a ``reported`` flag to ``findings``, which must not contain nulls."""
        featurized = store(with_features(findings, self.language, self.evidence))
        scored = featurized.withColumn("probability", self.forest.probability())
        return scored.drop(*FEATURES).withColumn(
            "reported", F.col("probability") >= threshold
        )

    def scan(
        self, docs: DataFrame, path_column: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Scan full texts, returning ``doc_id``, ``start``, ``length``, ``probability``, ``is_secret`` per candidate.

        ``start`` is a 1-based character position, as in ``substring``. The candidate value is omitted so the report
        is safe to share. Null or empty texts and empty input produce no rows, and a null path is treated as empty.
        Rows with the same id, text and path are reported once. Each text needs a few times its size in memory.
        """
        scored = self.judge(store(find_candidates(docs, path_column)), threshold)
        length_expr = "length(candidate) AS length"
        is_secret_expr = "reported AS is_secret"
        return scored.selectExpr(
            "doc_id", "start", length_expr, "probability", is_secret_expr
        )
