"""A random forest classifier trained with MLlib and scored with plain SQL expressions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelwright.errors import MissingInputError
from reelwright.functions.columns import literal
from reelwright.runtime.scratch import scratch_path


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are SQL expressions mapping feature columns to a positive-class probability."""

    trees: list[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        n_trees: int,
        max_depth: int,
        seed: int,
    ) -> Self:
        """Train on non-null numeric ``feature_cols`` and a boolean ``label_col``. Both classes must be present."""
        if train_df.select(label_col).distinct().count() < 2:
            raise MissingInputError(
                f"training needs examples with and without {label_col}"
            )
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
        )
        model_path = scratch_path(train_df.sparkSession, "forest")
        classifier.fit(
            assembled_df.select(
                "features", F.col(label_col).cast("double").alias("label")
            )
        ).save(model_path)

        trees = defaultdict(dict)
        for tree_id, node in (
            train_df.sparkSession.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData")
            .collect()
        ):
            trees[tree_id][node.id] = node
        return cls(
            [_tree_to_sql(trees[tree_id], 0, feature_cols) for tree_id in sorted(trees)]
        )

    def probability(self) -> Column:
        """Return the mean probability across trees. Summing in a lambda also avoids JVM codegen size limits."""
        tree_probs = F.array(*map(F.expr, self.trees))
        return F.aggregate(tree_probs, F.lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, feature_cols: Sequence[str]
) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return literal(node.impurityStats[1] / (sum(node.impurityStats) or 1.0))
    left, right = (
        _tree_to_sql(nodes, child, feature_cols)
        for child in (node.leftChild, node.rightChild)
    )
    (threshold,) = node.split.leftCategoriesOrThreshold
    return f"if({feature_cols[node.split.featureIndex]} <= {literal(threshold)}, {left}, {right})"
