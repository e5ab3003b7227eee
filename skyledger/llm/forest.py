"""A random forest trained with MLlib and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

# Fraction of features considered at each split. MLlib stops growing a branch if none of them gives any gain.
FEATURE_SUBSET_STRATEGY = "0.6"

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")

# A leaf is its predicted class. A split is (feature, threshold, left, right), where values <= threshold go left.
Tree = int | tuple[str, float, "Tree", "Tree"]


def _parse_tree(lines: Iterator[str], feature_cols: list[str]) -> Tree:
    """Parse a tree from its MLlib debug string, the only public API that exposes the nodes."""
    line = next(lines)
    if not (split := _SPLIT_PATTERN.search(line)):
        return int(float(line.rpartition(" ")[2]))
    left = _parse_tree(lines, feature_cols)
    next(lines)
    right = _parse_tree(lines, feature_cols)
    return (
        left
        if left == right
        else (feature_cols[int(split[1])], float(split[2]), left, right)
    )


def _tree_to_sql(tree: Tree, struct_col: str) -> str:
    if isinstance(tree, int):
        return str(tree)
    feature, threshold, left, right = tree
    return f"if({struct_col}.{feature} <= {threshold!r}D, {_tree_to_sql(left, struct_col)}, {_tree_to_sql(right, struct_col)})"


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees that predict 0 or 1, stored as JSON-serializable values."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str,
        num_trees: int,
        max_depth: int,
        seed: int = 0,
    ) -> "Forest":
        """Train on a 0/1 label, using all other columns as features. Features must be numeric and non-null."""
        feature_cols = examples.drop(label_col).columns
        assembled = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples)
        classifier = RandomForestClassifier(
            labelCol=label_col, numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.setFeatureSubsetStrategy(FEATURE_SUBSET_STRATEGY).fit(
            assembled
        )
        return cls(
            [
                _parse_tree(iter(tree.toDebugString.splitlines()[1:]), feature_cols)
                for tree in model.trees
            ]
        )

    def share_sql(self, struct_col: str) -> str:
        """Build SQL for the fraction of trees that predict 1, reading the features from ``struct_col``."""
        return f"({' + '.join(_tree_to_sql(tree, struct_col) for tree in self.trees)}) / {len(self.trees)}D"
