"""Train random forests with Spark ML and compile them to plain SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """An internal node: rows with ``feature <= threshold`` follow the ``low`` branch."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


# A leaf is represented by its predicted class, 0 or 1.
Tree = Split | int


def fit_forest(
    examples: DataFrame, n_trees: int, max_depth: int, min_leaf: int = 1
) -> list[Tree]:
    """Fit a random forest on a bounded sample, predicting the 0/1 ``label`` from all other columns.

    Rows are sorted in a single partition so that training is deterministic.
    """
    features = [name for name in examples.columns if name != "label"]
    sorted_examples = examples.repartition(1).sortWithinPartitions(*examples.columns)
    vectors = sorted_examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=64,
        seed=0,
    )
    nodes = _NODE_PATTERN.finditer(classifier.fit(vectors).toDebugString)
    return [_parse_tree(nodes, features) for _ in range(n_trees)]


def tree_to_sql(tree: Tree, struct: str) -> str:
    """Build a SQL expression for the tree's prediction, using fields of ``struct`` as features."""
    if not isinstance(tree, Split):
        return str(tree)
    condition = f"{struct}.{tree.feature} <= {tree.threshold!r}D"
    return f"IF({condition}, {tree_to_sql(tree.low, struct)}, {tree_to_sql(tree.high, struct)})"


def _parse_tree(nodes: Iterator[re.Match], features: list[str]) -> Tree:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return int(float(prediction))
    low = _parse_tree(nodes, features)
    high = _parse_tree(nodes, features)
    return Split(features[int(feature_index)], float(threshold), low, high)
