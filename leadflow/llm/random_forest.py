"""A random forest trained with Spark ML and evaluated as a plain SQL expression, so it can also score array elements."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.expressions import let, total
from leadflow.storage import pinned

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, low: int, high: int, vote: double>"
)

Node = dict[str, float]


@dataclass(frozen=True)
class RandomForest:
    """A flat list of tree ``nodes``, with each tree's root index in ``roots``. Leaf nodes point to themselves."""

    nodes: Sequence[Node]
    roots: Sequence[int]
    depth: int

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        num_trees: int = 31,
        max_depth: int = 10,
        seed: int = 0,
    ) -> RandomForest:
        """Train on a DataFrame of bounded size with a ``features`` array and a ``label`` of 0 or 1.

        Rows are sorted in a single partition first, so the model does not depend on the input partitioning.
        """
        sorted_df = training_df.repartition(1).sortWithinPartitions("features", "label")
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            pinned(sorted_df).select(
                array_to_vector("features").alias("features"), "label"
            )
        )
        lines = (line.strip() for line in model.toDebugString.splitlines())
        node_lines = (line for line in lines if line.startswith(("If", "Predict")))
        nodes: list[Node] = []
        return cls(
            nodes, [_parse_tree(node_lines, nodes) for _ in range(num_trees)], max_depth
        )

    def votes(self, features: Column) -> Column:
        """Return the fraction of trees that predict label 1 for the given feature array."""

        def average_votes(nodes: Column, feature_values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return nodes[
                    F.when(
                        feature_values[node["feature"]] <= node["threshold"],
                        node["low"],
                    ).otherwise(node["high"])
                ]

            def evaluate_tree(root: Column) -> Column:
                return F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), nodes[root], select_child
                )["vote"]

            return total(F.lit(list(self.roots)), evaluate_tree, "double") / len(
                self.roots
            )

        node_array = F.from_json(
            F.lit(json.dumps(self.nodes)), f"array<{_NODE_SCHEMA}>"
        )
        return let(
            node_array,
            lambda nodes: let(
                features, lambda feature_values: average_votes(nodes, feature_values)
            ),
        )


def _parse_tree(node_lines: Iterator[str], nodes: list[Node]) -> int:
    """Parse the next tree from Spark's preorder debug output, append it to ``nodes`` and return its root index."""
    node_idx, line = len(nodes), next(node_lines)
    nodes.append(
        {"feature": 0, "threshold": 0.0, "low": node_idx, "high": node_idx, "vote": 0.0}
    )
    if split := _SPLIT_PATTERN.fullmatch(line):
        nodes[node_idx].update(feature=int(split[1]), threshold=float(split[2]))
        nodes[node_idx].update(
            low=_parse_tree(node_lines, nodes), high=_parse_tree(node_lines, nodes)
        )
    else:
        nodes[node_idx].update(vote=float(line.removeprefix("Predict: ")))
    return node_idx
