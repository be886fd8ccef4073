"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_SEED = 7
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Stores each tree as SQL text over the fields of a struct named ``x``, so the model can be saved and reviewed."""

    trees: tuple[str, ...]

    def scores(self, features_column: str) -> Column:
        """Score each feature struct in an array column as the positive-class probability averaged over all trees."""
        return expr(
            f"transform({features_column}, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def train_forest(examples: DataFrame, num_trees: int, max_depth: int) -> Forest:
    """Train a forest to predict a boolean ``label`` from a struct of numeric ``features``.

    Regression on 0/1 labels chooses the same splits as Gini impurity, and its leaves hold probabilities instead of votes.
    """
    feature_names = examples.schema["features"].dataType.names
    training_df = examples.select("features.*", col("label").cast("double"))
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=_SEED
    )
    model = regressor.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_df
        )
    )
    return Forest(
        tuple(
            _subtree_to_sql(
                _TREE_NODE_PATTERN.finditer(tree.toDebugString), feature_names
            )
            for tree in model.trees
        )
    )


def _subtree_to_sql(nodes: Iterator[re.Match], feature_names: Sequence[str]) -> str:
    feature_idx, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return f"{prediction}D"
    return f"if(x.{feature_names[int(feature_idx)]} <= {threshold}D, {_subtree_to_sql(nodes, feature_names)}, {_subtree_to_sql(nodes, feature_names)})"
