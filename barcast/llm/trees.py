"""Decision trees and random forests trained with MLlib and flattened for inference in SQL expressions or NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, get, lit, when, xxhash64

from barcast.llm.frames import literal_array
from barcast.session import new_run_folder

MAX_BINS = 128


class Forest(NamedTuple):
    """Flat node arrays for all trees. A row goes left if its `feature` is <= `threshold`; leaves point to themselves."""

    roots: list[int]
    depth: int
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    positive: list[float]

    def chance(self, features: Column) -> Column:
        """Predict the probability of label 1, averaged over all trees, for a column of feature arrays."""
        feature, left, right = (
            literal_array(values, "int")
            for values in (self.feature, self.left, self.right)
        )
        threshold, positive = (
            literal_array(values, "double")
            for values in (self.threshold, self.positive)
        )

        def descend(node: Column, _: Column) -> Column:
            goes_left = get(features, get(feature, node)) <= get(threshold, node)
            return when(goes_left, get(left, node)).otherwise(get(right, node))

        def add_tree_probability(acc: Column, root: Column) -> Column:
            return acc + get(
                positive, aggregate(array_repeat(lit(0), self.depth), root, descend)
            )

        return aggregate(
            literal_array(self.roots, "int"), lit(0.0), add_tree_probability
        ) / len(self.roots)

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, averaged over all trees, for each row of a feature matrix."""
        feature, threshold, left, right, positive = map(np.array, self[2:])
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, feature[nodes], axis=1) <= threshold[nodes]
            )
            nodes = np.where(goes_left, left[nodes], right[nodes])
        return positive[nodes].mean(axis=1)


def fit_forest(
    labelled: DataFrame,
    feature_names: Sequence[str],
    num_trees: int,
    max_depth: int,
    max_rows: int,
) -> Forest:
    """Fit a forest to predict the boolean `label`, sampling the `max_rows` complete rows with the smallest hashes.

    A single tree trains on all sampled rows and features. With multiple trees, each trains on a bootstrap sample and
    considers the square root of the number of features at every node.
    """
    training_df = labelled.select(
        *(col(name).cast("double") for name in (*feature_names, "label"))
    ).dropna()
    training_df = training_df.orderBy(xxhash64(*training_df.columns)).limit(max_rows)
    if training_df.isEmpty():
        raise ValueError("There are no labelled rows to learn from.")
    estimator = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        bootstrap=num_trees > 1,
        seed=0,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_names), outputCol="features").transform(
            training_df
        )
    )
    # MLlib exposes tree nodes only through the saved model.
    path = new_run_folder(labelled.sparkSession, "forest")
    model.save(path)
    nodes = sorted(
        labelled.sparkSession.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    return Forest(
        roots=[node_index[tree_id, 0] for tree_id in range(num_trees)],
        depth=max_depth,
        feature=[max(node.split.featureIndex, 0) for node in nodes],
        threshold=[float(sum(node.split.leftCategoriesOrThreshold)) for node in nodes],
        left=[
            node_index.get((node.treeID, node.leftChild), i)
            for i, node in enumerate(nodes)
        ],
        right=[
            node_index.get((node.treeID, node.rightChild), i)
            for i, node in enumerate(nodes)
        ],
        positive=[
            sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)
            for node in nodes
        ],
    )
