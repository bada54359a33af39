"""Brute-force reference implementations of the models, fitted on one series at a time."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from barcast.schemas import FEATURES


class ScaledPca(NamedTuple):
    means: np.ndarray
    scales: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def scores(self, df: pd.DataFrame) -> np.ndarray:
        return (
            (df[list(FEATURES)].to_numpy() - self.means)
            / self.scales
            @ self.components.T
        )


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    test_size = -(-len(df) // 5)
    return df.iloc[:-test_size], df.iloc[-test_size:]


def fit_scaled_pca(train: pd.DataFrame) -> ScaledPca:
    features = train[list(FEATURES)].to_numpy()
    means = features.mean(axis=0)
    stds = features.std(axis=0)
    scales = np.where(stds <= 1e-12 * np.abs(means), 1, stds)
    _, singular_values, axes = np.linalg.svd(
        (features - means) / scales, full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    num_components = np.argmax(variance_ratios.cumsum() > 0.95) + 1
    components = [
        axis * np.sign(axis[np.abs(axis).round(9).argmax()])
        for axis in axes[:num_components]
    ]
    return ScaledPca(
        means, scales, np.array(components), variance_ratios[:num_components]
    )


def ridge(
    points: np.ndarray, labels, queries: np.ndarray, alpha: float = 1.0
) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(points)), points])
    penalty = alpha * np.diag([0] + [1] * points.shape[1])
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ np.asarray(labels)
    )
    return weights[0] + queries @ weights[1:]


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, count: int = 5
) -> np.ndarray:
    return np.array(
        [
            ((points - query) ** 2).sum(axis=1).argsort(kind="stable")[:count]
            for query in queries
        ]
    )


def knn(points: np.ndarray, labels, queries: np.ndarray, count: int = 5) -> np.ndarray:
    return np.asarray(labels)[find_nearest_neighbours(points, queries, count)].mean(
        axis=1
    )


def predict(model, train: pd.DataFrame, test: pd.DataFrame, *hyperparams) -> np.ndarray:
    """Fit the preprocessing and then `ridge` or `knn` on the training set, and predict on the test set."""
    pca = fit_scaled_pca(train)
    return model(pca.scores(train), train.target, pca.scores(test), *hyperparams)


def errors(actual, predicted) -> dict:
    actual = np.asarray(actual)
    mse = ((actual - np.asarray(predicted)) ** 2).mean()
    return {"mse": mse, "r2": 1 - mse / actual.var() if np.ptp(actual) else None}


def predict_tree(nodes: dict, scores: np.ndarray) -> float:
    """Predict one sample with a decision tree stored as one list per node field."""
    node_id = 0
    while nodes["leaf"][node_id] is None:
        node_id = nodes[
            (
                "le_node"
                if scores[nodes["axis"][node_id]] <= nodes["threshold"][node_id]
                else "gt_node"
            )
        ][node_id]
    return nodes["leaf"][node_id]
