"""Regression trees stored as flat arrays, and the boosted and random forest models built on them."""

from typing import NamedTuple

import numpy as np

LEAF = -1

# Trees are evaluated in batches: roughly this many traversals fit in the CPU cache.
TRAVERSALS_PER_BATCH = 12_000


class Trees(NamedTuple):
    """The nodes of several trees. Each tree's nodes are contiguous, starting at its entry in `roots`."""

    roots: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    le_node: np.ndarray
    gt_node: np.ndarray
    value: np.ndarray

    def values(self, points: np.ndarray) -> np.ndarray:
        """Return the prediction of each tree (rows) for each point (columns)."""
        is_leaf = self.axis == LEAF
        # Leaves point to themselves, so finished traversals only need to be removed once they are the majority.
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), (self.gt_node, self.le_node)
        ).T.ravel()
        axis = self.axis.clip(min=0).astype(np.intp)
        flat_points = points.ravel()
        batch_size = max(1, TRAVERSALS_PER_BATCH // max(1, len(points)))
        preds = np.empty((len(self.roots), len(points)))
        for start in range(0, len(self.roots), batch_size):
            roots = self.roots[start : start + batch_size]
            node = leaves = roots.astype(np.intp).repeat(len(points))
            active, row_offset = np.arange(len(node)), np.tile(
                np.arange(len(points)) * points.shape[1], len(roots)
            )
            while active.size:
                at_leaf = is_leaf.take(node)
                if 2 * np.count_nonzero(at_leaf) > len(node):
                    leaves[active], remaining = node, np.flatnonzero(~at_leaf)
                    active, node, row_offset = (
                        array.take(remaining) for array in (active, node, row_offset)
                    )
                goes_left = flat_points.take(
                    row_offset + axis.take(node)
                ) <= self.threshold.take(node)
                node = children.take(node + node + goes_left)
            preds[start : start + batch_size] = self.value.take(leaves).reshape(
                len(roots), len(points)
            )
        return preds


class BoostedTreesModel(NamedTuple):
    """Predicts the intercept plus the sum of its trees."""

    intercept: float
    trees: Trees

    def predict(self, points: np.ndarray) -> np.ndarray:
        return self.intercept + self.trees.values(points).sum(axis=0)


class RandomForestModel(NamedTuple):
    """Predicts the mean of its trees."""

    trees: Trees

    def predict(self, points: np.ndarray) -> np.ndarray:
        values = self.trees.values(points)
        # Floating-point rounding can put the mean of equal values just outside their range.
        return values.mean(axis=0).clip(values.min(axis=0), values.max(axis=0))


def compute_label_scale(labels: np.ndarray) -> float:
    """Return a power of two near the largest absolute label. Scaling by it is exact and keeps squared errors finite."""
    return float(np.ldexp(0.5, np.frexp(np.abs(labels).max())[1]))


def threshold_between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint, kept strictly below `upper` even when the two values are adjacent doubles."""
    return np.minimum((lower + upper) / 2, np.nextafter(upper, -np.inf))
