"""Gradient boosting on squared error (Friedman, 2001), with histogram-based split finding (Ke et al., 2017)."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barcast.learners.trees import (
    LEAF,
    BoostedTreesModel,
    Trees,
    compute_label_scale,
    threshold_between,
)

# A split must reduce the squared error by more than this fraction, to avoid fitting rounding noise.
MIN_GAIN_SHARE = 1e-12

# Adding these two values in order rounds a cumulative sum to exactly 0, which resets it between histograms.
CUMSUM_RESET = np.array([[1], [-1]]) * 2.0**200 * (1 + 1j)


class _Histograms(NamedTuple):
    """Sparse histograms per node and feature. Empty bins are omitted, so small nodes are cheap for any bin count.

    `slots` holds each row's entry index per feature. Each entry counts the rows in one of the `cells`, which are bin
    IDs numbered across all features. Each histogram starts with two sentinel entries, given by a column of `openings`.
    """

    slots: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    openings: np.ndarray

    @classmethod
    def of(
        cls, slots: np.ndarray, cells: np.ndarray, openings: np.ndarray, n_copies: int
    ) -> "_Histograms":
        """Build histograms from the rows' slots in `n_copies` copies of one layout, dropping unused entries."""
        counts = np.bincount(slots.ravel(), None, n_copies * len(cells))
        openings = (
            openings[:, None] + len(cells) * np.arange(n_copies)[:, None]
        ).reshape(2, -1)
        in_use = counts > 0
        in_use[openings] = True
        used_idx = in_use.nonzero()[0]
        new_idx = np.empty_like(counts)
        new_idx[used_idx] = np.arange(len(used_idx))
        lookups = (
            (new_idx, slots),
            (counts, used_idx),
            (cells, used_idx),
            (new_idx, openings),
        )
        return cls(*(values.take(indices, mode="wrap") for values, indices in lookups))

    def children(self, goes_right: np.ndarray) -> "_Histograms":
        """Build the next level's histograms: all left children, then all right children."""
        return self.of(
            self.slots + goes_right * len(self.cells), self.cells, self.openings, 2
        )

    def left_sums(self, slot_residuals: np.ndarray) -> np.ndarray:
        """Return cumulative residuals (real part) and row counts (imaginary part) per entry, computed in one pass."""
        sums = np.empty(len(self.cells), complex)
        sums.real, sums.imag = (
            np.bincount(self.slots.ravel(), slot_residuals, len(sums)),
            self.counts,
        )
        sums[self.openings] = CUMSUM_RESET
        return sums.cumsum(out=sums)


@dataclass(frozen=True)
class GradientBoosting:
    """Starts from the mean label and fits each tree to the residuals. Leaf values are scaled by the learning rate.

    During training, each tree is stored as a full binary heap: node i has children 2i + 1 and 2i + 2.
    """

    trees: int
    learning_rate: float
    max_depth: int
    max_leaves: int
    max_bins: int
    min_leaf_rows: int
    l2: float

    def __call__(self, points: np.ndarray, labels: np.ndarray) -> BoostedTreesModel:
        return self.fit_each([(points, labels)])[0]

    def fit_each(
        self, datasets: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> list[BoostedTreesModel]:
        """Fit an independent model per (points, labels) pair, batching datasets with the same number of features."""
        models = {}
        for n_features in {points.shape[1] for points, _ in datasets}:
            batch = {
                i: dataset
                for i, dataset in enumerate(datasets)
                if dataset[0].shape[1] == n_features
            }
            models.update(zip(batch, self._fit_side_by_side(*zip(*batch.values()))))
        return [models[i] for i in range(len(datasets))]

    def _fit_side_by_side(
        self, points: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> list[BoostedTreesModel]:
        (bins, edges), (residuals, scales) = zip(*map(self._bin, points)), zip(
            *map(_initial_residuals, labels)
        )
        sizes = np.array([len(y) for y in labels])
        stride = len(CUMSUM_RESET) + self.max_bins
        openings = np.arange(len(CUMSUM_RESET))[:, None] + stride * np.arange(
            len(bins[0])
        )
        cells = np.arange(len(bins[0]) * stride)
        slots = (
            np.hstack(bins)
            + openings[-1, :, None]
            + 1
            + len(cells) * np.arange(len(sizes)).repeat(sizes)
        )
        roots = _Histograms.of(slots, cells, openings, len(sizes))
        residuals = np.concatenate(residuals)
        rounds = []
        for _ in range(self.trees):
            *heaps, predictions = self._grow(residuals, roots, sizes)
            residuals = residuals - predictions
            rounds.append(heaps)
        heaps = (np.stack(field, axis=1) for field in zip(*rounds))
        return [
            BoostedTreesModel(
                model_labels.mean(),
                _flatten_heaps(axis, model_edges[axis, split_bin], value * scale),
            )
            for model_labels, model_edges, scale, axis, split_bin, value in zip(
                labels, edges, scales, *heaps
            )
        ]

    def _bin(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin each feature by quantile, returning every row's bin index and the upper bin edges."""
        edges = np.full((points.shape[1], min(self.max_bins, len(points))), np.inf)
        for axis, values in enumerate(np.sort(points.T)):
            quantile = np.searchsorted(values, values) * self.max_bins // len(values)
            bin_ends = np.flatnonzero(np.diff(quantile))
            edges[axis, : len(bin_ends)] = threshold_between(
                values[bin_ends], values[bin_ends + 1]
            )
        return (
            np.array([np.searchsorted(*pair) for pair in zip(edges, points.T)]),
            edges,
        )

    def _grow(
        self, residuals: np.ndarray, histograms: _Histograms, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree per root. Return each node's split axis, last left bin and value, and each row's prediction."""
        n_roots = len(sizes)
        n_rows = len(residuals)
        heap_size = 2 ** (self.max_depth + 1) - 1
        (axis, split_bin), (value, gain) = np.full(
            (2, n_roots * heap_size), LEAF
        ), np.zeros((2, n_roots * heap_size))
        nodes = heap_size * np.arange(n_roots)
        node_idx = np.arange(n_roots).repeat(sizes)
        row_idx = np.arange(n_rows)
        min_gains = (
            MIN_GAIN_SHARE
            * np.add.reduceat(residuals * residuals, sizes.cumsum() - sizes)
        ).repeat(heap_size)
        slot_residuals = np.concatenate([residuals] * len(histograms.slots))
        for depth in range(self.max_depth + 1):
            totals = np.bincount(node_idx, residuals, len(nodes))
            divisors = np.maximum(sizes, 1)
            value[nodes] = totals / (divisors + self.l2)
            if depth == self.max_depth or sizes.max() < 2 * self.min_leaf_rows:
                break
            entries, left_sizes, gain[nodes] = self._best_cuts(
                histograms, slot_residuals, totals, divisors
            )
            is_split = gain[nodes] > min_gains[nodes]
            axes, bins = np.divmod(
                histograms.cells[entries], len(CUMSUM_RESET) + self.max_bins
            )
            axis[nodes], split_bin[nodes] = np.where(
                is_split, (axes, bins - len(CUMSUM_RESET)), LEAF
            )

            # Put a leaf's split past the last entry, so all its rows go to the left child and keep their value.
            entries = np.where(is_split, entries, len(histograms.cells))
            left_sizes = np.where(is_split, left_sizes, sizes)
            goes_right = histograms.slots.take(
                (axes * n_rows).take(node_idx) + row_idx
            ) > entries.take(node_idx)
            node_idx += goes_right * len(nodes)
            left_nodes = nodes + nodes % heap_size + 1
            nodes = np.concatenate([left_nodes, left_nodes + 1])
            sizes = np.concatenate([left_sizes, sizes - left_sizes])
            if depth + 1 < self.max_depth:
                histograms = histograms.children(goes_right)

        axis, split_bin, value, gain = (
            field.reshape(n_roots, heap_size)
            for field in (axis, split_bin, value, gain)
        )
        for root in np.flatnonzero((axis != LEAF).sum(axis=1) >= self.max_leaves):
            self._keep_best_leaves(axis[root], value[root], gain[root])
        value *= self.learning_rate
        return axis, split_bin, value, value.take(nodes).take(node_idx)

    def _best_cuts(
        self,
        histograms: _Histograms,
        slot_residuals: np.ndarray,
        totals: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split as its last left entry, left row count and gain. Ties go to the first split."""
        left_sums = histograms.left_sums(slot_residuals)
        starts = histograms.openings[0, :: len(histograms.slots)]
        lengths = np.concatenate([starts[1:], [len(left_sums)]]) - starts
        weights = sizes + 2.0 * self.l2
        min_weight = self.min_leaf_rows + self.l2
        means = totals / weights
        min_weight_products = min_weight * np.maximum(weights - min_weight, min_weight)
        left_weights = left_sums.imag + self.l2
        weight_products = weights.repeat(lengths)
        weight_products -= left_weights
        weight_products *= left_weights
        np.copyto(
            weight_products,
            np.inf,
            where=weight_products < min_weight_products.repeat(lengths),
        )
        left_weights *= means.repeat(lengths)
        scores = np.subtract(left_sums.real, left_weights, out=left_weights)
        scores *= scores
        scores /= weight_products
        best_scores = np.maximum.reduceat(scores, starts)
        best_idx = (scores == best_scores.repeat(lengths)).nonzero()[0]
        entries = best_idx[best_idx.searchsorted(starts)]
        return (
            entries,
            left_sums.imag[entries],
            best_scores * weights + totals * (means - totals / (sizes + self.l2)),
        )

    def _keep_best_leaves(
        self, axis: np.ndarray, value: np.ndarray, gain: np.ndarray
    ) -> None:
        """Prune a tree in place to `max_leaves`, matching leaf-wise growth that splits the highest-gain leaf first."""
        split_nodes, candidates = set(), [(-gain[0], 0)]
        while len(split_nodes) < self.max_leaves - 1:
            node = heapq.heappop(candidates)[1]
            split_nodes.add(node)
            for child in (2 * node + 1, 2 * node + 2):
                if axis[child] != LEAF:
                    heapq.heappush(candidates, (-gain[child], child))
        for node in range(len(axis) // 2):
            if node not in split_nodes:
                axis[node], value[2 * node + 1 : 2 * node + 3] = LEAF, [value[node]] * 2


def _initial_residuals(labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the scaled residuals from the mean label, and their scale.

    If any residual is non-finite, return zeros and a NaN scale to avoid corrupting sums shared across the batch.
    """
    scale = compute_label_scale(labels)
    residuals = (labels - labels.mean()) / scale
    return (
        (residuals, scale)
        if np.isfinite(residuals).all()
        else (np.zeros(len(labels)), np.nan)
    )


def _flatten_heaps(axis: np.ndarray, threshold: np.ndarray, value: np.ndarray) -> Trees:
    """Flatten trees stored as heaps, one per row, dropping the unreachable nodes below their leaves."""
    nodes = np.arange(axis.shape[1])
    reachable = (nodes == 0) | (axis[:, (nodes - 1) // 2] != LEAF)
    flat_idx = reachable.cumsum().reshape(axis.shape) - 1
    le_node, gt_node = (
        flat_idx.take(2 * nodes + side, axis=1, mode="clip") for side in (1, 2)
    )
    return Trees(
        flat_idx[:, 0],
        *(field[reachable] for field in (axis, threshold, le_node, gt_node, value))
    )
