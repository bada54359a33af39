"""Exact and approximate nearest-neighbour search, using a k-d tree to prune the search space."""

from typing import NamedTuple

import numpy as np

NEIGHBOURS = 5
LEAF_SIZE = 32
QUERIES_PER_BLOCK = 64
MIN_BEAM_WIDTH = 8
CENTRE_WEIGHT = 0.05


class KnnModel(NamedTuple):
    """Predicts the mean target of the five nearest neighbours."""

    points: np.ndarray
    targets: np.ndarray

    def predict(self, queries: np.ndarray) -> np.ndarray:
        return self.nearest_targets(queries, NEIGHBOURS).mean(axis=1)

    def nearest_targets(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the targets of each query's `k` neighbours, nearest first, with NaN where the distance overflows."""
        indices, distances = find_exact_neighbours(self.points, queries, k)
        return np.where(np.isfinite(distances), self.targets[indices], np.nan)


class _Tree(NamedTuple):
    """A k-d tree. `low` and `high` hold the nodes' bounding box corners per depth; node i has children 2i and 2i + 1.

    `members` holds the row indices of each leaf, padded with a sentinel index one past the last row, whose
    `coordinates` are infinite.
    """

    low: list[np.ndarray]
    high: list[np.ndarray]
    members: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "_Tree":
        """Build the tree level by level, splitting each node at the median of its widest axis until all fit a leaf."""
        indices = np.arange(len(points))
        offsets = np.array([0, len(points)])
        low = []
        high = []
        while True:
            low.append(np.minimum.reduceat(points[indices], offsets[:-1]))
            high.append(np.maximum.reduceat(points[indices], offsets[:-1]))
            is_member = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
            members = np.full(is_member.shape, len(points))
            members[is_member] = indices
            padded = np.vstack([points, np.full(points.shape[1], np.inf)])
            if is_member.shape[1] <= LEAF_SIZE:
                return cls(low, high, members, padded[members])
            order = padded[
                members, (high[-1] - low[-1]).argmax(axis=1)[:, None]
            ].argsort(axis=1)
            indices = np.take_along_axis(members, order, axis=1)[is_member]
            offsets = np.sort(
                np.concatenate([offsets, (offsets[:-1] + offsets[1:]) // 2])
            )


def find_exact_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `k` nearest points, breaking ties by lowest index.

    Each query visits leaves nearest first and stops at one whose bounding box is farther than its k-th neighbour.
    """
    tree = _Tree.of(points)
    lower_bounds = np.column_stack(
        [
            _squared_norms(queries - queries.clip(*box))
            for box in zip(tree.low[-1], tree.high[-1])
        ]
    )
    shape = (len(queries), min(k, len(points)))
    indices = np.full(shape, len(points))
    sq_dists = np.full(shape, np.inf)
    active = np.arange(len(queries))
    for next_leaves in lower_bounds.argsort(axis=1, kind="stable").T:
        active = active[
            lower_bounds[active, next_leaves[active]] <= sq_dists[active, -1]
        ]
        if not active.size:
            break
        leaves = next_leaves[active]
        candidates = np.hstack([indices[active], tree.members[leaves]])
        distances = np.hstack(
            [
                sq_dists[active],
                _squared_norms(tree.coordinates[leaves] - queries[active, None]),
            ]
        )
        indices[active], sq_dists[active] = _select_top_k(
            candidates, distances, shape[1]
        )
    return indices.clip(max=len(points) - 1), np.sqrt(sq_dists)


def find_approximate_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int, beam_factor: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate `find_exact_neighbours` with a beam search that keeps only the best-scoring nodes at each depth.

    Query cost is logarithmic in the number of points. Distances are exact, but a neighbour may be missed. To keep
    recall above 90%, the beam width doubles with every two dimensions; `beam_factor` scales that width.
    """
    tree, k = _Tree.of(points), min(k, len(points))
    beam_width = max(
        round(beam_factor * max(2 ** (points.shape[1] / 2 + 1), MIN_BEAM_WIDTH)),
        -(-k // (LEAF_SIZE // 2)),
    )
    blocks = np.array_split(queries, len(queries) // QUERIES_PER_BLOCK + 1)
    indices, sq_dists = (
        np.vstack(parts)
        for parts in zip(
            *(_beam_search(tree, block, k, beam_width) for block in blocks)
        )
    )
    return indices.clip(max=len(points) - 1), np.sqrt(sq_dists)


def _beam_search(
    tree: _Tree, queries: np.ndarray, k: int, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    nodes = np.zeros((len(queries), 1), np.intp)
    for low, high in zip(tree.low[1:], tree.high[1:]):
        nodes = np.hstack([2 * nodes, 2 * nodes + 1])
        if nodes.shape[1] > beam_width:
            # Bounding box corners are empty in high dimensions, so also score the distance to the box centre.
            to_centre = np.abs(
                ((low + high) / 2).take(nodes, axis=0) - queries[:, None]
            )
            to_box = np.maximum(to_centre - ((high - low) / 2).take(nodes, axis=0), 0)
            scores = _squared_norms(to_box) + CENTRE_WEIGHT * _squared_norms(to_centre)
            nodes = np.take_along_axis(
                nodes, scores.argpartition(beam_width, axis=1)[:, :beam_width], axis=1
            )
    n_candidates = nodes.shape[1] * tree.members.shape[1]
    sq_dists = _squared_norms(tree.coordinates[nodes] - queries[:, None, None]).reshape(
        len(queries), n_candidates
    )
    top_k = sq_dists.argpartition(k - 1, axis=1)[:, :k]
    indices = np.take_along_axis(
        tree.members[nodes].reshape(len(queries), n_candidates), top_k, axis=1
    )
    return _select_top_k(indices, np.take_along_axis(sq_dists, top_k, axis=1), k)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _select_top_k(
    indices: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_k = np.lexsort((indices, distances))[:, :k]
    return np.take_along_axis(indices, top_k, 1), np.take_along_axis(
        distances, top_k, 1
    )
