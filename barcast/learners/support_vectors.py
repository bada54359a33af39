"""Epsilon-insensitive support vector regression with an RBF kernel, either exact or low-rank approximated."""

import bisect
from collections.abc import Callable
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

# A fit takes a few dozen stages. Hitting this limit indicates a bug, so raise rather than hang or return a bad fit.
HOPELESS_STAGES = 10_000
NEWTON_STEPS_PER_STAGE = 50
ZONE_STEPS_PER_STAGE = 16

# Warm-start the active set with a few steps on a low-rank kernel approximation. A poor start only affects run time.
WARM_START_RANK = 64
WARM_START_STEPS = 6

# Maximum number of kernel values in memory at once (128 MB): the full matrix for 16 years of daily bars.
MAX_KERNEL_VALUES = 4096**2


class KernelModel(NamedTuple):
    """Predicts the intercept plus a weighted sum of kernel values at `points`."""

    intercept: float
    gamma: float
    points: np.ndarray
    weights: np.ndarray

    def predict(self, queries: np.ndarray) -> np.ndarray:
        blocks = np.array_split(
            queries, len(queries) * len(self.points) // MAX_KERNEL_VALUES + 1
        )
        sums = [
            rbf_kernel(block, self.points, self.gamma) @ self.weights
            for block in blocks
        ]
        return self.intercept + np.concatenate(sums)


def rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    """Compute exp(-gamma * squared distance) between each left point (rows) and each right point (columns)."""
    exponent = _augment_points(left, gamma)[0] @ _augment_points(right, gamma)[1]
    return np.exp(exponent, out=exponent)


def _augment_points(points: np.ndarray, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the points as rows and as columns, augmented so that their dot products are -gamma * squared distance."""
    norms = -gamma * (points * points).sum(axis=1)
    ones = np.ones(len(points))
    return np.column_stack([2 * gamma * points, norms, ones]), np.array(
        [*points.T, ones, norms]
    )


def _default_gamma(points: np.ndarray) -> float:
    return 1 / (points.shape[1] * points.var()) if points.var() > 0 else 1.0


def _solve_shifted(symmetric: np.ndarray, shift: float, rhs: np.ndarray) -> np.ndarray:
    symmetric.flat[:: len(symmetric) + 1] += shift
    return np.linalg.solve(symmetric.T, rhs)


class _KernelOperator(NamedTuple):
    """A kernel matrix K: `multiply(w)` is K w, and `solve(rows, shift, b)` solves (K[rows, rows] + shift I) x = b."""

    multiply: Callable
    solve: Callable


def _exact_kernel(points: np.ndarray, gamma: float) -> _KernelOperator:
    """Build an operator for the exact kernel matrix, computed in row blocks with the most recent block cached."""
    block_size = max(1, MAX_KERNEL_VALUES // len(points))
    block_starts = range(0, len(points), block_size)

    @lru_cache(maxsize=1)
    def get_block(start: int) -> np.ndarray:
        return rbf_kernel(points[start : start + block_size], points, gamma)

    def multiply(weights):
        support = weights.nonzero()[0]
        if len(block_starts) == 1 and 4 * len(support) < len(weights):
            return weights[support] @ get_block(0)[support]
        return np.concatenate([get_block(start) @ weights for start in block_starts])

    def solve(rows, shift, rhs):
        submatrix = np.empty((len(rows), len(rows)))
        for start in block_starts:
            in_block = slice(*rows.searchsorted([start, start + block_size]))
            get_block(start)[rows[in_block] - start].take(
                rows, axis=1, out=submatrix[in_block], mode="wrap"
            )
        return _solve_shifted(submatrix, shift, rhs)

    return _KernelOperator(multiply, solve)


def _low_rank_kernel(factor: np.ndarray) -> _KernelOperator:
    """Build an operator for `factor.T @ factor` whose linear systems are no larger than its rank (Woodbury, 1950).

    Few rows change between consecutive solves, so the Gram matrices are updated incrementally.
    """
    factor = np.ascontiguousarray(factor.T)
    cached_rows, row_gram = np.array([-1]), np.zeros((1, 1))
    row_counts, rank_gram = np.zeros(len(factor)), np.zeros((factor.shape[1],) * 2)

    def multiply(weights):
        support = (
            weights.nonzero()[0]
            if 4 * np.count_nonzero(weights) < len(weights)
            else slice(None)
        )
        return factor @ (weights[support] @ factor[support])

    def solve(rows, shift, rhs):
        nonlocal cached_rows, row_gram, row_counts, rank_gram
        if not len(rows):
            return rhs
        subfactor = factor[rows]
        if len(rows) <= len(rank_gram):
            idx = cached_rows.searchsorted(rows).clip(max=len(cached_rows) - 1)
            is_new, cached_rows, row_gram = (
                cached_rows[idx] != rows,
                rows,
                row_gram[idx].take(idx, axis=1),
            )
            row_gram[is_new] = row_gram.T[is_new] = subfactor[is_new] @ subfactor.T
            return _solve_shifted(row_gram.copy(), shift, rhs)
        delta = np.bincount(rows, minlength=len(factor)) - row_counts
        changed, row_counts = delta.nonzero()[0], row_counts + delta
        if 3 * len(changed) < len(rows):
            rank_gram += (factor[changed].T * delta[changed]) @ factor[changed]
        else:
            rank_gram = subfactor.T @ subfactor
        return (
            rhs - subfactor @ _solve_shifted(rank_gram.copy(), shift, subfactor.T @ rhs)
        ) / shift

    return _KernelOperator(multiply, solve)


def _pivoted_cholesky(
    points: np.ndarray, gamma: float, landmarks: int
) -> tuple[np.ndarray, list[int]]:
    """Return a pivoted Cholesky factor and its pivots, chosen by largest residual (Fine and Scheinberg, 2001)."""
    factor = np.zeros((landmarks, len(points)))
    residual_diag = np.ones(len(points))
    pivots = []
    as_rows, as_columns = _augment_points(points, gamma)
    while (
        len(pivots) < landmarks
        and residual_diag[pivot := residual_diag.argmax()] > 1e-10
    ):
        rank = len(pivots)
        column = (
            np.exp(as_rows[pivot] @ as_columns) - factor[:rank, pivot] @ factor[:rank]
        )
        factor[rank] = column / np.sqrt(residual_diag[pivot])
        residual_diag -= factor[rank] ** 2
        pivots.append(pivot)
    return factor[: len(pivots)], pivots


def _smoothed_loss_gradient(
    errors: np.ndarray, corners: np.ndarray, cost: float
) -> np.ndarray:
    """Return the smoothed loss gradient: 0 inside the epsilon tube, ramping to +/-`cost` between the `corners`."""
    return np.interp(errors, corners, [-cost, 0, 0, cost])


def _exact_line_search(
    errors, delta, corners, cost, norm_slope: float, norm_curvature: float
) -> float:
    """Find the step along the prediction change `delta` that minimises the piecewise quadratic objective."""

    def slope(step: float) -> float:
        return (
            norm_slope
            + step * norm_curvature
            - _smoothed_loss_gradient(errors - step * delta, corners, cost) @ delta
        )

    if not slope(0) < 0 < slope(1):
        return 1.0
    crossings = (errors[delta != 0] - corners[:, None]) / delta[delta != 0]
    steps = np.concatenate(
        [[0], np.sort(crossings[(0 < crossings) & (crossings < 1)]), [1]]
    )
    upper = bisect.bisect(steps, 0, key=slope)
    bracket = steps[upper - 1 : upper + 1]
    return np.interp(0, [slope(step) for step in bracket], bracket)


def _refine_active_set(
    kernel: _KernelOperator, zones, steps, labels, corners, cost, smoothing
) -> tuple[np.ndarray, tuple | None]:
    """Refine each row's zone with a primal-dual active set method (Hintermueller, Ito and Kunisch, 2002).

    A row's zone is the number of loss breakpoints (`corners`) that its error exceeds. Zones 1 and 3 are the boundaries
    of the epsilon tube, where weights are free; all other zones fix the weight. Each step solves for the free weights
    and moves rows one zone towards their error. Returns the zones and, once no row moves, the optimal
    (weights, K weights, intercept), otherwise None.
    """
    zone_weights, (fixed, fixed_fit) = np.array([-cost, 0, 0, 0, cost]), np.zeros(
        (2, len(labels))
    )
    for _ in range(steps):
        free = (zones & 1).nonzero()[0]
        weights = zone_weights[zones]
        if not len(free):
            break
        fixed_fit = fixed_fit + kernel.multiply(weights - fixed)
        fixed = weights
        rhs = np.ones((len(free), 2))
        free_weights = np.zeros(len(labels))
        rhs[:, 0] = (labels - fixed_fit - corners[2] * (zones - 2))[free]
        x_rhs, x_ones = kernel.solve(free, smoothing, rhs).T
        intercept = (fixed.sum() + x_rhs.sum()) / x_ones.sum()
        free_weights[free] = x_rhs - intercept * x_ones
        fitted = fixed_fit + kernel.multiply(free_weights)
        moves = np.sign(corners.searchsorted(labels - fitted - intercept) - zones)
        if not moves.any():
            return zones, (fixed + free_weights, fitted, intercept)
        zones = zones + moves
    return zones, None


def _solve_dual(
    kernel: _KernelOperator, factor: np.ndarray, labels, cost, epsilon, tolerance
) -> tuple[float, np.ndarray]:
    """Solve for the intercept and one weight per row with a semismooth Newton augmented Lagrangian method.

    Each stage smooths the loss less than the previous one. Its unique optimum is usually found by active set steps,
    warm-started from earlier stages or initially from a low-rank `factor` of the kernel. Newton steps, which are slower
    but always converge, are the fallback. Stops once every row is within `tolerance` of optimality.
    """
    multiply, solve = kernel
    weights, duals, fitted = np.zeros((3, len(labels)))
    # No prediction can be this far from the median, so clipping labels to this bound leaves the gradient unchanged.
    bound = 2 * (len(labels) * cost + epsilon) + 1
    centred = (labels - np.median(labels)).clip(-bound, bound)
    intercept = 0.0
    smoothing = (centred.std() / 20 + tolerance) / cost
    zones = np.where(centred > 0, 3, 1)
    for stage in range(HOPELESS_STAGES):
        corners = np.array(
            [-epsilon - smoothing * cost, -epsilon, epsilon, epsilon + smoothing * cost]
        )
        shifted = centred + smoothing * duals
        refine_zones = partial(
            _refine_active_set,
            labels=shifted,
            corners=corners,
            cost=cost,
            smoothing=smoothing,
        )
        if stage == 0:
            zones, _ = refine_zones(
                _low_rank_kernel(factor[:WARM_START_RANK]), zones, WARM_START_STEPS
            )
        _, optimum = refine_zones(kernel, zones, ZONE_STEPS_PER_STAGE)
        weights, fitted, intercept = optimum or (weights, fitted, intercept)
        errors = shifted - fitted - intercept
        # Deriving weights from the errors amplifies round-off. One full Newton step removes it in the final stage.
        refine = (
            optimum is not None
            and smoothing * np.abs(weights - duals).max() < tolerance
        )
        for _ in range(NEWTON_STEPS_PER_STAGE):
            target = _smoothed_loss_gradient(errors, corners, cost)
            if (
                not refine
                and np.abs(target - weights).sum() + abs(target.sum()) < tolerance
            ):
                break
            free = np.flatnonzero((target != 0) & (np.abs(target) < cost))
            delta = target - weights
            free_residual, delta[free] = delta[free], 0
            rhs = np.column_stack(
                [smoothing * free_residual - multiply(delta)[free], np.ones(len(free))]
            )
            x_rhs, x_ones = solve(free, smoothing, rhs).T
            d_bias = (weights.sum() + delta.sum() + x_rhs.sum()) / (
                x_ones.sum() if len(free) else 1 / smoothing
            )
            delta[free] = x_rhs - d_bias * x_ones

            d_fit = multiply(delta)
            step = (
                1.0
                if refine
                else _exact_line_search(
                    errors, d_fit + d_bias, corners, cost, fitted @ delta, d_fit @ delta
                )
            )
            weights = weights + step * delta
            fitted = fitted + step * d_fit
            intercept = intercept + step * d_bias
            errors = errors - step * (d_fit + d_bias)
            refine = False

        previous = duals
        duals = _smoothed_loss_gradient(errors, corners, cost)
        violations = (
            smoothing * np.abs(duals - previous).max(),
            np.abs(duals - weights).sum(),
            abs(duals.sum()),
        )
        if max(violations) < tolerance:
            weights = duals
            break
        smoothing = max(smoothing / 2, tolerance / cost)
        extrapolated = duals + (duals - previous) / 2
        zones = 2 + np.sign(duals).astype(int) * (extrapolated * duals > 0) * (
            1 + (np.abs(extrapolated) >= cost)
        )
    else:
        raise ArithmeticError("A support vector fit did not reach its tolerance.")

    # Every intercept between the two middle breakpoints of the loss is optimal; the median is their midpoint.
    residuals = labels - multiply(weights)
    return np.median([residuals - epsilon, residuals + epsilon]), weights


def fit_exact(points, labels, *, cost, epsilon, tolerance) -> KernelModel:
    """Fit a model using the exact kernel matrix."""
    gamma = _default_gamma(points)
    factor, _ = _pivoted_cholesky(points, gamma, WARM_START_RANK)
    intercept, weights = _solve_dual(
        _exact_kernel(points, gamma), factor, labels, cost, epsilon, tolerance
    )
    return KernelModel(intercept, gamma, points[weights != 0], weights[weights != 0])


def fit_reduced(points, labels, *, cost, epsilon, tolerance, landmarks) -> KernelModel:
    """Fit a low-rank model on at most `landmarks` of the points, in time and memory linear in the row count."""
    gamma = _default_gamma(points)
    factor, pivots = _pivoted_cholesky(points, gamma, landmarks)
    intercept, weights = _solve_dual(
        _low_rank_kernel(factor), factor, labels, cost, epsilon, tolerance
    )
    return KernelModel(
        intercept,
        gamma,
        points[pivots],
        np.linalg.solve(factor[:, pivots], factor @ weights),
    )
