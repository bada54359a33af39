"""Tests for the learners against brute-force reference implementations and optimality conditions."""

import time
import tracemalloc
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from barcast.learners import support_vectors
from barcast.learners.bundle_format import model_to_arrow, load_models
from barcast.learners.neighbours import (
    find_exact_neighbours,
    find_approximate_neighbours,
)
from barcast.learners.trees import LEAF
from barcast.operators.training import LEARNERS, REDUCED_SVR, SVR_PARAMS
from tests import brute_force


def sample(num_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate points with many ties in the last feature, and noisy labels that depend on all features."""
    rng = np.random.default_rng(seed)
    points = np.column_stack(
        [rng.normal(size=(num_rows, 2)), rng.integers(3, size=num_rows)]
    )
    return points, 100 + 10 * np.sin(points[:, 0]) + points[:, 1] * points[
        :, 2
    ] + rng.normal(size=num_rows)


def find_best_split(
    points, labels, l2=0.0, min_rows=1
) -> tuple[float, np.ndarray | None]:
    """Return the gain and left-child mask of the best split, found by exhaustive search."""

    def node_score(node_labels):
        return node_labels.sum() ** 2 / (len(node_labels) + l2)

    left_masks = [values <= threshold for values in points.T for threshold in values]
    valid_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_rows
    ]
    gains = [
        node_score(labels[left]) + node_score(labels[~left]) - node_score(labels)
        for left in valid_masks
    ]
    return (max(gains), valid_masks[np.argmax(gains)]) if gains else (0.0, None)


@pytest.mark.parametrize(
    "booster",
    [
        replace(LEARNERS["boosted_depthwise"], trees=3),
        replace(LEARNERS["boosted_leafwise"], trees=3),
        replace(LEARNERS["boosted_leafwise"], trees=3, max_leaves=7, min_leaf_rows=4),
    ],
)
def test_boosting_matches_exhaustive_best_first_search(booster):
    points, labels = sample(110)
    predicted = np.full(len(labels), labels.mean())
    for _ in range(booster.trees):
        residuals, leaves = labels - predicted, [(0, np.arange(len(labels)))]
        while len(leaves) < booster.max_leaves:
            splits = [
                find_best_split(
                    points[rows], residuals[rows], booster.l2, booster.min_leaf_rows
                )
                for _, rows in leaves
            ]
            gains = [
                gain if depth < booster.max_depth else 0
                for (gain, _), (depth, _) in zip(splits, leaves)
            ]
            if max(gains) <= 0:
                break
            (depth, rows), (_, left) = (
                leaves.pop(np.argmax(gains)),
                splits[np.argmax(gains)],
            )
            leaves += [(depth + 1, rows[left]), (depth + 1, rows[~left])]
        for _, rows in leaves:
            predicted[rows] += (
                booster.learning_rate * residuals[rows].sum() / (len(rows) + booster.l2)
            )
    np.testing.assert_allclose(booster(points, labels).predict(points), predicted)


def test_leafwise_boosting_respects_leaf_and_bin_limits():
    points, labels = sample(5000)
    trees = replace(LEARNERS["boosted_leafwise"], trees=40, max_bins=16)(
        points, labels
    ).trees
    assert np.add.reduceat(trees.axis == LEAF, trees.roots).max() == 31
    assert len(set(trees.threshold[trees.axis == 0])) == 15
    unsplit_model = LEARNERS["boosted_leafwise"](points[:39], labels[:39])
    np.testing.assert_allclose(unsplit_model.predict(points), labels[:39].mean())


def test_forest_nodes_use_best_split_of_bootstrap_sample():
    points, labels = sample(40)
    forest = replace(LEARNERS["random_forest"], trees=4)
    trees = forest(points, labels).trees
    rng = np.random.default_rng(forest.seed)
    stack = [(root, rng.integers(40, size=40)) for root in trees.roots]
    while stack:
        node, rows = stack.pop()
        if trees.axis[node] == LEAF:
            assert set(labels[rows]) == {trees.value[node]}
        else:
            left = points[rows, trees.axis[node]] <= trees.threshold[node]
            actual_gain, best_gain = (
                find_best_split(features, labels[rows])[0]
                for features in (left[:, None], points[rows])
            )
            assert actual_gain == pytest.approx(best_gain, abs=1e-8)
            stack += [
                (trees.le_node[node], rows[left]),
                (trees.gt_node[node], rows[~left]),
            ]


def test_forest_split_search_avoids_copying_every_feature():
    points = np.random.default_rng(0).normal(size=(2000, 18))
    forest = replace(LEARNERS["random_forest"], trees=10)
    tracemalloc.start()
    forest(points, points[:, 0])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * forest.trees * points.nbytes


@pytest.mark.parametrize("price_level", [0.001, 1, 1000])
def test_svr_satisfies_kkt_conditions(price_level):
    points, labels = sample(200)
    labels = labels * price_level
    cost = SVR_PARAMS["cost"]
    epsilon = SVR_PARAMS["epsilon"]
    model = LEARNERS["svr"](points, labels)
    weights = (points[:, None] == model.points).all(axis=2) @ model.weights
    residuals = labels - model.predict(points)
    tolerance = 5 * SVR_PARAMS["tolerance"]
    assert model.gamma == pytest.approx(1 / (3 * points.var()))
    assert abs(weights.sum()) < tolerance and np.abs(weights).max() <= cost
    assert (np.abs(residuals[np.abs(weights) < cost]) <= epsilon + tolerance).all()
    assert ((residuals * np.sign(weights))[weights != 0] >= epsilon - tolerance).all()


def test_svr_fit_is_unchanged_when_kernel_matrix_exceeds_size_limit(monkeypatch):
    points, labels = sample(200)
    full_kernel_predictions = LEARNERS["svr"](points, labels).predict(points)
    monkeypatch.setattr(support_vectors, "MAX_KERNEL_VALUES", 5000)
    np.testing.assert_allclose(
        LEARNERS["svr"](points, labels).predict(points),
        full_kernel_predictions,
        atol=1e-3,
    )


def test_reduced_svr_has_fixed_size():
    points, labels = sample(600)
    points = np.hstack([points, sample(600, seed=1)[0]])
    reduced = REDUCED_SVR(points, labels)
    exact = LEARNERS["svr"](points, labels)
    assert len(reduced.weights) == 256 < len(exact.weights)
    assert (
        np.sqrt(np.mean((reduced.predict(points) - exact.predict(points)) ** 2))
        <= 0.1 + 0.2 * labels.std()
    )


def test_exact_neighbours_match_brute_force_and_break_ties_by_index():
    points = sample(500)[0].round()
    queries = sample(80, seed=1)[0].round()
    np.testing.assert_equal(
        find_exact_neighbours(points, queries, 20)[0],
        brute_force.find_nearest_neighbours(points, queries, 20),
    )


def test_approximate_search_is_faster_with_high_recall_on_long_series():
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(25_000, 8)), [20_000]
    )
    exact_start = time.process_time()
    exact = find_exact_neighbours(points, queries, 5)[0]
    exact_end = time.process_time()
    approximate = find_approximate_neighbours(points, queries, 5)[0]
    assert 3 * (time.process_time() - exact_end) < exact_end - exact_start
    assert (approximate[:, :, None] == exact[:, None]).any(axis=2).mean() >= 0.9


def test_svr_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(support_vectors, "HOPELESS_STAGES", 1)
    with pytest.raises(ArithmeticError):
        LEARNERS["svr"](*sample(200))


@pytest.mark.parametrize("name", ["boosted_depthwise", "random_forest"])
def test_tree_predictions_scale_exactly_when_squared_labels_overflow(name):
    points, labels = sample(60)
    scaled_predictions = LEARNERS[name](points, labels * 2.0**700).predict(points)
    np.testing.assert_equal(
        scaled_predictions, LEARNERS[name](points, labels).predict(points) * 2.0**700
    )


@pytest.mark.parametrize("name", LEARNERS)
def test_learners_handle_constant_labels_and_identical_points(name):
    points, labels = sample(50)
    np.testing.assert_allclose(
        LEARNERS[name](points, np.full(50, 0.3)).predict(points), 0.3
    )
    predicted = LEARNERS[name](np.zeros((5, 3)), labels[:5]).predict(points)
    assert labels[:5].min() <= predicted.min() and predicted.max() <= labels[:5].max()


@pytest.mark.parametrize("name", LEARNERS)
def test_serialization_round_trip_preserves_predictions(name):
    points, labels = sample(300)
    model = LEARNERS[name](points, labels)
    bundle = pa.table(
        {"pca": [{"components": [[0.0]] * 3}], name: model_to_arrow(model)}
    )
    np.testing.assert_equal(
        load_models(bundle)[name].predict(points + 0.1), model.predict(points + 0.1)
    )


def test_serialized_forest_uses_under_8_bytes_per_node():
    forest = LEARNERS["random_forest"](*sample(300))
    assert model_to_arrow(forest).nbytes < 8 * len(forest.trees.axis)


def test_boosting_derives_child_row_counts_from_parent_histogram():
    booster = replace(LEARNERS["boosted_depthwise"], trees=1)
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        booster(*sample(200))
    assert (
        sum(call.args[1] is None for call in bincount_spy.call_args_list)
        == booster.max_depth
    )


def test_svr_active_set_steps_match_newton_fit_at_under_half_the_solve_cost(
    monkeypatch,
):
    points, labels = sample(900)
    points = np.hstack([points, sample(900, seed=1)[0]])

    def fit_and_measure_cost():
        with patch.object(np.linalg, "solve", wraps=np.linalg.solve) as solve_spy:
            predicted = LEARNERS["svr"](points, labels).predict(points + 0.1)
        return predicted, sum(
            len(call.args[0]) ** 3 for call in solve_spy.call_args_list
        )

    predicted, solve_cost = fit_and_measure_cost()
    monkeypatch.setattr(support_vectors, "ZONE_STEPS_PER_STAGE", 0, raising=False)
    newton_predicted, newton_solve_cost = fit_and_measure_cost()
    np.testing.assert_allclose(predicted, newton_predicted, rtol=1e-11)
    assert 2 * solve_cost < newton_solve_cost


def test_low_rank_kernel_stays_exact_as_active_rows_change():
    rng = np.random.default_rng(0)
    factor = rng.normal(size=(20, 100))
    order = rng.permutation(100)
    kernel = support_vectors._low_rank_kernel(factor)
    matrix = factor.T @ factor
    for start, stop in [
        (0, 15),
        (2, 18),
        (0, 0),
        (1, 21),
        (0, 60),
        (3, 62),
        (5, 12),
        (4, 65),
        (50, 100),
    ]:
        rows = np.sort(order[start:stop])
        weights = np.zeros(100)
        weights[rows] = rng.normal(size=len(rows))
        rhs = (matrix @ weights + 0.5 * weights)[rows, None]
        np.testing.assert_allclose(
            kernel.multiply(weights), matrix @ weights, atol=1e-9
        )
        np.testing.assert_allclose(
            kernel.solve(rows, 0.5, rhs)[:, 0], weights[rows], atol=1e-9
        )


@pytest.mark.parametrize("name", ["boosted_depthwise", "boosted_leafwise"])
def test_grouped_boosting_matches_individual_fits(name):
    booster, (points, labels) = replace(LEARNERS[name], trees=10), sample(300)
    datasets = [
        (points, labels * 2.0**700),
        sample(5),
        (points, np.append(labels[1:], np.nan)),
        sample(2000, seed=1),
        (points[:, :2], labels),
        sample(39, seed=2),
    ]
    for (series_points, series_labels), model in zip(
        datasets, booster.fit_each(datasets), strict=True
    ):
        queries = series_points + 0.1
        np.testing.assert_equal(
            model.predict(queries),
            booster(series_points, series_labels).predict(queries),
        )


def test_tree_prediction_peak_memory_is_under_twice_output_size():
    trees = LEARNERS["boosted_leafwise"](*sample(200)).trees
    queries = sample(5000)[0]
    tracemalloc.start()
    values = trees.values(queries)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * values.nbytes
    assert trees.values(queries[:0]).shape == (len(trees.roots), 0)


def test_boosting_skips_empty_histogram_bins_at_deep_levels():
    booster, (points, labels) = replace(LEARNERS["boosted_depthwise"], trees=1), sample(
        300
    )
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        booster(points, labels)
    assert max(call.args[2] for call in bincount_spy.call_args_list) < 3 * points.size
