"""Tests that grouped gradient boosting matches fitting each series individually."""

from dataclasses import asdict

import pytest

from barcast.learners.boosting import GradientBoosting
from barcast.operators.experiments import compute_learning_curves
from barcast.operators.features import feature_rows
from barcast.operators.preprocessing import prepare_training
from barcast.operators.training import (
    LEARNERS,
    fit_bundles,
    explode_holdout,
    holdout_predictions,
)
from tests import market
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def training(spark):
    closes_by_ticker = {
        f"T{seed}": market.random_walk(50 + 9 * seed, seed=seed) for seed in range(20)
    }
    bars_df = market.make_df(
        spark,
        "daily_bars",
        [bar for series in closes_by_ticker.items() for bar in market.bars(*series)],
    )
    return prepare_training(feature_rows(bars_df, "split"))


def force_grouped_fit(booster: GradientBoosting) -> GradientBoosting:
    class GroupedOnlyBooster(GradientBoosting):
        def __call__(self, points, labels):
            raise AssertionError("A series was left out of the groups.")

    return GroupedOnlyBooster(**asdict(booster))


def test_grouped_learning_curves_match_individual_fits(training):
    booster = LEARNERS["boosted_depthwise"]
    grouped_df, individual_df = (
        compute_learning_curves(training, learner)
        for learner in (force_grouped_fit(booster), booster.__call__)
    )
    assert_same_rows(grouped_df, individual_df, tolerance=0)


def test_grouped_bundles_and_holdouts_match_individual_fits(training, small_batches):
    boosters = {
        name: learner
        for name, learner in LEARNERS.items()
        if isinstance(learner, GradientBoosting)
    }
    grouped_learners = LEARNERS | {
        name: force_grouped_fit(booster) for name, booster in boosters.items()
    }
    individual_learners = LEARNERS | {
        name: booster.__call__ for name, booster in boosters.items()
    }
    expected = holdout_predictions(training, individual_learners).toArrow()
    assert len(expected["ticker"].unique()) == 19
    assert_same_rows(
        holdout_predictions(training, grouped_learners), expected, tolerance=0
    )
    assert_same_rows(
        explode_holdout(fit_bundles(training, grouped_learners), ["ticker"]),
        expected,
        tolerance=0,
    )
