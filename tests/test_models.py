"""Tests for the training queries, using brute-force fits on DuckDB-derived features or holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barcast.operators.features import feature_rows
from barcast.operators.preprocessing import prepare_training
from barcast.operators.training import holdout_predictions
from barcast.schemas import MODELS
from tests import market
from tests.brute_force import errors, knn, predict, ridge, split
from tests.compare import assert_same_rows, group_by_series

MODEL_QUERIES = {
    model: f"{model}_regression" if model in ("knn", "svr", "ridge") else model
    for model in MODELS
}


def assert_rows_close(actual: pa.Table, expected_rows: list[dict]) -> None:
    assert_same_rows(
        actual,
        pa.Table.from_pylist(expected_rows).select(actual.column_names),
        tolerance=1e-6,
    )


def test_reduced_svr_approximates_exact_fit(result):
    exact = group_by_series(result("svr_regression"))
    test_within_tolerance = []
    for ticker, rows in group_by_series(result("approximate_svr")).items():
        is_train = rows.split == "train"
        train_rmse = (
            errors(rows.predicted[is_train], exact[ticker].predicted[is_train])["mse"]
            ** 0.5
        )
        assert train_rmse <= 0.1 + 0.2 * rows.actual[is_train].std(ddof=0)
        test_rmse = (
            errors(rows.predicted[~is_train], exact[ticker].predicted[~is_train])["mse"]
            ** 0.5
        )
        test_within_tolerance.append(
            test_rmse <= 0.1 + 0.5 * rows.actual[is_train].std(ddof=0)
        )
    assert np.mean(test_within_tolerance) >= 0.5


def test_fit_is_independent_of_test_rows_and_other_tickers(spark):
    closes = market.random_walk(200, seed=30)
    variants = {
        "PLAIN": closes,
        "OTHER_ENDING": [*closes[:190], *np.multiply(closes[190:], 3)],
        "OVERFLOWS_IN_TEST": [*closes[:190], 1e200, *closes[191:]],
        "OVERFLOWS_IN_TRAIN": [*closes[:100], 1e200, *closes[101:]],
    }
    bars_df = market.make_df(
        spark,
        "daily_bars",
        [bar for variant in variants.items() for bar in market.bars(*variant)],
    )
    predictions = group_by_series(
        holdout_predictions(prepare_training(feature_rows(bars_df, "split"))).toArrow()
    )
    assert predictions.keys() == variants.keys()
    assert np.isfinite(predictions.pop("OVERFLOWS_IN_TRAIN")[list(MODELS)]).all(
        axis=None
    )
    for rows in predictions.values():
        assert rows[list(MODELS)][:20].equals(predictions["PLAIN"][list(MODELS)][:20])
