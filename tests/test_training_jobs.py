"""End-to-end tests of training, model persistence and forecasting against a brute-force reference."""

import csv
from datetime import date

import pytest
from barcast.plans.catalog import QUERIES
from barcast.sources.stored_table import read_output
from barcast.sources.tables import read_table
from tests.brute_force import errors, knn, predict, fit_scaled_pca, ridge, split
from tests.compare import group_by_series


def holdout_mse(model, train, test):
    return pytest.approx(
        errors(test.target, predict(model, train, test))["mse"], rel=1e-6
    )


def split_complete(bars):
    return split(bars[bars.complete])


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("end_to_end")


@pytest.fixture(scope="module")
def answers(spark, data_dir, output):
    return QUERIES["train_then_forecast"](spark, data_dir, str(output)).collect()


@pytest.fixture(scope="module")
def summary(spark, output, answers):
    return read_output(spark, f"{output}/training/summary", "ticker")


@pytest.fixture(scope="module")
def training_bars(expected):
    return group_by_series(expected["training_indicators"])


def test_summary_reports_status_and_metrics_for_every_ticker(
    summary, expected, training_bars
):
    rows = {row.ticker: row for row in summary.collect()}
    coverage = expected["series_coverage"].to_pylist()
    assert {(t, row.bar_count) for t, row in rows.items()} == {
        (row["ticker"], row["bar_count"]) for row in coverage
    }
    assert [
        rows[ticker][1:5] for ticker in ("NO_BARS", "FAULTY", "FLAT", "BRIEF", "BARELY")
    ] == [
        ("no_data", 0, None, None),
        ("rejected", 348, None, None),
        ("too_short", 70, 0, 0),
        ("too_short", 56, 4, 2),
        ("trained", 57, 5, 2),
    ]
    for ticker, row in rows.items():
        if row.status == "trained":
            train, test = split_complete(training_bars[ticker])
            explained_variance = fit_scaled_pca(train).explained
            assert (row.train_rows, row.test_rows, row.components) == (
                len(train),
                len(test),
                len(explained_variance),
            )
            assert row.explained_variance == pytest.approx(explained_variance.sum())
            assert (row.ridge_mse, row.knn_mse) == (
                holdout_mse(ridge, train, test),
                holdout_mse(knn, train, test),
            )
            assert row.best_mse <= min(row.ridge_mse, row.knn_mse)
        else:
            assert set(row[5:]) == {None}


def test_forecasts_use_reloaded_models(answers, summary, expected, training_bars):
    trained = {row.ticker for row in summary.filter("status = 'trained'").collect()}
    requests = {
        row["request_id"]: row for row in expected["request_status"].to_pylist()
    }
    request_bars = group_by_series(expected["request_indicators"], key="request_id")
    assert len(answers) == expected["request_validation"].num_rows
    assert {"ok", "invalid_request", "model_not_found", "insufficient_history"} <= {
        row.status for row in answers
    }
    for forecast in answers:
        request = requests.get(forecast.request_id)
        assert (forecast.status == "ok") == bool(
            request and forecast.ticker in trained and request["feature_rows"] >= 30
        )
        if forecast.status == "ok":
            train, _ = split_complete(training_bars[forecast.ticker])
            _, test = split_complete(request_bars[forecast.request_id])
            assert (forecast.model_count, forecast.feature_date) == (
                6,
                test.trade_date.max(),
            )
            assert forecast.ridge_mse == holdout_mse(ridge, train, test)
            assert forecast.knn_mse == holdout_mse(knn, train, test)
            assert forecast.best_mse <= min(forecast.ridge_mse, forecast.knn_mse)
        else:
            assert set(forecast[3:]) == {None}
