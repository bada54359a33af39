"""Tests for request validation, statuses and response formatting."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from barcast.operators.requests import (
    build_default_requests,
    validate_forecast_requests,
)
from barcast.schemas import MODELS
from tests import market


@pytest.fixture(scope="module")
def universe(spark):
    return spark.sql("SELECT 'A' AS ticker")


@pytest.fixture(scope="module")
def answers(expected):
    """Return the expected answers keyed by request ID, each with its backtest metrics in `MODELS` order."""
    by_id = {
        row["request_id"]: row | {"results": {}}
        for row in expected["answer_forecast_requests"].to_pylist()
    }
    for row in sorted(
        expected["request_backtest"].to_pylist(),
        key=lambda row: MODELS.index(row["model"]),
    ):
        by_id[row["request_id"]]["results"][row["model"]] = {
            "MSE": row["mse"],
            "R2": row["r2"],
        }
    return by_id


def test_validation_errors_are_collected_in_order(spark, universe):
    cases = {
        ("\u00a0A\n", "2024-1-1", "2024-12-31"): [],
        (None, "2024-01-01", "2024-01-31"): ["missing_ticker"],
        ("a", "2024-01-01", "2024-01-30"): ["unsupported_ticker", "range_too_short"],
        ("A", "2025-06-01", "2025-06-01"): [
            "start_not_before_end",
            "end_in_future",
            "range_too_short",
        ],
        ("A", "2024-02-30", "2025-01-01"): ["bad_date_format"],
        ("\u200bA", "2024-01-01T00", "2024-06-01"): [
            "unsupported_ticker",
            "bad_date_format",
        ],
    }
    rows = [
        market.make_request(*fields, received_at=datetime(2024, 12, 31))
        for fields in cases
    ]
    validated_df = validate_forecast_requests(
        market.make_df(spark, "forecast_requests", rows * 2), universe
    )
    assert [row.errors for row in validated_df.orderBy("request_id").collect()] == list(
        cases.values()
    )


def test_default_date_range_handles_leap_day(universe):
    for today, start in (
        (date(2024, 2, 29), date(2023, 3, 1)),
        (date(2025, 2, 28), date(2024, 2, 28)),
    ):
        assert build_default_requests(universe, today).select(
            "start_date", "end_date"
        ).collect() == [(start, today)]


def test_ok_status_requires_80_bars_and_a_model(result):
    statuses = {
        (row["ticker"], row["bar_count"]): row["status"]
        for row in result("request_status").to_pylist()
    }
    assert statuses["RISING", 80] == "ok"
    assert statuses["ALMOST", 79] == "insufficient_history"
    assert statuses["NO_BARS", 0] == "no_data"
    assert statuses["007", 100] == "model_not_found"


def test_each_request_has_one_json_response(result, answers):
    responses = result("forecast_responses_json").to_pylist()
    assert sorted(response["request_id"] for response in responses) == sorted(answers)
    for response in responses:
        answer = answers[response["request_id"]]
        assert response["response_code"] == {"ok": 200, "model_not_found": 404}.get(
            answer["status"], 400
        )
        assert response["model_count"] == len(answer["results"])
        success_body = {
            "success": True,
            "results": {
                model: pytest.approx(metrics)
                for model, metrics in answer["results"].items()
            },
            **{
                name: pytest.approx(answer[name])
                for name in ("next_day_prediction", "current_price")
            },
        }
        error_body = {"error": ". ".join(answer["errors"]) or answer["status"]}
        assert json.loads(response["body"]) == (
            success_body if answer["status"] == "ok" else error_body
        )


def test_report_formats_each_successful_forecast(result, answers):
    def format_number(
        template: str, value: float | None, default: str | None = None
    ) -> str | None:
        return default if value is None else template.format(value)

    reports = result("forecast_report").to_pylist()
    assert len(reports) == sum(answer["status"] == "ok" for answer in answers.values())
    for report in reports:
        answer = answers[report["request_id"]]
        metric_lines = [
            f"{model} {metrics['MSE']:.4f} {format_number('{:z.4f}', metrics['R2'], 'n/a')}"
            for model, metrics in answer["results"].items()
        ]
        assert report == {
            "request_id": answer["request_id"],
            "ticker_label": answer["ticker"].upper(),
            "date_text": answer["feature_date"].isoformat(),
            "current_text": format_number("${:z.2f}", answer["current_price"]),
            "predicted_text": format_number("${:z.2f}", answer["next_day_prediction"]),
            "change_text": format_number("{:z.2f}%", answer["change_pct"]),
            "direction": answer["direction"],
            "metrics_text": "\n".join(metric_lines),
        }
