"""Tests on synthetic series and bundles with hand-computed expected results."""

from datetime import date, datetime

import numpy as np
import pytest

from barcast.plans.catalog import QUERIES
from barcast.schemas import MODELS
from tests import market

ONLY_RIDGE = dict.fromkeys(MODELS[:-1])


def make_ridge_bundle(
    ticker: str, offset: float, saved_at: datetime = datetime(2024, 12, 1), **changes
) -> dict:
    """Build a ridge-only bundle that predicts the current close plus `offset`."""
    return market.make_bundle(
        ticker,
        saved_at,
        **ONLY_RIDGE,
        ridge={"intercept": offset, "weights": [1.0]},
        **changes,
    )


def test_price_jumps_detects_bad_ticks_at_any_position_and_ignores_reversions(
    spark, tmp_path
):
    def make_closes(
        tick_factors: dict, shift_start: int = 60, shift_factor: float = 0.5
    ) -> list:
        closes = [
            (100 + n % 2) * (shift_factor if n >= shift_start else 1) for n in range(60)
        ]
        return [
            (
                close
                if n not in tick_factors
                else tick_factors[n] and close * tick_factors[n]
            )
            for n, close in enumerate(closes)
        ]

    cases = {
        "EARLY": (make_closes({1: 10, 10: 10}), {1: "reverted", 10: "reverted"}),
        "AFTER_NULL": (make_closes({39: None}, 40), {40: "lasting"}),
        "TWICE": (
            make_closes({30: 10, 40: 10, 42: 10}),
            {30: "reverted", 40: "reverted", 42: "reverted"},
        ),
        "DOWN": (make_closes({30: 0.1}), {30: "reverted"}),
        "ZERO": (make_closes({30: 0.0}), {30: "reverted"}),
        "THREE_DAYS": (make_closes({30: 5, 31: 5, 32: 5}), {30: "reverted"}),
        "UP_THEN_DOWN": (
            make_closes({30: 10, 31: 0.1}),
            {30: "reverted", 31: "reverted"},
        ),
        "AFTER_A_MOVE": (make_closes({32: 0.01}, 30), {30: "lasting", 32: "reverted"}),
        "FALSE_SPLIT": (make_closes({30: 10}), {30: "reverted"}),
        "FIRST": (make_closes({0: 10}), {1: "unconfirmed"}),
        "LAST": (make_closes({59: 2}), {59: "unconfirmed"}),
        "SPLIT": (make_closes({}, 30), {30: "split"}),
        "CALM": (make_closes({}), {}),
        "WILD": ([100.0, 109.0] * 15 + [125.0, 115.0], {}),
    }
    series = {
        ticker: market.bars(ticker, closes) for ticker, (closes, _) in cases.items()
    }
    series["SPLIT"][30]["stock_splits"] = series["FALSE_SPLIT"][30]["stock_splits"] = (
        2.0
    )
    jumps_df = QUERIES["price_jumps"](
        spark, market.write_market(tmp_path, daily_bars=sum(series.values(), []))
    )
    expected = [
        (t, series[t][n]["trade_date"], kind)
        for t, (_, kinds) in cases.items()
        for n, kind in kinds.items()
    ]
    assert sorted(jumps_df.select("ticker", "trade_date", "kind").collect()) == sorted(
        expected
    )


def test_forward_forecast_requires_complete_last_bar(spark, tmp_path):
    complete_bars, incomplete_bars = (
        market.bars(ticker, np.arange(1.0, 101.0)) for ticker in ("WHOLE", "HOLED")
    )
    complete_bars[-1]["dividends"], incomplete_bars[-1]["volume"] = None, None
    data_dir = market.write_market(
        tmp_path,
        daily_bars=complete_bars + incomplete_bars,
        saved_bundles=[make_ridge_bundle(ticker, 2.0) for ticker in ("WHOLE", "HOLED")],
        forecast_requests=[market.make_request("WHOLE"), market.make_request("HOLED")],
    )
    assert [
        row[2:]
        for row in sorted(QUERIES["forward_forecasts"](spark, data_dir).collect())
    ] == [
        (
            "ok",
            "ridge",
            1.0,
            complete_bars[-1]["trade_date"],
            102.0,
            100.0,
            2.0,
            "positive",
        ),
        ("incomplete_last_bar", "ridge", 1.0, None, None, 100.0, None, None),
    ]
    # The model always overpredicts by 1, so the prediction interval collapses to the true next close.
    assert [
        row[4:] for row in QUERIES["forecast_intervals"](spark, data_dir).collect()
    ] == [(102.0, 101.0, 101.0, 101.0)]


def test_prediction_intervals_cover_80_percent_of_next_closes(spark, tmp_path):
    series = {
        f"T{seed}": market.bars(f"T{seed}", market.random_walk(200, seed))
        for seed in range(30)
    }
    outcomes = [
        (market.make_request(t, end=str(bar["trade_date"])), bar)
        for t, rows in series.items()
        for bar in rows[80::2]
    ]
    data_dir = market.write_market(
        tmp_path,
        daily_bars=sum(series.values(), []),
        saved_bundles=[
            market.make_bundle(t, ridge={"intercept": n, "weights": [0.9]})
            for n, t in enumerate(series)
        ],
        forecast_requests=[request for request, _ in outcomes],
    )
    intervals = {
        row.request_id: row[-2:]
        for row in QUERIES["forecast_intervals"](spark, data_dir).collect()
    }
    lower, upper = np.array(
        [intervals[request["request_id"]] for request, _ in outcomes]
    ).T
    closes = np.array([bar["close_price"] for _, bar in outcomes])
    assert np.mean((lower <= closes) & (closes <= upper)) == pytest.approx(
        0.8, abs=0.03
    )


def test_adjusted_close_is_continuous_across_split_and_dividend(spark, tmp_path):
    rows = market.bars("A", [100.0, 50.0, 49.0], volume=10)
    rows[1]["stock_splits"], rows[2]["dividends"] = 2.0, 1.0
    adjusted_df = QUERIES["adjusted_bars"](
        spark, market.write_market(tmp_path, exchange_bars=rows)
    ).orderBy("trade_date")
    assert adjusted_df.select("close_price", "volume", "split_factor").collect() == [
        (49, 20, 2),
        (49, 10, 1),
        (49, 10, 1),
    ]


def test_source_reconciliation_flags_bad_ticks_but_not_splits(spark, tmp_path):
    provider_bars = market.bars(
        "A", [50.0, 51.0, 52.0, 53.0, 54.0, None, 56.0]
    ) + market.bars("PROVIDED_ONLY", [1.0])
    exchange_bars = market.bars(
        "A", [100.0, 102.0, 52.0, 106.0, 54.0, 55.0]
    ) + market.bars("TRADED_ONLY", [1.0, 2.0])
    exchange_bars[2]["stock_splits"] = 2.0
    data_dir = market.write_market(
        tmp_path, daily_bars=provider_bars, exchange_bars=exchange_bars
    )
    assert sorted(QUERIES["source_reconciliation"](spark, data_dir).collect()) == [
        ("A", 5, 1, 1, 2, pytest.approx(1.0), exchange_bars[3]["trade_date"]),
        ("PROVIDED_ONLY", 0, 1, 0, 0, None, None),
        ("TRADED_ONLY", 0, 0, 2, 0, None, None),
    ]
