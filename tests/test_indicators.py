"""Indicator tests using hand-crafted series, plus reference comparisons on long and extreme series."""

import statistics
from datetime import date

import numpy as np
import pytest

from barcast.functions import indicators
from barcast.functions.windows import add_window_columns, merge_passes
from barcast.operators.features import with_indicators
from barcast.schemas import FEATURES
from tests import market
from tests.compare import group_by_series

RANDOM_WALK = market.random_walk(300, seed=20)
SERIES = {
    "rising": list(np.arange(1.0, 61.0)),
    "falling": list(np.arange(81.0, 0.0, -1)),
    "flat": [0.1] * 60,
    "gap": [10.0, None, 20.0, 20.0],
    "walk": RANDOM_WALK,
    "walk_start": RANDOM_WALK[:200],
    "spike": [*RANDOM_WALK[:20], 1e15, *RANDOM_WALK[21:]],
    "dear": [close + 1e9 for close in RANDOM_WALK],
    "forty_years": market.random_walk(10_500, seed=21),
    "long_outage": [None, *RANDOM_WALK[:100], *[None] * 5000, *RANDOM_WALK[100:]],
}


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        bar
        for name, closes in SERIES.items()
        for bar in market.bars(name, closes, date(1980, 12, 29))
    ]
    return market.make_df(spark, "daily_bars", rows[::-1])


@pytest.fixture(scope="module")
def enriched(bars):
    return group_by_series(with_indicators(bars).toArrow())


@pytest.fixture(scope="module")
def with_other_periods(bars):
    passes = merge_passes(
        indicators.macd(2, 3, 4),
        indicators.moving_averages([1, 7]),
        indicators.bands(13, 1.5),
    )
    return group_by_series(add_window_columns(bars, passes).toArrow())


def exponential_average(values, span: int) -> np.ndarray:
    alpha = 2 / (span + 1)
    ema = np.nan
    old_weight = 1.0
    ema_values = []
    for value in np.array(values, float):
        old_weight *= 1 - alpha
        if not np.isnan(value):
            ema = (
                value
                if np.isnan(ema)
                else (old_weight * ema + alpha * value) / (old_weight + alpha)
            )
            old_weight = 1.0
        ema_values.append(ema)
    return np.array(ema_values)


def test_indicators_start_after_warmup_period(enriched):
    first_valid_rows = {
        "macd": 1,
        "returns": 2,
        "ma5": 5,
        "rsi": 14,
        "bb_std": 20,
        "volume_ma20": 20,
        "ma50": 50,
    }
    assert {
        name: enriched["rising"][name].first_valid_index() + 1
        for name in first_valid_rows
    } == first_valid_rows
    assert enriched["rising"].ma50[49] == 25.5


def test_indicators_on_monotonic_and_constant_series(enriched):
    assert set(enriched["rising"].rsi.dropna()) == {100} and set(
        enriched["falling"].rsi.dropna()
    ) == {0}
    flat = enriched["flat"]
    assert flat.rsi.isna().all() and not flat.complete.any()
    assert (flat[["bb_std", "volatility", "macd", "signal_line"]][19:] == 0).all(
        axis=None
    )


def test_holdout_is_last_20_percent_rounded_up(enriched):
    assert list(enriched["rising"].split) == [
        *[None] * 49,
        *["train"] * 8,
        *["test"] * 2,
        None,
    ]
    assert list(enriched["falling"].split.dropna()) == [*["train"] * 24, *["test"] * 7]


def test_returns_and_ema_forward_fill_over_missing_close(enriched, with_other_periods):
    np.testing.assert_equal(enriched["gap"].returns.to_numpy(), [np.nan, 0, 1, 0])
    np.testing.assert_allclose(with_other_periods["gap"].ema3, [10, 10, 50 / 3, 55 / 3])


@pytest.mark.parametrize("name", ["walk", "forty_years", "long_outage"])
def test_macd_matches_reference_recurrence_across_years_and_gaps(
    enriched, with_other_periods, name
):
    for rows, (fast, slow, signal) in (
        (enriched[name], (12, 26, 9)),
        (with_other_periods[name], (2, 3, 4)),
    ):
        macd = exponential_average(SERIES[name], fast) - exponential_average(
            SERIES[name], slow
        )
        np.testing.assert_allclose(rows.macd, macd, rtol=0, atol=1e-10)
        np.testing.assert_allclose(
            rows.signal_line, exponential_average(macd, signal), rtol=0, atol=1e-10
        )


def test_custom_periods_match_reference_formulas(with_other_periods):
    rows = with_other_periods["walk"]
    assert list(rows.ma1) == RANDOM_WALK
    np.testing.assert_allclose(
        rows.ma7[6:],
        [statistics.fmean(RANDOM_WALK[end - 7 : end]) for end in range(7, 301)],
    )
    np.testing.assert_allclose(
        rows.bb_std[12:],
        [statistics.stdev(RANDOM_WALK[end - 13 : end]) for end in range(13, 301)],
    )
    np.testing.assert_allclose(rows.bb_upper, rows.bb_middle + 1.5 * rows.bb_std)


def test_indicators_are_numerically_stable_after_spikes_and_at_high_prices(enriched):
    rolling_cols = ["ma5", "ma20", "ma50", "bb_std", "rsi"]
    assert enriched["spike"][rolling_cols][70:].equals(
        enriched["walk"][rolling_cols][70:]
    )
    spread_cols = ["bb_std", "macd", "signal_line"]
    np.testing.assert_allclose(
        enriched["dear"][spread_cols], enriched["walk"][spread_cols], rtol=0, atol=1e-6
    )


def test_features_have_no_lookahead_bias(enriched):
    assert enriched["walk"][list(FEATURES)][:200].equals(
        enriched["walk_start"][list(FEATURES)]
    )
