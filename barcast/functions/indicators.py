"""Technical indicators, defined as window passes over deduplicated bars for `add_window_columns`.

Periods count bars, not calendar days, and include the current bar.
"""

import math
from collections.abc import Sequence

from barcast.functions.windows import (
    IS_YEAR_END,
    WindowPasses,
    decaying_sum,
    rolling_mean,
    rolling_spread,
    running_decay,
    merge_passes,
)

LAST_KNOWN_CLOSE = {
    "_known_close": "last(close_price) IGNORE NULLS OVER ($earlier_rows)"
}

# Lower bound on log weights, negligible at double precision. Prevents underflow after years of missing closes.
LOG_NEGLIGIBLE = -60


def next_close() -> WindowPasses:
    """Add the next bar's date and close as the prediction target."""
    return [
        {
            "target_date": "lead(trade_date) OVER ($series)",
            "target": "lead(close_price) OVER ($series)",
        }
    ]


def price_changes() -> WindowPasses:
    """Compute the close-to-close price change and return. Missing closes are forward-filled for the return only."""
    return [
        {
            "price_delta": "close_price - lag(close_price) OVER ($series)",
            **LAST_KNOWN_CLOSE,
        },
        {
            "returns": "try_divide(coalesce(close_price, _known_close), _known_close) - 1"
        },
    ]


def moving_averages(periods: Sequence[int] = (5, 20, 50)) -> WindowPasses:
    """Compute the simple moving average of the close for each period."""
    return merge_passes(
        *(rolling_mean(f"ma{period}", "close_price", period) for period in periods)
    )


def volume_averages(periods: Sequence[int] = (5, 20)) -> WindowPasses:
    """Compute the simple moving average of the volume for each period."""
    return merge_passes(
        *(rolling_mean(f"volume_ma{period}", "volume", period) for period in periods)
    )


def bands(period: int = 20, num_std: float = 2.0) -> WindowPasses:
    """Compute Bollinger bands and volatility (the rolling sample standard deviation divided by the mean)."""
    return [
        *rolling_spread("bb_middle", "bb_std", "close_price", period),
        {
            "bb_upper": f"bb_middle + {num_std}D * bb_std",
            "bb_lower": f"bb_middle - {num_std}D * bb_std",
            "volatility": "try_divide(bb_std, bb_middle)",
        },
    ]


def relative_strength(period: int = 14) -> WindowPasses:
    """Compute the unsmoothed average gain and loss, and the relative strength index (RSI).

    A null price change counts as zero. The RSI is null for a period with no price movement.
    """
    prev_close = "lag(close_price) OVER ($series)"
    return [
        {
            "_gain": f"greatest(0D, close_price - {prev_close})",
            "_loss": f"greatest(0D, {prev_close} - close_price)",
        },
        *merge_passes(
            rolling_mean("avg_gain", "_gain", period),
            rolling_mean("avg_loss", "_loss", period),
        ),
        {"rsi": "100 * try_divide(avg_gain, avg_gain + avg_loss)"},
    ]


def macd(
    fast: int = 12, slow: int = 26, signal: int = 9, resume_from: str | None = None
) -> WindowPasses:
    """Compute the fast and slow EMAs of the close, their difference (MACD), and its EMA (the signal line).

    The smoothing factor is 2 / (span + 1). An EMA is null until the first close, which seeds it. It is carried
    forward over missing closes, and the weight of the next close increases with the length of the gap.

    `resume_from` names a struct column that, on a series' first bar only, may hold that bar's saved results.
    """
    macd_kwargs = {"fast": fast, "slow": slow, "signal": signal, "name": "_macd_input"}
    return macd_inputs(**macd_kwargs) + macd_averages(
        **macd_kwargs, resume_from=resume_from
    )


def macd_inputs(
    fast: int = 12, slow: int = 26, signal: int = 9, name: str = "macd_input"
) -> WindowPasses:
    """Build the first stage of `macd`: a struct of the inputs that are independent of the series' start date."""
    if min(fast, slow, signal) < 2:
        raise ValueError("An exponential average needs a span of at least 2.")
    fields = {
        "close": "coalesce(close_price, _known_close)",
        "moved_since": "_known_date",
        "ends_year": "_ends_year",
        "signal_decay": running_decay(f"{math.log1p(-2 / (signal + 1))}D"),
    }
    for ema_name, span in (("fast", fast), ("slow", slow)):
        alpha = 2 / (span + 1)
        bar_log_decay = math.log1p(-alpha)
        gap_log_decay = f"greatest({LOG_NEGLIGIBLE}, -log1p({alpha}D * exp({-bar_log_decay}D * _gap)))"
        log_decay = f"if(_gap = 1, {bar_log_decay}D, {gap_log_decay})"
        fields[f"{ema_name}_term"] = f"_move * exp({log_decay})"
        fields[f"{ema_name}_decay"] = running_decay(
            f"if(_move IS NULL, 0, {log_decay})"
        )
    return [
        {
            "_bar_no": "row_number() OVER ($series)",
            "_ends_year": IS_YEAR_END,
            **LAST_KNOWN_CLOSE,
        },
        {
            "_gap": "_bar_no - max(if(close_price IS NULL, NULL, _bar_no)) OVER ($earlier_rows)",
            "_known_date": "max(if(close_price IS NULL, NULL, trade_date)) OVER ($earlier_rows)",
            "_move": "close_price - _known_close",
        },
        {
            name: f"struct({', '.join(f'{sql} AS {field}' for field, sql in fields.items())})"
        },
    ]


def macd_averages(
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    name: str = "macd_input",
    since: str | None = None,
    resume_from: str | None = None,
) -> WindowPasses:
    """Build the second stage of `macd`. If the series was truncated between stages, `since` names its new start date."""

    def saved_value(field: str) -> str:
        return f"{resume_from}.{field}" if resume_from else "NULL"

    # Track each EMA's offset from the close to preserve precision when the MACD is small relative to the price.
    def ema_offset(ema_name: str, span: int) -> WindowPasses:
        delta = (
            f"if({name}.moved_since >= {since}, {name}.{ema_name}_term, 0)"
            if since
            else f"{name}.{ema_name}_term"
        )
        term = f"coalesce(close_price - {saved_value(f'ema{span}')}, {delta}, 0)"
        return decaying_sum(
            f"_{ema_name}", term, f"{name}.{ema_name}_decay", f"{name}.ends_year"
        )

    signal_term = (
        f"coalesce({saved_value('signal_line')}, {2 / (signal + 1)}D * (_slow - _fast))"
    )
    return [
        *merge_passes(ema_offset("fast", fast), ema_offset("slow", slow)),
        *decaying_sum(
            "_signal", signal_term, f"{name}.signal_decay", f"{name}.ends_year"
        ),
        {
            f"ema{fast}": f"{name}.close - _fast",
            f"ema{slow}": f"{name}.close - _slow",
            "macd": f"if({name}.close IS NULL, NULL, _slow - _fast)",
            "signal_line": f"if({name}.close IS NULL, NULL, _signal)",
        },
    ]
