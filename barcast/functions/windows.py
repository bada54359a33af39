"""Rolling and exponentially weighted statistics using Spark's built-in window functions.

Window functions can't be nested, so each statistic is a list of passes. A pass maps new column names to SQL
over the existing columns, where placeholders such as `$series` refer to the window specs defined in
`add_window_columns`. Columns whose names start with an underscore are temporary and are dropped at the end.
"""

from collections.abc import Sequence
from string import Template

from pyspark.sql import DataFrame

from barcast.schemas import TICKER_KEY

WindowPasses = list[dict[str, str]]

# Spark recomputes a sliding frame's sum for every row. Pre-aggregating blocks of this many rows and then
# combining them is four times faster. Unlike a difference of cumulative sums, it loses no precision.
BLOCK_SIZE = 5

# Scale factor applied before squaring. As a power of two it adds no rounding error, and it
# lets deviations range from 1e-33 to 1e270 instead of overflowing at 1e154.
DOWNSCALE_FACTOR = 2.0**-400

IS_YEAR_END = "lead(_year) OVER ($series) > _year"


def add_window_columns(
    df: DataFrame, passes: WindowPasses, keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Apply the passes to each series in date order. `keys` identify a series, which must have one row per day.

    All windows share a sort order, so any number of passes needs only one shuffle and sort.
    """
    series_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _year, trade_date"
    window_specs = {
        "series": series_spec,
        "earlier_rows": f"{series_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "rows_so_far": f"{series_spec} ROWS UNBOUNDED PRECEDING",
        "all_rows": f"{series_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        "year_so_far": f"PARTITION BY {', '.join(keys)}, _year ORDER BY trade_date ROWS UNBOUNDED PRECEDING",
    }
    df = df.selectExpr("*", "year(trade_date) AS _year")
    for columns in passes:
        exprs = [
            f"{Template(sql).substitute(window_specs)} AS {name}"
            for name, sql in columns.items()
        ]
        df = df.selectExpr("*", *exprs)
    return df.drop(
        "_year",
        *(name for columns in passes for name in columns if name.startswith("_")),
    )


def merge_passes(*statistics: WindowPasses) -> WindowPasses:
    """Merge the passes of independent statistics, sharing any temporary columns they have in common.

    Year-to-date windows can't share a pass with full-series windows, so the latter are deferred.
    """
    pending, merged = [list(passes) for passes in statistics], []
    while pending := [passes for passes in pending if passes]:
        yearly = [
            passes
            for passes in pending
            if any("$year_so_far" in sql for sql in passes[0].values())
        ]
        non_window = [
            passes
            for passes in pending
            if not any(" OVER " in sql for sql in passes[0].values())
        ]
        ready = yearly + non_window if yearly else pending
        merged.append(
            {name: sql for passes in ready for name, sql in passes.pop(0).items()}
        )
    return merged


def _lag(column: str, offset: int) -> str:
    return f"lag({column}, {offset}) OVER ($series)" if offset else column


def _scaled_square(difference: str) -> str:
    return f"pow(({difference}) * {DOWNSCALE_FACTOR}, 2)"


def _block_sizes(period: int) -> dict[int, int]:
    """Split a period into blocks and return their sizes, keyed by the lag offset of each block's last row."""
    return {
        offset: min(BLOCK_SIZE, period - offset)
        for offset in range(0, period, BLOCK_SIZE)
    }


def rolling_mean(name: str, column: str, period: int) -> WindowPasses:
    """Compute the mean of the last `period` values, or null if any of them is missing."""
    blocks = _block_sizes(period)
    block_sums = {
        f"_{column}_sum{size}": " + ".join(
            ["0D", *(_lag(column, offset) for offset in range(size))]
        )
        for size in blocks.values()
    }
    total = " + ".join(
        _lag(f"_{column}_sum{size}", offset) for offset, size in blocks.items()
    )
    return [block_sums, {name: f"({total}) / {period}"}]


def rolling_spread(
    mean_name: str, stddev_name: str, column: str, period: int
) -> WindowPasses:
    """Compute `rolling_mean` and the sample standard deviation, using within- and between-block sums of squares."""
    blocks = _block_sizes(period)
    within_block_squares = {
        f"_{column}_squares{size}": " + ".join(
            _scaled_square(f"{_lag(column, offset)} - _{column}_sum{size} / {size}")
            for offset in range(size)
        )
        for size in blocks.values()
    }
    sum_of_squares = " + ".join(
        f"{_lag(f'_{column}_squares{size}', offset)}"
        f" + {size} * "
        + _scaled_square(
            f"{_lag(f'_{column}_sum{size}', offset)} / {size} - {mean_name}"
        )
        for offset, size in blocks.items()
    )
    stddev = f"sqrt(({sum_of_squares}) / {period - 1}) / {DOWNSCALE_FACTOR}"
    return merge_passes(
        rolling_mean(mean_name, column, period),
        [{}, within_block_squares, {stddev_name: stddev}],
    )


def running_decay(log_decay: str) -> str:
    """Return SQL for the cumulative product of `exp(log_decay)` within the calendar year."""
    return f"exp(sum({log_decay}) OVER ($year_so_far))"


def decaying_sum(name: str, term: str, decay: str, is_year_end: str) -> WindowPasses:
    """Compute `value = factor * previous value + term`, given the factors' `running_decay` and `IS_YEAR_END`.

    No window frame can express this recurrence, so it is solved as a blocked prefix scan (Blelloch, 1990). Within
    a calendar year it is a cumulative sum of terms divided by their running decay; a year is short enough for that
    quotient not to overflow. Earlier years, one (decay, value) pair each, are then aggregated and carried over.
    Both inputs remain valid if the series is truncated at either end.
    """
    ytd_column = f"_{name}_in_year"
    year_end = (
        f"if({is_year_end}, struct({decay} AS decay, {ytd_column} AS value), NULL)"
    )
    prior_year_ends = f"collect_list({year_end}) OVER ($earlier_rows)"
    carryover = f"aggregate({prior_year_ends}, 0D, (before, year) -> before * year.decay + year.value)"
    return [
        {ytd_column: f"{decay} * sum(({term}) / {decay}) OVER ($year_so_far)"},
        {name: f"{ytd_column} + {decay} * {carryover}"},
    ]
