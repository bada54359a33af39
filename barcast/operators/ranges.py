"""Build a separate price series for each requested date range, so that indicators restart at its first bar.

After a range's warm-up, its rolling indicators equal its ticker's. These are computed once per ticker, or once per
group of shards if the ticker has hundreds of ranges. Only the exponential moving averages always depend on the start
date, so they are computed per range.

A range's bars exist only inside its shard's task: the windows are partitioned by all columns of the sharded ranges
and reuse the join's partitioning. Each bar is therefore shuffled once per shard, not once per request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barcast.functions.indicators import macd_averages, macd_inputs
from barcast.functions.windows import add_window_columns, merge_passes
from barcast.operators.bars import deduplicate_bars
from barcast.operators.features import (
    IS_COMPLETE_SQL,
    WARM_UP_BARS,
    rolling_indicators,
    split_by_time,
)
from barcast.partitioning import (
    ShardedRows,
    join_skewed_lookup,
    shard,
    spread_hot_groups,
)
from barcast.schemas import BAR_VALUE_COLUMNS, INDICATORS, TICKER_KEY

RANGES_PER_SHARD = 32

ROLLING_INDICATORS = [
    name for name in INDICATORS if name not in ("macd", "signal_line")
]
# Conditions under which a ticker-level column depends only on bars inside the range.
VALIDITY_CONDITIONS = {
    **dict.fromkeys(ROLLING_INDICATORS, "warm_up_date >= start_date"),
    **dict.fromkeys(("target_date", "target"), "target_date < end_date"),
}
IN_RANGE_SQL = "start_date <= trade_date AND trade_date < end_date"
VALID_AS_OF_SQL = (
    "fetched_at <= as_of AND (displaced_at IS NULL OR as_of < displaced_at)"
)


def shard_ranges(ranges: DataFrame) -> ShardedRows:
    """Deduplicate and shard the ranges, spreading those of a hot ticker across many tasks.

    A range has a `ticker`, a `start_date` and an exclusive `end_date`; other columns are passed through.
    If there is an `as_of` column, the range includes only bars fetched by that time.
    """
    return shard(
        ranges.distinct(),
        [name for name in ("ticker", "as_of") if name in ranges.columns],
        RANGES_PER_SHARD,
    )


def compute_range_indicators(ranges: ShardedRows, bars: DataFrame) -> DataFrame:
    """Compute the `with_indicators` columns from each range's own bars, with null rolling indicators during warm-up.

    For ranges with an `as_of`, `bars` must come from `build_bar_versions`.
    """
    warm_up = [{"warm_up_date": f"lag(trade_date, {WARM_UP_BARS}) OVER ($series)"}]
    passes = merge_passes(rolling_indicators(), warm_up, macd_inputs())
    requested_bars = _get_requested_bars(ranges, bars)
    if "as_of" in ranges.on:
        # Few requests share an `as_of`, so little work can be reused, and bars shuffle far faster without indicators.
        shard_keys = [*ranges.on, "shard"]
        replicated = add_window_columns(
            ranges.copies(requested_bars, spread_hot_groups), passes, shard_keys
        )
        joined = ranges.rows.hint("merge").join(replicated, shard_keys)
    else:
        joined = ranges.join(
            requested_bars,
            lambda series, keys: add_window_columns(series, passes, keys),
        )
    df = joined.filter(IN_RANGE_SQL)

    df = df.withColumns(
        {
            name: expr(f"if({cond}, {name}, NULL)")
            for name, cond in VALIDITY_CONDITIONS.items()
        }
    )
    count_passes = merge_passes(
        [{"bar_no": "row_number() OVER ($series)", "complete": IS_COMPLETE_SQL}],
        split_by_time(IS_COMPLETE_SQL),
    )
    range_passes = merge_passes(macd_averages(since="start_date"), count_passes)
    return add_window_columns(df, range_passes, ranges.rows.columns).drop(
        "warm_up_date", "macd_input"
    )


def _get_requested_bars(ranges: ShardedRows, bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars spanning all requested ranges of each ticker, or each ticker and `as_of`."""
    spans = ranges.rows.groupBy(*ranges.on).agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    if "as_of" in ranges.on:
        deduped = (
            shard(spans, TICKER_KEY, RANGES_PER_SHARD)
            .join(bars)
            .filter(f"{IN_RANGE_SQL} AND {VALID_AS_OF_SQL}")
        )
    else:
        deduped = deduplicate_bars(
            join_skewed_lookup(bars, spans, TICKER_KEY, "inner").filter(IN_RANGE_SQL)
        )
    return deduped.select(*ranges.on, "trade_date", *BAR_VALUE_COLUMNS)
