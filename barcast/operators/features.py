"""Build model inputs from deduplicated bars: indicators, complete feature rows and a chronological train/test split.

`enriched` refers to the output of `with_indicators`. Catalyst prunes the indicators that a job doesn't read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from barcast.functions import indicators
from barcast.functions.logic import any_null, first_match
from barcast.functions.windows import WindowPasses, add_window_columns, merge_passes
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS, FEATURES, INDICATORS, TICKER_KEY

WARM_UP_BARS = 49
HOLDOUT_PERCENT = 20

# If these are non-null, so are all other indicators, so jobs that only count rows can skip computing the rest.
REQUIRED_INDICATORS = ("returns", "ma50", "rsi", "volume_ma20", "volatility")
IS_COMPLETE_SQL = " AND ".join(
    f"{name} IS NOT NULL"
    for name in (*BAR_VALUE_COLUMNS, *REQUIRED_INDICATORS, "target")
)

# SQL expressions that select the 18 features in their fixed order, all as doubles.
FEATURE_COLUMNS = tuple(
    "double(volume) AS volume" if name == "volume" else name for name in FEATURES
)


def train_size_sql(row_count_sql: str) -> str:
    """Return SQL for a series' train size: its row count minus the holdout size, which is rounded up."""
    return f"({row_count_sql} * {100 - HOLDOUT_PERCENT} DIV 100)"


def split_by_time(condition: str) -> WindowPasses:
    """Number and count the rows that meet a SQL condition. Set `split` to `test` for the latest and `train` for the rest."""
    return [
        {
            "row_no": f"count_if({condition}) OVER ($rows_so_far)",
            "feature_rows": f"count_if({condition}) OVER ($all_rows)",
        },
        {
            "split": f"CASE WHEN {condition} THEN if(row_no > {train_size_sql('feature_rows')}, 'test', 'train') END"
        },
    ]


def rolling_indicators() -> WindowPasses:
    """Return window passes for the target and the indicators whose lookback fits within the warm-up period."""
    return merge_passes(
        indicators.next_close(),
        indicators.price_changes(),
        indicators.moving_averages(),
        indicators.volume_averages(),
        indicators.bands(),
        indicators.relative_strength(),
    )


def with_rolling_indicators(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEY, *extra_passes: WindowPasses
) -> DataFrame:
    """Add the `with_indicators` columns except MACD and its signal line, for jobs that only count rows."""
    rolling_passes = merge_passes(
        [{"bar_no": "row_number() OVER ($series)"}], rolling_indicators()
    )
    split_passes = merge_passes(
        [{"complete": IS_COMPLETE_SQL}], split_by_time(IS_COMPLETE_SQL)
    )
    return add_window_columns(
        bars, merge_passes(rolling_passes + split_passes, *extra_passes), keys
    )


def with_indicators(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEY, *extra_passes: WindowPasses
) -> DataFrame:
    """Add `bar_no`, the target, all indicators and any `extra_passes` columns to deduplicated bars, keeping every row.

    A bar is `complete`, and therefore a feature row, if its values, indicators and target are all non-null.
    Only complete rows are included in `split_by_time`.
    """
    return with_rolling_indicators(bars, keys, indicators.macd(), *extra_passes)


def select_complete_rows(enriched: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key, features, target and any `extra_cols` of the complete bars."""
    return enriched.filter("complete").selectExpr(
        *BAR_KEY, *FEATURE_COLUMNS, "target", *extra_cols
    )


def feature_rows(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Build complete feature rows from deduplicated bars, including any `extra_cols` from `with_indicators`."""
    return select_complete_rows(with_indicators(bars), *extra_cols)


def count_series_rows(
    enriched: DataFrame, keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Return `bar_count`, `feature_rows`, `train_rows` and `test_rows` for each series."""
    counts = enriched.groupBy(*keys).agg(
        count("*").alias("bar_count"), count_if("complete").alias("feature_rows")
    )
    train_rows_sql = train_size_sql("feature_rows")
    return counts.selectExpr(
        "*",
        f"{train_rows_sql} AS train_rows",
        f"feature_rows - {train_rows_sql} AS test_rows",
    )


def count_dropped_rows(enriched: DataFrame) -> DataFrame:
    """Count each ticker's feature rows and dropped bars, attributing each dropped bar to the first matching reason."""
    reasons = {
        "warm_up_rows": col("bar_no") <= WARM_UP_BARS,
        "missing_input_rows": any_null(BAR_VALUE_COLUMNS),
        "null_indicator_rows": any_null(REQUIRED_INDICATORS),
        "no_target_rows": col("target").isNull(),
        "feature_rows": lit(True),
    }
    classified_bars = enriched.select("ticker", first_match(reasons).alias("fate"))
    counts = [count_if(col("fate") == name).alias(name) for name in reasons]
    return classified_bars.groupBy("ticker").agg(count("*").alias("bar_count"), *counts)


def get_latest_bars(enriched: DataFrame) -> DataFrame:
    """Return the close and indicators of each ticker's latest bar, including null values."""
    latest_bars = enriched.filter("target_date IS NULL")
    return latest_bars.selectExpr(
        *BAR_KEY, "bigint(bar_no) AS bar_count", "close_price", *INDICATORS
    )
