"""Data quality profiling of ticker history: coverage, duplicates, missing values and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lead,
    min_by,
    row_number,
)

from barcast.functions.logic import all_matches, any_null
from barcast.operators.bars import distinct_tickers
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS


def profile_coverage(deduped_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return row counts and the date range for each listed ticker, including tickers with no data."""
    coverage = deduped_bars.groupBy("ticker").agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return (
        distinct_tickers(universe)
        .join(coverage, "ticker", "left")
        .fillna(0, ["raw_rows", "bar_count"])
        .withColumn("has_data", col("raw_rows") > 0)
    )


def profile_duplicate_days(bars: DataFrame) -> DataFrame:
    """Return the number of distinct `versions` and the close price range for each duplicated ticker and date."""
    versions = bars.groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS).agg(
        count("*").alias("copies"), F.min("seq").alias("seq")
    )
    daily_stats = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("seq").alias("kept_seq"),
        min_by("close_price", "seq").alias("kept_close"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
    )
    return daily_stats.filter("copies > 1")


def profile_missing_values(deduped_bars: DataFrame) -> DataFrame:
    """Return the count, date range and longest consecutive run of nulls for each ticker and column that has any."""
    nulls = (
        deduped_bars.withColumn(
            "bar_no",
            row_number().over(Window.partitionBy("ticker").orderBy("trade_date")),
        )
        .filter(any_null(BAR_VALUE_COLUMNS))
        .withColumn(
            "column_name",
            explode(
                all_matches({name: col(name).isNull() for name in BAR_VALUE_COLUMNS})
            ),
        )
    )
    # Gaps and islands: the bar number minus the running null count is constant within a run.
    run_id = col("bar_no") - row_number().over(
        Window.partitionBy("ticker", "column_name").orderBy("trade_date")
    )
    runs = (
        nulls.withColumn("run", run_id)
        .groupBy("ticker", "column_name", "run")
        .agg(
            count("*").alias("rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return runs.groupBy("ticker", "column_name").agg(
        F.sum("rows").alias("missing_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("rows").alias("longest_run"),
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find consecutive bars of a ticker between which other tickers traded, and count the `missed_days`."""
    # Safe to collect to the driver: there are at most 366 distinct dates per year.
    calendar = sorted(
        row.trade_date for row in bars.select("trade_date").distinct().collect()
    )
    calendar_df = bars.sparkSession.createDataFrame(
        list(enumerate(calendar)), "day_no bigint, trade_date date"
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    trading_days = (
        bars.select(*BAR_KEY).distinct().join(broadcast(calendar_df), "trade_date")
    )
    return trading_days.select(
        "ticker",
        col("trade_date").alias("before_date"),
        lead("trade_date").over(ticker_window).alias("after_date"),
        (lead("day_no").over(ticker_window) - col("day_no") - 1).alias("missed_days"),
    ).filter("missed_days > 0")
