"""Backtest a trading strategy based on the saved models' forecasts, excluding costs and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    product,
)

from barcast.functions.prices import change_pct, direction
from barcast.operators.monitoring import AFTER_TRAINING, stacked_scores


def compute_daily_positions(features: DataFrame, bundles: DataFrame) -> DataFrame:
    """Compute `gain` and `is_held` for each model and post-training feature row with positive prices."""
    out_of_sample = features.join(
        bundles.select("ticker", "train_end"), "ticker"
    ).filter(AFTER_TRAINING)
    scores = stacked_scores(
        out_of_sample.filter("close_price > 0 AND target > 0"), bundles, "close_price"
    )
    signal = direction(change_pct(col("predicted"), col("close_price")))
    return scores.withColumns(
        {"gain": expr("actual / close_price - 1"), "is_held": signal == "positive"}
    )


def compute_equity_curves(positions: DataFrame) -> DataFrame:
    """Compound each model's equal-weighted daily returns for its held tickers and for an all-ticker benchmark.

    Positions are partially aggregated before the shuffle, leaving one row per model and calendar day.
    """
    daily_returns = positions.groupBy("model", "trade_date").agg(
        count("*").alias("tickers"),
        count_if("is_held").alias("held"),
        expr("coalesce(avg(gain) FILTER (WHERE is_held), 0) AS strategy_return"),
        avg("gain").alias("market_return"),
    )
    window = Window.partitionBy("model").orderBy("trade_date")
    equity = {
        f"{name}_value": product(1 + col(f"{name}_return")).over(window)
        for name in ("strategy", "market")
    }
    peak = greatest(F.max("strategy_value").over(window), lit(1.0))
    return daily_returns.withColumns(equity).withColumn(
        "drawdown", 1 - col("strategy_value") / peak
    )
