"""Queries for technical indicators by ticker and date."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions import indicators
from barcast.functions.windows import WindowPasses, add_window_columns
from barcast.operators.features import get_latest_bars, with_indicators
from barcast.plans.inputs import read_deduplicated_bars
from barcast.schemas import BAR_KEY


def _compute_indicator(
    spark: SparkSession,
    data_dir: str,
    indicator: WindowPasses,
    column: str = "close_price",
) -> DataFrame:
    return add_window_columns(
        read_deduplicated_bars(spark, data_dir).select(*BAR_KEY, column), indicator
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and relative change in the close since the previous bar."""
    return _compute_indicator(spark, data_dir, indicators.price_changes()).drop(
        "close_price"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 20- and 50-bar simple moving averages of the close."""
    return _compute_indicator(spark, data_dir, indicators.moving_averages()).drop(
        "close_price"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and its underlying average gain and loss."""
    return _compute_indicator(spark, data_dir, indicators.relative_strength()).drop(
        "close_price"
    )


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages of the close, the MACD line and its signal line."""
    return _compute_indicator(spark, data_dir, indicators.macd()).drop("close_price")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar mean and standard deviation of the close, with bands at two standard deviations."""
    return _compute_indicator(spark, data_dir, indicators.bands()).drop(
        "close_price", "volatility"
    )


def volume_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 20-bar moving averages of trading volume."""
    return _compute_indicator(spark, data_dir, indicators.volume_averages(), "volume")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar standard deviation of the close divided by its mean."""
    return _compute_indicator(spark, data_dir, indicators.bands()).select(
        *BAR_KEY, "volatility"
    )


def next_close_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with the next bar's date and close."""
    return _compute_indicator(spark, data_dir, indicators.next_close())


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market snapshot of each ticker's close and indicators as of its latest bar."""
    return get_latest_bars(with_indicators(read_deduplicated_bars(spark, data_dir)))
