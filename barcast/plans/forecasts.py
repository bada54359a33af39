"""Queries for validating forecast requests and serving them from a model `store` (default: `saved_bundles`)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barcast.jobs.forecasting import answer_requests, write_responses
from barcast.operators import forecasting, responses
from barcast.operators.evaluation import model_mse, with_prediction_interval
from barcast.operators.features import select_complete_rows
from barcast.operators.forecasting import FORECAST_COLUMNS
from barcast.operators.ranges import compute_range_indicators, shard_ranges
from barcast.operators.requests import (
    build_default_requests,
    validate_forecast_requests,
)
from barcast.plans.inputs import resolve_bundle_path, saved_bundles
from barcast.plans.models import train_universe
from barcast.schemas import FEATURES, RANGE_KEY
from barcast.session import new_run_folder
from barcast.sources.tables import read_table


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_forecast_requests(
        read_table(spark, data_dir, "forecast_requests"),
        read_table(spark, data_dir, "ticker_universe"),
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, store: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the validated requests with their bundle IDs, the bars and the model bundles."""
    bars = read_table(spark, data_dir, "daily_bars")
    bundles = saved_bundles(spark, data_dir, store)
    return (
        forecasting.with_bundle_ids(_load_validated_requests(spark, data_dir), bundles),
        bars,
        bundles,
    )


def _answer_from_store(
    spark: SparkSession, data_dir: str, store_path: str, output: str
) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("forecast_requests", "ticker_universe", "daily_bars")
    )
    return answer_requests(*tables, store_path, output)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's normalized fields and its ordered validation errors."""
    return _load_validated_requests(spark, data_dir).drop("received_at")


def request_status(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Check whether each valid request has saved models and sufficient history."""
    requests, bars, _ = _load_inputs(spark, data_dir, store)
    statuses = forecasting.compute_request_statuses(requests.filter("is_valid"), bars)
    return statuses.select(
        "request_id", "ticker", "model_count", "bar_count", "feature_rows", "status"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows for each valid request, computing indicators from the request's start date."""
    requests = (
        _load_validated_requests(spark, data_dir)
        .filter("is_valid")
        .select("request_id", *RANGE_KEY)
    )
    enriched_bars = compute_range_indicators(
        shard_ranges(requests), read_table(spark, data_dir, "daily_bars")
    )
    feature_rows = select_complete_rows(enriched_bars, "request_id", "split")
    return feature_rows.select(
        "request_id", "trade_date", "ticker", "split", *FEATURES, "target"
    )


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run batch inference: validate each request, backtest its saved models and forecast with the best one."""
    output = output or new_run_folder(spark, "forecasts")
    forecasts = _answer_from_store(
        spark, data_dir, resolve_bundle_path(data_dir, store), output
    )
    return forecasts.select(
        "request_id",
        "ticker",
        "status",
        "errors",
        "best_model",
        "best_mse",
        *FORECAST_COLUMNS,
    )


def train_then_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and store models for the ticker universe, then serve the requests using only that model store."""
    output = output or new_run_folder(spark, "train-and-forecast")
    train_universe(spark, data_dir, f"{output}/training")
    return _answer_from_store(
        spark, data_dir, f"{output}/training/models", f"{output}/forecasts"
    ).select(
        "request_id",
        "ticker",
        "status",
        when(col("status") == "ok", col("model_count")).alias("model_count"),
        "feature_date",
        "current_price",
        model_mse("ridge").alias("ridge_mse"),
        model_mse("knn").alias("knn_mse"),
        "best_model",
        "best_mse",
        "next_day_prediction",
    )


def forward_forecasts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Forecast the first close after each request's date range, rather than the last close within it."""
    forecasts = forecasting.forecast(
        *_load_inputs(spark, data_dir, store), from_last_bar=True
    )
    return forecasts.select(
        "request_id", "ticker", "status", "best_model", "best_mse", *FORECAST_COLUMNS
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    coverage_percent: int = 80,
    store: str | None = None,
) -> DataFrame:
    """Compute a prediction interval with the given coverage for each forward forecast."""
    requests, bars, bundles = _load_inputs(spark, data_dir, store)
    backtests = forecasting.backtest(requests, bars, bundles, from_last_bar=True)
    forecasts = forecasting.build_answers(
        requests, with_prediction_interval(backtests, coverage_percent)
    )
    return forecasts.filter("status = 'ok'").selectExpr(
        "request_id",
        "ticker",
        "band.model",
        "feature_date",
        "band.forecast AS next_day_prediction",
        "band.centre AS corrected_prediction",
        "band.centre - band.margin AS lower_bound",
        "band.centre + band.margin AS upper_bound",
    )


def request_backtest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return every saved model's error metrics and rank on each request's holdout set."""
    return forecasting.get_model_metrics(
        forecasting.forecast(*_load_inputs(spark, data_dir, store))
    )


def request_top_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return chart data for each request: actual and predicted closes for its top three models."""
    requests, bars, bundles = _load_inputs(spark, data_dir, store)
    return forecasting.build_chart_series(
        forecasting.shard_requests(requests),
        forecasting.backtest(requests, bars, bundles),
    )


def forecast_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Format each successful forecast for display."""
    return responses.format_display_text(
        forecasting.forecast(*_load_inputs(spark, data_dir, store))
    )


def forecast_responses_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write a JSON success or error response for every request."""
    forecasts = forecasting.forecast(*_load_inputs(spark, data_dir, store))
    return write_responses(forecasts, output or new_run_folder(spark, "forecasts"))


def default_range_forecasts(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """Forecast the ticker universe over the year ending `today`, which defaults to the day after the latest bar."""
    bars = read_table(spark, data_dir, "daily_bars")
    bundles = saved_bundles(spark, data_dir, store)
    if today is None:
        latest_trade_date = bars.agg(F.max("trade_date")).first()[0]
        today = (
            latest_trade_date + timedelta(days=1) if latest_trade_date else date.today()
        )
    universe = read_table(spark, data_dir, "ticker_universe")
    requests = forecasting.with_bundle_ids(
        build_default_requests(universe, today), bundles
    )
    return forecasting.forecast(requests, bars, bundles).select(
        *RANGE_KEY, "status", "best_model", *FORECAST_COLUMNS
    )


def holdout_overlap(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag data leakage: backtests with optimistic metrics because the holdout overlaps the training period."""
    requests, bars, _ = _load_inputs(spark, data_dir, store)
    return forecasting.compute_training_overlap(requests, bars).select(
        "request_id",
        "ticker",
        "holdout_start",
        "holdout_end",
        "holdout_rows",
        "overlap_rows",
        "overlaps_training",
    )


def request_outcome_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count requests and failures per ticker to show where missing models or history cause the most rejections."""
    requests, bars, _ = _load_inputs(spark, data_dir, store)
    return responses.summarize_outcomes(
        forecasting.compute_request_statuses(requests, bars)
    )


def forecast_outcomes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare each served forecast with the actual next close."""
    requests, bars, bundles = _load_inputs(spark, data_dir, store)
    outcomes = responses.find_next_bars(requests.filter("is_valid"), bars)
    return responses.with_outcomes(
        forecasting.forecast(requests, bars, bundles), outcomes
    ).select(
        "request_id",
        "ticker",
        "next_day_prediction",
        "direction",
        "outcome_date",
        "outcome_close",
        "abs_error",
        "direction_right",
    )
