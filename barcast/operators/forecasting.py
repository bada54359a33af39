"""Serve forecast requests: backtest a ticker's saved models on the requested range and forecast with the best one.

These steps expect validated requests that have been assigned a serving bundle by `with_bundle_ids` or
`with_bundle_ids_as_of`. Requests for the same ticker and range share one backtest. A request that can't
be served gets an error status instead of failing the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size

from barcast.functions.logic import first_match
from barcast.functions.prices import change_pct, direction
from barcast.operators.bundles import (
    filter_usable_bundles,
    get_serving_bundles,
    get_states_as_of,
)
from barcast.operators.evaluation import (
    best_model_field,
    collect_holdout_series,
    explode_ranking,
    rank_models,
    explode_top_series,
)
from barcast.operators.features import count_series_rows
from barcast.operators.ranges import compute_range_indicators, shard_ranges
from barcast.operators.scoring import score
from barcast.partitioning import ShardedRows, join_skewed_lookup, shard
from barcast.schemas import RANGE_KEY
from barcast.session import stage

MIN_FEATURE_ROWS = 30
REQUESTS_PER_SHARD = 256
HAS_MIN_HISTORY_SQL = f"feature_rows >= {MIN_FEATURE_ROWS}"

# The forecast columns of a response.
FORECAST_COLUMNS = (
    "feature_date",
    "next_day_prediction",
    "current_price",
    "change_pct",
    "direction",
)


def _select_bundle_metadata(bundles: DataFrame) -> DataFrame:
    return bundles.select(
        "ticker",
        "bundle_id",
        "train_start",
        "train_end",
        size("models").alias("model_count"),
    )


def with_bundle_ids(requests: DataFrame, bundles: DataFrame) -> DataFrame:
    """Add the `bundle_id`, training dates and `model_count` of the ticker's current bundle, if it is usable."""
    return stage(
        join_skewed_lookup(
            requests, _select_bundle_metadata(get_serving_bundles(bundles)), ["ticker"]
        )
    )


def with_bundle_ids_as_of(
    requests: DataFrame, bundles: DataFrame, bar_versions: DataFrame
) -> DataFrame:
    """Like `with_bundle_ids`, but point-in-time: later steps see only the bundles and bars that existed at `received_at`.

    `bar_versions` is the output of `build_bar_versions` and must also be passed to downstream steps. A request is served
    `as_of` its ticker's last change, so identical requests between two changes still share one backtest.
    """
    bundle_metadata = _select_bundle_metadata(filter_usable_bundles(bundles))
    bundles_as_of = get_states_as_of(requests, bundles, bar_versions).join(
        bundle_metadata, ["ticker", "bundle_id"]
    )
    return stage(join_skewed_lookup(requests, bundles_as_of, ["ticker", "received_at"]))


def _series_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify requests sharing the same series and response."""
    return [name for name in (*RANGE_KEY, "as_of") if name in df.columns]


def _select_servable_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    return requests.filter("is_valid AND bundle_id IS NOT NULL").select(
        *_series_key(requests), *extra_cols
    )


def _with_status(requests: DataFrame, range_stats: DataFrame) -> DataFrame:
    status = first_match(
        {
            "invalid_request": "NOT is_valid",
            "model_not_found": "bundle_id IS NULL",
            "no_data": "bar_count = 0",
            "insufficient_history": f"NOT {HAS_MIN_HISTORY_SQL}",
            "ok": "true",
        }
    )
    # Include `is_valid` in the join key: a range can be valid for one request but still in the future for an earlier one.
    joined = join_skewed_lookup(
        requests,
        range_stats.withColumn("is_valid", lit(True)),
        [*_series_key(requests), "is_valid"],
    )
    return joined.fillna(0, ["model_count", "bar_count", "feature_rows"]).withColumn(
        "status", status
    )


def compute_request_statuses(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each request's `bar_count`, `feature_rows` and `status`, without running any model."""
    series_keys = _series_key(requests)
    ranges = shard_ranges(requests.filter("is_valid").select(*series_keys))
    return _with_status(
        requests, count_series_rows(compute_range_indicators(ranges, bars), series_keys)
    )


def backtest(
    requests: DataFrame,
    bars: DataFrame,
    bundles: DataFrame,
    from_last_bar: bool = False,
) -> DataFrame:
    """Score each requested range's holdout with every saved model, and rank the models with `rank_models`.

    By default the forecast uses the last holdout row, so it predicts a close that is already in the range.
    With `from_last_bar`, it uses the range's last bar, and no forecast is made if that bar is missing a feature.
    """
    series_keys = _series_key(requests)
    ranges = shard_ranges(_select_servable_requests(requests, "bundle_id"))
    # Always keep each range's last bar, which provides its bar count and current price.
    rows = compute_range_indicators(ranges, bars).filter(
        f"split = 'test' AND {HAS_MIN_HISTORY_SQL} OR target_date IS NULL"
    )
    # Each shard uses a single bundle, so the rows can be scored without repartitioning.
    shard_keys = (*ranges.on, "shard")
    shard_bundles = (
        ranges.rows.select(*shard_keys, "bundle_id")
        .distinct()
        .join(bundles, ["ticker", "bundle_id"])
    )
    return rank_models(
        score(
            rows,
            shard_bundles,
            shard_keys,
            carry=(
                *series_keys,
                "feature_rows",
                "bar_no",
                "close_price",
                "target_date",
            ),
        ),
        (*series_keys, "feature_rows"),
        expr("bigint(max(bar_no)) AS bar_count"),
        expr(
            f"if({HAS_MIN_HISTORY_SQL}, max_by(close_price, trade_date), NULL) AS current_price"
        ),
        collect_holdout_series(),
        forecasts_from=(
            f"{HAS_MIN_HISTORY_SQL} AND target_date IS NULL"
            if from_last_bar
            else "actual IS NOT NULL"
        ),
    )


def with_forecast(ranked: DataFrame) -> DataFrame:
    """Add the best model in `ranking`, its forecast, and the percent change and direction relative to `current_price`."""
    return (
        ranked.withColumns(
            {
                "best_model": best_model_field("model"),
                "best_mse": best_model_field("mse"),
            }
        )
        .withColumn("next_day_prediction", best_model_field("forecast"))
        .withColumn(
            "change_pct", change_pct(col("next_day_prediction"), col("current_price"))
        )
        .withColumn("direction", direction(col("change_pct")))
    )


def build_answers(requests: DataFrame, backtests: DataFrame) -> DataFrame:
    """Add each request's `status` and, if it is `ok`, the `ranking` and forecast for its range.

    The status is `incomplete_last_bar` if a forecast from the last bar was requested but can't be computed.
    """
    responses = _with_status(requests, with_forecast(backtests.drop("holdout")))
    status = expr(
        "if(status = 'ok' AND feature_date IS NULL, 'incomplete_last_bar', status)"
    )
    return responses.withColumn("status", status)


def forecast(
    requests: DataFrame,
    bars: DataFrame,
    bundles: DataFrame,
    from_last_bar: bool = False,
) -> DataFrame:
    """Run the backtests and build a response for each request."""
    return build_answers(requests, backtest(requests, bars, bundles, from_last_bar))


def get_model_metrics(responses: DataFrame) -> DataFrame:
    """Return each model's holdout metrics and rank for every successful request."""
    holdout_rows = col("test_rows").alias("holdout_rows")
    return explode_ranking(responses).select(
        "request_id", "model", "ticker", holdout_rows, "mse", "r2", "model_rank"
    )


def shard_requests(requests: DataFrame) -> ShardedRows:
    """Shard the servable requests so that frequently requested ranges are distributed across tasks."""
    return shard(
        _select_servable_requests(requests, "request_id"),
        _series_key(requests),
        REQUESTS_PER_SHARD,
    )


def build_chart_series(requests: ShardedRows, backtests: DataFrame) -> DataFrame:
    """Return the actual and predicted holdout closes for the top three models, per request from `shard_requests`."""
    return explode_top_series(
        requests.join(backtests), ("request_id", "ticker")
    ).select(
        "request_id",
        "model",
        "trade_date",
        "ticker",
        "model_rank",
        "actual",
        "predicted",
    )


def compute_training_overlap(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """For each servable request, count the holdout rows that fall within the saved models' training period."""
    series_keys = _series_key(requests)
    ranges = shard_ranges(
        _select_servable_requests(requests, "train_start", "train_end")
    )
    holdouts = (
        compute_range_indicators(ranges, bars)
        .filter(f"split = 'test' AND {HAS_MIN_HISTORY_SQL}")
        .groupBy(*series_keys)
        .agg(
            F.min("trade_date").alias("holdout_start"),
            F.max("trade_date").alias("holdout_end"),
            count("*").alias("holdout_rows"),
            expr(
                "count_if(trade_date BETWEEN train_start AND train_end) AS overlap_rows"
            ),
        )
    )
    return (
        join_skewed_lookup(requests.filter("is_valid"), holdouts, series_keys, "inner")
        .withColumn(
            "overlap_rows",
            expr("if(train_start IS NULL OR train_end IS NULL, NULL, overlap_rows)"),
        )
        .withColumn("overlaps_training", col("overlap_rows") > 0)
    )
