"""Post-process answered requests into display text, JSON responses, request summaries and actual outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    last,
    lit,
    map_from_entries,
    size,
    struct,
    to_date,
    to_json,
    transform,
    upper,
    when,
)

from barcast.functions.prices import direction, fixed_point
from barcast.operators.bars import deduplicate_bars

UNSUPPORTED_GROUP = "(unsupported)"


def _sort_by_model_order(ranking: str) -> Column:
    return array_sort(ranking, lambda a, b: a["model_order"] - b["model_order"])


def format_display_text(answers: DataFrame) -> DataFrame:
    """Format each successful forecast as human-readable text, with one line of metrics per model."""

    def format_metrics_line(entry: Column) -> Column:
        r2 = coalesce(fixed_point(entry["r2"], 4), lit("n/a"))
        return concat_ws(" ", entry["model"], fixed_point(entry["mse"], 4), r2)

    return answers.filter("status = 'ok'").select(
        "request_id",
        upper("ticker").alias("ticker_label"),
        col("feature_date").cast("string").alias("date_text"),
        concat(lit("$"), fixed_point(col("current_price"), 2)).alias("current_text"),
        concat(lit("$"), fixed_point(col("next_day_prediction"), 2)).alias(
            "predicted_text"
        ),
        concat(fixed_point(col("change_pct"), 2), lit("%")).alias("change_text"),
        "direction",
        array_join(
            transform(_sort_by_model_order("ranking"), format_metrics_line), "\n"
        ).alias("metrics_text"),
    )


def format_json_responses(answers: DataFrame) -> DataFrame:
    """Format each answer as an HTTP-style `response_code` and a single-line JSON `body`."""
    is_ok = col("status") == "ok"
    results = transform(
        _sort_by_model_order("ranking"),
        lambda entry: struct(
            entry["model"], struct(entry["mse"].alias("MSE"), entry["r2"].alias("R2"))
        ),
    )
    success = struct(
        lit(True).alias("success"),
        map_from_entries(results).alias("results"),
        "next_day_prediction",
        "current_price",
    )
    failure = struct(
        when(col("is_valid"), col("status")).otherwise(col("message")).alias("error")
    )
    return answers.select(
        "request_id",
        when(is_ok, 200)
        .when(col("status") == "model_not_found", 404)
        .otherwise(400)
        .alias("response_code"),
        when(is_ok, size("ranking")).otherwise(0).alias("model_count"),
        when(is_ok, to_json(success, {"ignoreNullFields": "false"}))
        .otherwise(to_json(failure))
        .alias("body"),
    )


def summarize_outcomes(statuses: DataFrame) -> DataFrame:
    """Count requests by ticker and status. Empty and unlisted tickers form one group."""
    is_unlisted = arrays_overlap(
        "errors", lit(["missing_ticker", "unsupported_ticker"])
    )
    ticker_group = (
        when(is_unlisted, UNSUPPORTED_GROUP)
        .otherwise(col("ticker"))
        .alias("ticker_group")
    )
    day = to_date("received_at")
    counts = statuses.groupBy(ticker_group, "status").agg(
        count("*").alias("requests"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    share = col("requests") / F.sum("requests").over(Window.partitionBy("ticker_group"))
    return counts.select(
        "ticker_group",
        "status",
        "requests",
        share.alias("share"),
        "first_day",
        "last_day",
    )


def find_next_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """For each requested ticker and `end_date`, return the date and close of the first bar on or after it.

    This as-of join unions the distinct request dates with the ticker's bars and applies a window, avoiding join fan-out.
    """
    outcome = struct(
        col("trade_date").alias("outcome_date"),
        col("close_price").alias("outcome_close"),
    )
    closes = deduplicate_bars(bars).select(
        "ticker", col("trade_date").alias("end_date"), outcome.alias("bar")
    )
    timeline = closes.unionByName(
        requests.select("ticker", "end_date").distinct(), allowMissingColumns=True
    )
    descending_window = Window.partitionBy("ticker").orderBy(desc("end_date"))
    return (
        timeline.withColumn(
            "outcome", last("bar", ignorenulls=True).over(descending_window)
        )
        .filter("bar IS NULL")
        .select("ticker", "end_date", "outcome.*")
    )


def with_outcomes(answers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare each successful forecast with its actual outcome from `find_next_bars`."""
    actual_change = col("outcome_close") - col("current_price")
    return (
        answers.filter("status = 'ok'")
        .join(outcomes, ["ticker", "end_date"])
        .withColumns(
            {
                "abs_error": F.abs(col("next_day_prediction") - col("outcome_close")),
                "direction_right": col("direction") == direction(actual_change),
            }
        )
    )
