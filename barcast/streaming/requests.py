"""Streaming jobs that maintain tables from forecast requests.

Requests are deduplicated no matter how late a duplicate arrives, so all seen ids stay in Spark's state
store without a watermark. For a long-running stream, use the RocksDB state store, as `build_session` does.
"""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import build_bar_versions
from barcast.operators.forecasting import (
    FORECAST_COLUMNS,
    forecast,
    with_bundle_ids_as_of,
)
from barcast.operators.requests import (
    ERROR_CONDITIONS,
    count_daily_requests,
    validate_forecast_requests,
)
from barcast.session import materialize, new_run_folder
from barcast.sources.layout import BY_TICKER_AND_DAY, get_date_spans
from barcast.sources.stored_table import StoredTable, latest_write_wins
from barcast.streaming.job import StreamJob

ANSWERS_SCHEMA = (
    "request_id bigint, ticker string, status string, bundle_id bigint, best_model string, feature_date date, "
    "next_day_prediction double, current_price double, change_pct double, direction string"
)
TRAFFIC_SCHEMA = "request_day date, " + ", ".join(
    f"{name} bigint" for name in ("requests", "valid_requests", *ERROR_CONDITIONS)
)


def traffic_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of request and validation error counts per day received."""
    return StoredTable(
        spark, f"{output}/traffic", TRAFFIC_SCHEMA, latest_write_wins("request_day")
    )


def answer_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of forecast responses, with one row per request."""
    return StoredTable(spark, f"{output}/answers", ANSWERS_SCHEMA)


def build_traffic_job(
    requests: DataFrame, universe: DataFrame, output: str
) -> StreamJob:
    """Build a job that maintains daily request counts. Update mode emits only the days that a batch changes."""

    def upsert_counts(daily_counts: DataFrame, output_dir: str, batch: str) -> None:
        # Spark commits its state only if the batch is computed, which the upsert would skip on a replay.
        traffic_table(daily_counts.sparkSession, output_dir).upsert(
            materialize(daily_counts), batch
        )

    return StreamJob(
        count_daily_requests(validate_forecast_requests(requests, universe)),
        upsert_counts,
        traffic_table,
        output,
        "update",
    )


def build_serving_job(
    requests: DataFrame,
    universe: DataFrame,
    bundles: DataFrame,
    bars: DataFrame,
    output: str,
) -> StreamJob:
    """Build a job that serves each request once, using the bundles and bars as of the time it was received.

    The bar version history is computed once, when the job is built. Each batch reads only the spans it needs.
    """
    bar_versions = build_bar_versions(bars)
    spark = bars.sparkSession
    history = StoredTable(
        spark,
        new_run_folder(spark, "bar-history"),
        bar_versions.schema.toDDL(),
        layout=BY_TICKER_AND_DAY,
    )
    history.replace(bar_versions)

    def serve_batch(validated: DataFrame, output_dir: str, batch: str) -> None:
        validated = materialize(validated)
        date_bounds = validated.filter("is_valid").selectExpr(
            "ticker", "explode(array(start_date, end_date)) AS trade_date"
        )
        batch_versions = history.read_within(get_date_spans(date_bounds))
        forecasts = forecast(
            with_bundle_ids_as_of(validated, bundles, batch_versions),
            batch_versions,
            bundles,
        )
        bundle_id_expr = "if(status = 'ok', bundle_id, NULL) AS bundle_id"
        responses = forecasts.selectExpr(
            "request_id",
            "ticker",
            "status",
            bundle_id_expr,
            "best_model",
            *FORECAST_COLUMNS,
        )
        answer_table(validated.sparkSession, output_dir).upsert(responses, batch)

    return StreamJob(
        validate_forecast_requests(requests, universe),
        serve_batch,
        answer_table,
        output,
    )
