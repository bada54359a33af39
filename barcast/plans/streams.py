"""Streaming jobs that process all available input and then stop. Reuse the same `output` to resume."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.incremental import errors_by_model
from barcast.plans.inputs import saved_bundles
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from barcast.session import new_run_folder
from barcast.sources.tables import read_table, stream_table
from barcast.streaming import bars, requests


def stream_bar_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw bars into a deduplicated table, keeping the lowest `seq` for each ticker and date."""
    job = bars.build_bars_job(
        stream_table(spark, data_dir, "daily_bars"),
        output or new_run_folder(spark, "stream"),
    )
    return job.catch_up().select(*BAR_KEY, "seq", *BAR_VALUE_COLUMNS)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each CSV download exactly once as it arrives, and maintain ingestion totals per ticker."""
    job = bars.build_file_ingest_job(
        stream_table(spark, data_dir, "bar_files"),
        output or new_run_folder(spark, "stream"),
    )
    return job.catch_up()


def stream_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each ticker's issue counts and audit result as bars arrive."""
    job = bars.build_verdicts_job(
        stream_table(spark, data_dir, "daily_bars"),
        output or new_run_folder(spark, "stream"),
    )
    return job.catch_up().drop("duplicate_pairs", "rows_removed")


def stream_latest_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a snapshot of each ticker's latest close and indicators."""
    job = bars.build_snapshots_job(
        stream_table(spark, data_dir, "daily_bars"),
        output or new_run_folder(spark, "stream"),
    )
    return job.catch_up()


def stream_feature_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the feature table, adding rows once their next close is known and updating them for late bars."""
    job = bars.build_features_job(
        stream_table(spark, data_dir, "daily_bars"),
        output or new_run_folder(spark, "stream"),
    )
    return job.catch_up()


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Track each saved model's monthly prediction error since training, as actual closes arrive."""
    stream = stream_table(spark, data_dir, "daily_bars")
    bundles = saved_bundles(spark, data_dir, store)
    return errors_by_model(
        bars.build_model_errors_job(
            stream, bundles, output or new_run_folder(spark, "stream")
        ).catch_up()
    )


def stream_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Serve point-in-time forecasts using the models and bars available when each request was received."""
    universe, raw_bars = (
        read_table(spark, data_dir, name) for name in ("ticker_universe", "daily_bars")
    )
    static_tables = universe, saved_bundles(spark, data_dir, store), raw_bars
    stream = stream_table(spark, data_dir, "forecast_requests")
    return requests.build_serving_job(
        stream, *static_tables, output or new_run_folder(spark, "stream")
    ).catch_up()


def stream_request_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests and validation errors by date received."""
    stream = stream_table(spark, data_dir, "forecast_requests")
    universe = read_table(spark, data_dir, "ticker_universe")
    return requests.build_traffic_job(
        stream, universe, output or new_run_folder(spark, "stream")
    ).catch_up()
