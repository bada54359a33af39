"""Queries for ingesting, filtering and storing bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs import ingest
from barcast.jobs.training import TRAINING_END, TRAINING_START
from barcast.operators.adjustments import back_adjust, reconcile
from barcast.operators.bars import deduplicate_bars, select_bars
from barcast.operators.profiling import profile_coverage
from barcast.plans.inputs import read_deduplicated_bars
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from barcast.session import new_run_folder
from barcast.sources import bar_files
from barcast.sources.tables import read_table


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first bar received for each ticker and date, even if invalid, with the number of copies."""
    return read_deduplicated_bars(spark, data_dir).drop("fetched_at")


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unadjusted exchange bars and back-adjust them for later splits and dividends."""
    return back_adjust(deduplicate_bars(read_table(spark, data_dir, "exchange_bars")))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences in date coverage and price moves between provider bars and adjusted exchange bars."""
    return reconcile(
        read_deduplicated_bars(spark, data_dir), adjusted_bars(spark, data_dir)
    )


def universe_bars(
    spark: SparkSession,
    data_dir: str,
    universe: DataFrame | None = None,
    start: date = TRAINING_START,
    end: date = TRAINING_END,
) -> DataFrame:
    """Return the raw bars for the ticker universe in the training range, including duplicates and invalid bars."""
    ticker_universe = (
        read_table(spark, data_dir, "ticker_universe") if universe is None else universe
    )
    selected_bars = select_bars(
        read_table(spark, data_dir, "daily_bars"), ticker_universe, start, end
    )
    return selected_bars.select("seq", *BAR_KEY, *BAR_VALUE_COLUMNS)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile coverage of the training range for each ticker in the universe, including those with no bars."""
    universe = read_table(spark, data_dir, "ticker_universe")
    bars = select_bars(
        read_table(spark, data_dir, "daily_bars"),
        universe,
        TRAINING_START,
        TRAINING_END,
    )
    return profile_coverage(deduplicate_bars(bars), universe)


def ingest_bar_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV downloads into a typed bar table and quarantine malformed records."""
    output = output or new_run_folder(spark, "ingest")
    ingest.load_files(read_table(spark, data_dir, "bar_files"), output)
    return ingest.file_bar_table(spark, output).read().drop("landed_at")


def bar_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted and rejected lines of every downloaded file, with rejection reasons."""
    return bar_files.file_report(
        bar_files.parse_lines(read_table(spark, data_dir, "bar_files"))
    )


def bar_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the bar store from `daily_bars`, then run an insert-only merge of the CSV downloads."""
    output = output or new_run_folder(spark, "merge")
    ingest.seed_merged_bars(read_table(spark, data_dir, "daily_bars"), output)
    return ingest.merge_files(read_table(spark, data_dir, "bar_files"), output)


def bar_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = TRAINING_END,
) -> DataFrame:
    """Upsert the downloads in monthly batches, keeping the latest version of each bar and flagging restatements."""
    output = output or new_run_folder(spark, "refresh")
    ingest.refresh_monthly(read_table(spark, data_dir, "daily_bars"), output, since)
    return ingest.refreshed_bars(spark, output)
