"""Queries for data quality auditing and profiling of the raw bars."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barcast.jobs.audit import assess, run_audit
from barcast.operators import profiling, quality
from barcast.operators.jumps import detect_jumps
from barcast.plans.inputs import read_deduplicated_bars
from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from barcast.session import new_run_folder, stage
from barcast.sources import exports
from barcast.sources.stored_table import overwrite_table
from barcast.sources.tables import read_table


def quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each ticker's issue counts and audit result, and write the deduplicated bars, failing rows and reports."""
    return run_audit(
        read_table(spark, data_dir, "daily_bars"),
        output or new_run_folder(spark, "audit"),
    ).verdicts


def quality_issues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per failing bar and issue type, and write the rows as CSV per ticker and issue type."""
    output = output or new_run_folder(spark, "audit")
    audit = assess(read_table(spark, data_dir, "daily_bars"), output)
    audit.write_issues(output)
    return quality.issues(audit.bars, audit.kept)


def quality_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Write a text report for each ticker with issues. `created_at` defaults to the latest fetch timestamp."""
    if created_at is None:
        created_at = read_table(spark, data_dir, "daily_bars").agg(
            F.max("fetched_at")
        ).first()[0] or datetime.now(UTC)
    audit_results = stage(quality.audit(read_deduplicated_bars(spark, data_dir)))
    reports = quality.reports(audit_results, created_at)
    audited_tickers = audit_results.withColumn("has_files", expr(quality.HAS_ISSUES))
    exports.write_reports(
        reports, audited_tickers, f"{output or new_run_folder(spark, 'audit')}/reports"
    )
    return reports


def accepted_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated bars for tickers that pass the audit, and write failing tickers to `rejected_tickers`."""
    deduplicated_bars = stage(read_deduplicated_bars(spark, data_dir))
    output = output or new_run_folder(spark, "gate")
    rejected_tickers = overwrite_table(
        f"{output}/rejected_tickers",
        quality.audit(deduplicated_bars).filter("NOT passed"),
    )
    return quality.passing(deduplicated_bars, rejected_tickers).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per trading day to distinguish feed-wide outages from ticker-specific problems."""
    return quality.feed_quality(read_deduplicated_bars(spark, data_dir))


def duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the duplicate bars for each ticker and date are identical or conflicting."""
    return profiling.profile_duplicate_days(read_table(spark, data_dir, "daily_bars"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by ticker and column, including their date range and longest consecutive run."""
    return profiling.profile_missing_values(read_deduplicated_bars(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, which silently lengthen the time span of indicator windows."""
    return profiling.find_gaps(read_table(spark, data_dir, "daily_bars"))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier price moves, such as bad ticks and unadjusted splits, that pass the audit but distort models."""
    return detect_jumps(read_deduplicated_bars(spark, data_dir))
