"""Streaming jobs that maintain tables from incoming bars or downloaded files.

Bars can arrive years late and must still be applied, so no watermark could ever evict their state. The history
is kept in a stored bar table instead, and the jobs in `barcast.jobs.incremental` apply each micro-batch to it.
"""

from functools import partial

from pyspark.sql import DataFrame

from barcast.jobs import incremental, ingest
from barcast.operators.bundles import get_serving_bundles
from barcast.streaming.job import StreamJob


def build_bars_job(bars: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains one bar per ticker and day."""
    return StreamJob(bars, incremental.update_bars, incremental.bar_table, output)


def build_verdicts_job(bars: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains each ticker's data quality issue counts and verdict."""
    return StreamJob(
        bars, incremental.update_verdicts, incremental.verdict_table, output
    )


def build_snapshots_job(bars: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains each ticker's latest close and indicators."""
    return StreamJob(
        bars, incremental.update_snapshots, incremental.snapshot_table, output
    )


def build_features_job(bars: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the labelled feature rows."""
    return StreamJob(
        bars, incremental.update_features, incremental.feature_table, output
    )


def build_model_errors_job(
    bars: DataFrame, bundles: DataFrame, output: str
) -> StreamJob:
    """Build a job that maintains the monthly errors of the serving models, which are fixed for the job's lifetime."""
    update_errors = partial(
        incremental.update_errors, bundles=get_serving_bundles(bundles)
    )
    return StreamJob(bars, update_errors, incremental.error_table, output)


def build_file_ingest_job(files: DataFrame, output: str) -> StreamJob:
    """Build a job that ingests each landed file once and maintains each ticker's load totals."""
    return StreamJob(files, ingest.load_and_count, ingest.load_total_table, output)
