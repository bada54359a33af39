"""Tests that streaming results match batch results regardless of micro-batch boundaries, ordering and restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from barcast.plans.catalog import QUERIES
from barcast.sources.stored_table import StoredTable
from barcast.sources.tables import TABLE_SCHEMAS, stream_table
from barcast.streaming.bars import build_verdicts_job
from tests import market
from tests.compare import assert_same_rows


def make_data_dir_without(target_dir, data_dir: str, streamed_table: str) -> str:
    """Copy all tables except the streamed table to `target_dir` and return its path."""
    for name in TABLE_SCHEMAS.keys() - {streamed_table}:
        market.write_table(target_dir, name, market.read_rows(data_dir, name))
    return str(target_dir)


def fail_after_writes(monkeypatch, write_count: int) -> None:
    """Patch `StoredTable.upsert` to raise as soon as `write_count` writes have completed."""
    original_upsert = StoredTable.upsert
    completed_writes = []

    def failing_upsert(*args):
        completed_writes.append(original_upsert(*args))
        if len(completed_writes) == write_count:
            raise RuntimeError("stopped by the test")
        return completed_writes[-1]

    monkeypatch.setattr(StoredTable, "upsert", failing_upsert)


def bar_batches(rows: list[dict]) -> list[list[dict]]:
    """Split bars into two batches by date, spreading two tickers across both to simulate late-arriving data."""

    def is_in_second_batch(row: dict) -> bool:
        if row["ticker"] in ("COPIED", "FAULTY"):
            return row["seq"] < 0 or row["seq"] % 11 == 0 or row["volume"] is None
        return row["trade_date"] >= date(2024, 11, 29)

    return [
        [row for row in rows if is_in_second_batch(row) == is_second]
        for is_second in (False, True)
    ]


def shuffled_halves(rows: list[dict]) -> list[list[dict]]:
    """Randomly split rows in half, separating the last two rows (duplicates in the requests table)."""
    shuffled = random.Random(1).sample(rows[:-2], len(rows) - 2)
    return [[*shuffled[::2], rows[-2]], [*shuffled[1::2], rows[-1]]]


@pytest.mark.parametrize(
    "name, streamed, writes_before_stop",
    [
        ("stream_bar_ingest", "daily_bars", 1),
        ("stream_quality_gate", "daily_bars", 1),
        ("stream_quality_gate", "daily_bars", 2),
        ("stream_latest_indicators", "daily_bars", 2),
        ("stream_feature_rows", "daily_bars", 1),
        ("stream_model_errors", "daily_bars", 1),
        ("stream_file_ingest", "bar_files", 2),
        ("stream_forecast_requests", "forecast_requests", 1),
        ("stream_request_traffic", "forecast_requests", 1),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, data_dir, expected, tmp_path, monkeypatch, name, streamed, writes_before_stop
):
    input_dir = make_data_dir_without(tmp_path, data_dir, streamed)
    output_dir = str(tmp_path / "output")
    first, second = (bar_batches if streamed == "daily_bars" else shuffled_halves)(
        market.read_rows(data_dir, streamed)
    )
    market.write_table(tmp_path, streamed, first)
    QUERIES[name](spark, input_dir, output_dir)

    market.write_table(tmp_path, streamed, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_writes(patch, writes_before_stop)
        QUERIES[name](spark, input_dir, output_dir)

    assert_same_rows(
        QUERIES[name](spark, input_dir, output_dir), expected[name], tolerance=1e-8
    )


def test_out_of_order_micro_batches_match_batch_quality_audit(
    spark, data_dir, expected, tmp_path
):
    rows = market.read_rows(data_dir, "daily_bars")
    random.Random(2).shuffle(rows)
    batch_count = StoredTable.fold_size + 2
    for offset in range(batch_count):
        market.write_table(tmp_path, "daily_bars", rows[offset::batch_count])
    job = build_verdicts_job(
        stream_table(spark, str(tmp_path), "daily_bars", files_per_batch=1),
        str(tmp_path / "output"),
    )
    query = job.start(interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert len(list(tmp_path.glob("output/live_verdicts/*stream-*"))) == batch_count
    assert_same_rows(job.read(), expected["quality_audit"])
