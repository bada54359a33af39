"""Tests that a `working_tables` context, micro-batch or CLI command removes only its own staged tables on exit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from barcast import cli
from barcast.session import run_concurrently, get_shared_folder, stage, working_tables
from barcast.sources.stored_table import StoredTable, read_output
from barcast.streaming.job import StreamJob
from tests.compare import assert_same_rows


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def list_staging_folders(spark) -> set[Path]:
    return {
        path
        for prefix in ("staged", "working")
        for path in Path(get_shared_folder(spark)).glob(f"{prefix}-*")
    }


def test_context_cleans_up_only_tables_staged_by_it_or_its_threads(spark):
    existing_df = stage(spark.range(3))
    with working_tables(spark):
        outer_dfs = run_concurrently(
            lambda: stage(existing_df), lambda: stage(spark.range(4))
        )
        with working_tables(spark):
            inner_df = stage(outer_dfs[0])
        assert not get_table_folder(inner_df).exists()
        assert [df.count() for df in outer_dfs] == [3, 4]
    assert not any(get_table_folder(df).exists() for df in outer_dfs)
    assert stage(existing_df).count() == 3


def test_context_cleans_up_staged_tables_on_failure(spark):
    before = list_staging_folders(spark)
    with pytest.raises(RuntimeError, match="stopped by the test"), working_tables(
        spark
    ):
        stage(spark.range(3))
        raise RuntimeError("stopped by the test")
    assert list_staging_folders(spark) == before


def test_stream_does_not_leak_staged_tables(spark, tmp_path):
    def open_numbers_table(session, output_dir: str) -> StoredTable:
        return StoredTable(session, f"{output_dir}/numbers", "id long")

    def upsert_batch(df, output_dir: str, batch_id: str) -> None:
        open_numbers_table(spark, output_dir).upsert(stage(df), batch_id)

    spark.range(6, numPartitions=3).write.parquet(f"{tmp_path}/feed")
    stream_df = (
        spark.readStream.schema("id long")
        .options(maxFilesPerTrigger=1)
        .parquet(f"{tmp_path}/feed")
    )
    before = list_staging_folders(spark)
    assert (
        StreamJob(stream_df, upsert_batch, open_numbers_table, f"{tmp_path}/output")
        .catch_up()
        .count()
        == 6
    )
    assert list_staging_folders(spark) == before


def test_cli_command_cleans_up_staged_tables_and_preserves_output(
    spark, data_dir, expected, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    before = list_staging_folders(spark)
    cli.main(["query", "request_status", "--data", data_dir, "--output", str(tmp_path)])
    assert list_staging_folders(spark) == before
    assert_same_rows(
        read_output(spark, f"{tmp_path}/result"), expected["request_status"]
    )
