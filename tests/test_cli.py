"""End-to-end tests for the CLI commands."""

import json
from pathlib import Path

import pytest

from barcast import cli
from barcast.plans.catalog import QUERIES
from barcast.sources.stored_table import read_output
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(
        [*args, "--data", data_dir, "--output", str(tmp_path)]
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_result(run, spark, expected, tmp_path):
    run("query", "accepted_bars")
    assert_same_rows(
        read_output(spark, f"{tmp_path}/result"), expected["accepted_bars"]
    )
    assert ("FAULTY",) in read_output(spark, f"{tmp_path}/rejected_tickers").select(
        "ticker"
    ).collect()


def test_ingest_reports_loaded_count_and_rejections(run, expected, capsys):
    run("ingest")
    stdout = capsys.readouterr().out
    assert (
        f"Loaded {expected['ingest_bar_files'].num_rows} bars" in stdout
        and "bad_header" in stdout
    )


def test_forecast_serves_trained_tickers(run, spark, tmp_path):
    run("train", "--tickers", "RISING", "UNKNOWN", "--end", "2023-12-15")
    summary_df = read_output(spark, f"{tmp_path}/summary", "ticker").select(
        "ticker", "status", "bar_count"
    )
    assert sorted(summary_df.collect()) == [
        ("RISING", "trained", 75),
        ("UNKNOWN", "no_data", 0),
    ]

    run("forecast", "--store", f"{tmp_path}/models", "--from-last-bar")
    ok_rows = (
        read_output(spark, f"{tmp_path}/answers").filter("status = 'ok'").collect()
    )
    assert {(row.ticker, str(row.feature_date)) for row in ok_rows} == {
        ("RISING", "2023-12-21")
    }
    assert read_output(spark, f"{tmp_path}/backtests").count() == 6 * len(ok_rows)
    assert read_output(spark, f"{tmp_path}/chart_series").count() == 3 * 6 * len(
        ok_rows
    )
    responses = [
        json.loads(line)
        for file in tmp_path.glob("responses/*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sum("success" in response["body"] for response in responses) == len(ok_rows)
