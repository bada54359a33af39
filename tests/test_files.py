"""Tests for job file I/O: downloads, quarantine, audit evidence and exports."""

import csv
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from barcast.sources.tables import read_table


def read_csv_rows(csv_dir) -> list[dict]:
    return [
        row
        for file in sorted(csv_dir.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_read_table_raises_on_missing_or_corrupt_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "daily_bars")
    (tmp_path / "daily_bars.parquet").write_text(
        "made-up text in place of a Parquet file"
    )
    with pytest.raises(Py4JJavaError):
        read_table(spark, str(tmp_path), "daily_bars").count()
