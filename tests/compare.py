"""Helpers for running the reference SQL in DuckDB and comparing tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.plans import sql
from barcast.sources.tables import TABLE_SCHEMAS


class SqlResults:
    """Results of the reference SQL for one data directory. Each is computed once and cached."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        for step, query in sql.resolve_steps(name).items():
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{query}")
        return self.connection.table(name).to_arrow_table()


def group_by_series(
    table: pa.Table, key: str = "ticker", order_by: str = "trade_date"
) -> dict[object, pd.DataFrame]:
    """Split the table into one pandas DataFrame per key, sorted by `order_by`."""
    return {
        value: group.sort_values(order_by).reset_index(drop=True)
        for value, group in table.to_pandas().groupby(key)
    }


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles may differ by `tolerance`, relative or absolute."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in doubles_last
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            actual_col, expected_col = (
                actual_col.drop_null().to_numpy(),
                expected_col.cast(pa.float64()).drop_null().to_numpy(),
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name
