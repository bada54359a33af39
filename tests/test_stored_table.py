"""Tests for StoredTable upserts, deletes, compaction and interrupted writes."""

from dataclasses import replace
from pathlib import Path

import pytest

from barcast.sources.stored_table import (
    StoredTable,
    latest_write_wins,
    overwrite_table,
    read_output,
    build_replacement_rows,
    upsert_into,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        str(tmp_path / "table"),
        "key int, value int, deleted boolean",
        latest_write_wins("key"),
    )


@pytest.fixture
def rows(spark):
    """Return a function that builds a DataFrame from a dict, where a None value marks the key as deleted."""

    def build_df(values: dict):
        values_sql = ", ".join(
            f"({key}, {value or 0}, {value is None})" for key, value in values.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(key, value, deleted)")

    return build_df


def collect_as_dict(df) -> dict:
    pairs = df.select("key", "value").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_table_without_writes_is_empty(spark, table):
    assert not table.exists() and collect_as_dict(table.read()) == {}
    with pytest.raises(FileNotFoundError):
        read_output(spark, table.path)


def test_upsert_inserts_updates_and_deletes_with_snapshot_isolation(table, rows):
    table.upsert(rows({1: 10, 2: 20, 3: 30}))
    snapshot = table.read()
    table.upsert(rows({2: 21, 3: None, 4: 40}))
    assert collect_as_dict(table.read()) == {1: 10, 2: 21, 4: 40}
    assert collect_as_dict(table.read(lambda df: df.filter("key IN (2, 3)"))) == {2: 21}
    assert collect_as_dict(snapshot) == {1: 10, 2: 20, 3: 30}
    assert collect_as_dict(table.replace(rows({5: 50}))) == {5: 50}


def test_batch_writes_are_atomic_and_idempotent(table, rows):
    table.upsert(rows({1: 10}), "first")
    table.upsert(rows({1: 99}), "second")
    # Remove the _SUCCESS marker to simulate a write that failed just before committing.
    next(Path(table.path).glob("*.second/_SUCCESS")).unlink()
    assert collect_as_dict(table.read()) == {1: 10}

    table.upsert(rows({1: 11}), "second")
    assert collect_as_dict(table.upsert(rows({1: 12}), "first")) == {1: 10}
    assert collect_as_dict(table.read()) == {1: 11}


def test_compaction_preserves_rows_and_deletes_in_fewer_folders(table, rows):
    table = replace(table, fold_size=2)
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {3: 3}, {1: 4}, {4: 5}, {2: None}, {4: 6}, {5: 7}]
    ):
        table.upsert(rows(changes), f"batch.{batch_id}")
    table.upsert(rows({1: 1, 2: 2}), "batch.0")
    assert collect_as_dict(table.read()) == {1: 4, 3: 3, 4: 6, 5: 7}

    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_folders = {Path(folder).name for folder in table.superseded_folders()}
    assert len(active_folders) == 3
    assert (
        superseded_folders
        == {folder.name for folder in Path(table.path).iterdir()} - active_folders
    )


def test_read_output_does_not_require_schema(spark, table, rows):
    upsert_into(table.path, rows({1: 10, 2: 20}), "key")
    upsert_into(table.path, rows({2: 21}), "key")
    assert collect_as_dict(read_output(spark, table.path, "key")) == {1: 10, 2: 21}
    overwrite_table(table.path, rows({3: 30}))
    assert collect_as_dict(read_output(spark, table.path)) == {3: 30}


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, table, rows):
    upsert_into(
        table.path,
        spark.range(6).selectExpr("int(id % 3) AS key", "int(id) AS value"),
        "key",
    )
    upsert_into(
        table.path,
        build_replacement_rows(
            rows({1: 0, 2: 0}).select("key"), rows({1: 10}).drop("deleted")
        ),
        "key",
    )
    assert sorted(read_output(spark, table.path, "key").collect()) == [
        (0, 0),
        (0, 3),
        (1, 10),
    ]
