"""Test that shards cover contiguous key ranges and are balanced by byte size within the requested tolerance."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from barcast.llm.queries import shard_manifest
from barcast.llm.sharding import shard_by_bytes, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    make_prose,
    sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


def sort_and_check_slots(rows: list) -> list:
    """Return the rows sorted by shard and slot, asserting that each shard's slots are consecutive from zero."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return rows


def assert_balanced(rows: list, num_shards: int, tolerance: float) -> None:
    offsets = [0, *accumulate(row.size for row in sort_and_check_slots(rows))]
    for shard in range(1, num_shards):
        target_offset, actual_offset = offsets[-1] * shard / num_shards, sum(
            row.size for row in rows if row.shard < shard
        )
        assert (
            abs(actual_offset - target_offset)
            <= max(
                tolerance * offsets[-1] / num_shards,
                min(abs(offset - target_offset) for offset in offsets),
            )
            + 1e-6
        )


def test_query_produces_balanced_shards_on_sample_data(spark):
    manifest_df = shard_manifest(spark, sample_dir("sf0.1"))
    assert get_physical_plan(manifest_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(manifest_df)
    rows = manifest_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows("documents", "sf0.1")
    }
    assert sorted(row[:4] for row in rows) == [
        (n, len(text) + 16, zlib.crc32(text), "bytes")
        for n, text in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert_balanced(rows, 40, 0.005)


def test_large_duplicate_group_is_split_and_order_is_independent_of_partitioning(spark):
    documents = make_df(
        spark, [(n, make_prose(0 if n % 3 == 0 else n, 20)) for n in range(900)]
    )
    baseline = shard_by_bytes(documents, 9, tolerance=0).collect()
    assert_balanced(baseline, 9, 0)
    assert len({row.shard for row in baseline if row.text == make_prose(0, 20)}) in (
        3,
        4,
        5,
    )
    assert sort_and_check_slots(
        shard_by_bytes(
            documents.repartition(5), 9, tolerance=0, part_bytes=4000
        ).collect()
    ) == sort_and_check_slots(baseline)


def test_custom_string_key_sorts_edge_case_rows_and_colocates_equal_keys(
    spark, tmp_path
):
    keys = [
        None,
        "",
        "a",
        "a",
        "a",
        "ab",
        "abc",
        "ab😀",
        "ab\uffff",
        "b'\"\\",
        "é",
        "z" * 300,
        "z" * 301,
    ]
    rows = [
        (n % 11 or None, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)], key)
        for n, key in enumerate(keys * 2)
    ]
    documents = with_conflicting_columns(make_df(spark, [*rows, rows[3]]))
    sharded_df = shard_by_bytes(documents, 5, key=col("source"), tolerance=0)
    assert sharded_df.columns == documents.columns
    actual = sort_and_check_slots(sharded_df.collect())
    assert [row.source or "" for row in actual] == sorted(
        row[2] or "" for row in [*rows, rows[3]]
    )
    assert len({(row.source or "", row.shard) for row in actual}) == len(set(keys)) - 1
    assert all(
        row.size == len((row.text or "").encode()) + 16 and row.key == "extra"
        for row in actual
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert [row.source for row in sort_and_check_slots(written_rows) if row.source] == [
        row.source for row in actual if row.source
    ]


@pytest.mark.parametrize(
    "texts",
    [[], ["a"], ["a", "b" * 3_000_000, "c"]],
    ids=["empty", "single", "one huge"],
)
def test_fewer_rows_than_shards(spark, texts):
    rows = shard_by_bytes(make_df(spark, list(enumerate(texts))), 4).collect()
    assert sorted(row.text for row in rows) == texts and all(
        0 <= row.shard < 4 for row in rows
    )
    assert_balanced(rows, 4, 0.005)
