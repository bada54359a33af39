"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993), implemented with DataFrame functions only.

The splitter search reads only keys and sizes. Each pass computes the exact byte count below a set of probes, and the
next pass refines only the bins that still contain an out-of-tolerance splitter. The documents are then shuffled
once.
"""

import os.path
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from barcast.llm.frames import literal_array
from barcast.session import stage

ROW_OVERHEAD = 16
PART_BYTES = 1 << 30


class HistogramBin(NamedTuple):
    """The key range, byte size and row count of all rows that share a key prefix."""

    lowest: str
    highest: str
    bytes: int
    rows: int


class Splitter(NamedTuple):
    """A partition boundary: the partition's minimum key and the number of rows before it."""

    key: str
    rows_below: int


def content_key() -> Column:
    """Build a sort key that orders documents pseudo-randomly but keeps identical texts adjacent."""
    hashes = (xxhash64(coalesce("text", lit(""))), xxhash64("doc_id"))
    return concat(*(lpad(F.hex(value), 16, "0") for value in hashes))


def shard_by_bytes(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Range-partition the documents into shards by a string `key`, adding or replacing `size`, `shard` and `slot`.

    `size` is the text's UTF-8 byte length (0 if null) plus 16. `slot` is the zero-based row index within the shard, in
    key order. Each boundary is within `tolerance` (a fraction of the shard size) of its ideal position, or else at the
    nearest key change, so a shard is empty only if individual keys exceed the shard size. Null keys are treated as
    empty strings, and rows with equal keys stay together in unspecified order. With the default `content_key`, this
    applies only to rows with the same id and text; a group of identical texts is split only where needed for balance.
    Shards are sorted in partitions of about `part_bytes`, one per task.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("There must be a shard, and the tolerance can't be negative.")
    keyed_df = documents.select(
        struct("*").alias("row"),
        coalesce(content_key() if key is None else key, lit("")).alias("key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD).alias(
            "size"
        ),
    )
    key_sizes = stage(keyed_df.select("key", "size"))
    histogram = _compute_histogram(key_sizes, lit(""))
    total_bytes = sum(hist_bin.bytes for hist_bin in histogram)
    parts_per_shard = max(1, ceil(total_bytes / num_shards / part_bytes))
    num_parts = num_shards * parts_per_shard
    # Boundaries within a shard only affect parallelism, so they can use a much looser tolerance.
    targets = [
        (
            total_bytes * part_id / num_parts,
            (
                total_bytes / num_parts / 4
                if part_id % parts_per_shard
                else total_bytes / num_shards * tolerance
            ),
        )
        for part_id in range(1, num_parts)
    ]
    splitters = [Splitter("", 0), *find_splitters(key_sizes, histogram, targets)]

    part_id = col("part")
    row_offsets = literal_array([splitter.rows_below for splitter in splitters], "long")
    shard = expr(f"int(part div {parts_per_shard})")
    index_in_part = row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    slot = (
        get(row_offsets, part_id)
        - get(row_offsets, shard * parts_per_shard)
        + index_in_part
    )
    with_part_id = keyed_df.withColumn(
        "part", _find_floor_index([splitter.key for splitter in splitters], col("key"))
    )
    partitioned = with_part_id.repartitionById(num_parts, "part").withColumn(
        "slot", slot
    )
    row = (
        col("row")
        .withField("size", col("size"))
        .withField("shard", shard)
        .withField("slot", col("slot"))
    )
    return partitioned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `shard_by_bytes` output to a new directory per shard. Reading files in name order gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    key_sizes: DataFrame,
    histogram: list[HistogramBin],
    targets: list[tuple[float, float]],
) -> list[Splitter]:
    """Find a splitter for each (byte offset, max error) target, omitting any that fall past the last key."""
    while True:
        edges = [0, *accumulate(hist_bin.bytes for hist_bin in histogram)]
        nearest_edges, bins_to_refine = [], set()
        for target, max_error in targets:
            upper = bisect_left(edges, target)
            edge = (
                upper - 1
                if upper and target - edges[upper - 1] < edges[upper] - target
                else upper
            )
            nearest_edges.append(edge)
            if (
                abs(edges[edge] - target) > max_error
                and histogram[upper - 1].lowest != histogram[upper - 1].highest
            ):
                bins_to_refine.add(histogram[upper - 1])
        if not bins_to_refine:
            row_offsets = [0, *accumulate(hist_bin.rows for hist_bin in histogram)]
            return [
                Splitter(histogram[edge].lowest, row_offsets[edge])
                for edge in nearest_edges
                if edge < len(histogram)
            ]
        histogram = sorted(
            [
                *(set(histogram) - bins_to_refine),
                *_compute_histogram(key_sizes, _probe_prefix(bins_to_refine)),
            ]
        )


def _probe_prefix(bins: set[HistogramBin]) -> Column:
    """Return the probe for each key in these bins: the bin's common prefix plus the key's next character."""
    prefixes_by_length = defaultdict(list)
    for hist_bin in bins:
        prefix = os.path.commonprefix([hist_bin.lowest, hist_bin.highest])
        prefixes_by_length[len(prefix)].append(prefix)
    key = col("key")
    return coalesce(
        *(
            when(key.substr(1, n).isin(prefixes), key.substr(1, n + 1))
            for n, prefixes in prefixes_by_length.items()
        )
    )


def _compute_histogram(key_sizes: DataFrame, probe: Column) -> list[HistogramBin]:
    probed = key_sizes.withColumn("probe", probe).filter("probe IS NOT NULL")
    bins = probed.groupBy("probe").agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return [HistogramBin(*row[1:]) for row in bins.collect()]


def _find_floor_index(sorted_keys: list[str], key: Column) -> Column:
    """Binary search for the index of the last entry that is less than or equal to `key`."""
    entries = literal_array(sorted_keys, "string")
    steps = lit([1 << bit for bit in reversed(range(len(sorted_keys).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(entries, index + step) <= key, index + step
        ).otherwise(index),
    )
