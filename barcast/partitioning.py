"""Partitioning and salting helpers that balance work across tasks, even when keys are skewed."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from barcast.session import stage

MIN_SHARDS_PER_GROUP = 8

Regroup = Callable[[DataFrame, list[str]], DataFrame]


def repartition_for_compute(
    rows: DataFrame, *keys: Column | str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by key for work that is expensive relative to its input size, such as model fitting or file I/O.

    Adaptive query execution (AQE) would coalesce these small partitions, but respects an explicit partition count.
    """
    spark = rows.sparkSession
    min_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    return rows.repartition(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions), *keys
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with a potentially skewed join key to a lookup table with one row per key.

    AQE only splits a skewed join when both sides come directly from a shuffle, which is not the case after an
    aggregation on the join key. The rebalance hint adds that shuffle and lets Spark broadcast a small lookup table.
    """
    return rows.join(lookup.hint("rebalance"), list(on), how)


def _repartition(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(*keys)


def spread_hot_groups(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Shuffle only the keys with multiple shard groups. As a `regroup` callback, this scans the shared rows twice."""
    return groups.filter("shards <= step").union(
        groups.filter("shards > step").repartition(*keys)
    )


class ShardedRows(NamedTuple):
    """The salted side of a join.

    `rows` starts with the join keys (`on`) and the `shard` salt. `demand` holds each key's shard count in `shards`.
    """

    rows: DataFrame
    demand: DataFrame
    on: list[str]

    def copies(
        self, shared_rows: DataFrame, regroup: Regroup = _repartition
    ) -> DataFrame:
        """Replicate the shared rows to every shard of their key, in two stages to spread a hot key across tasks.

        The first stage creates one copy per shard group; only the hottest keys have more than one group. `regroup`
        must partition those copies by the given columns, and may also run computation common to a group's shards.
        """
        group_size_expr = (
            f"greatest(int(ceil(sqrt(shards))), {MIN_SHARDS_PER_GROUP}) AS step"
        )
        with_shard_counts = shared_rows.join(self.demand, self.on).selectExpr(
            "*", group_size_expr
        )
        groups = with_shard_counts.selectExpr(
            "*", "explode(sequence(0, shards - 1, step)) AS first_shard"
        )
        shard_id = expr(
            "explode(sequence(first_shard, least(first_shard + step, shards) - 1))"
        )
        return (
            regroup(groups, [*self.on, "first_shard"])
            .withColumn("shard", shard_id)
            .drop("shards", "step", "first_shard")
        )

    def join(
        self, shared_rows: DataFrame, regroup: Regroup = _repartition
    ) -> DataFrame:
        """Join the salted rows to the replicated shared rows. The result stays partitioned by key and shard."""
        return self.rows.hint("merge").join(
            self.copies(shared_rows, regroup), [*self.on, "shard"]
        )


def shard(rows: DataFrame, on: Sequence[str], rows_per_shard: int) -> ShardedRows:
    """Split each key's rows into shards of roughly `rows_per_shard` rows. The rows must be distinct.

    This salts a join in which each row fans out over its key's data, such as requests joined to their ticker's bars.
    That work happens after the join, so AQE cannot detect the skew. Most keys get a single shard.
    """
    shard_count = expr(f"int(ceil(count(*) / {rows_per_shard})) AS shards")
    shards_per_key = rows.groupBy(*on).agg(shard_count)
    shard_id = pmod(xxhash64(*rows.columns), "shards").cast("int").alias("shard")
    non_key_columns = [name for name in rows.columns if name not in on]
    salted_rows = stage(
        join_skewed_lookup(rows, shards_per_key, on, "inner").select(
            *on, shard_id, *non_key_columns, "shards"
        )
    )
    return ShardedRows(
        salted_rows.drop("shards"),
        salted_rows.select(*on, "shards").distinct(),
        list(on),
    )
