"""Partition stored tables by ticker and date, so that a batch can prune the files it doesn't need."""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, month, pmod, unix_date

# Number of ticker buckets per write. Each write records its own count, so it can be raised as a table grows.
BUCKETS_SETTING = "spark.barcast.store.buckets"
DEFAULT_BUCKETS = 8
# Tickers are hashed into this many slots, which map to buckets modulo the bucket count.
NUM_HASH_SLOTS = 4096
# SQL sentinel dates for the bounds of an open-ended span.
NO_FIRST_DAY = "DATE'-99999-01-01'"
NO_LAST_DAY = "DATE'+99999-01-01'"
PARTITION_COLUMNS = ("of_buckets", "in_bucket", "in_year")
# SQL expression for a bucket id that is unique across different bucket counts.
BUCKET_ID_SQL = f"(bigint(of_buckets) * {NUM_HASH_SLOTS} + in_bucket)"


class PartitionLayout(NamedTuple):
    """Partitioning by ticker bucket and, if `dated`, by year. Dated files are sorted by month, ticker and day."""

    dated: bool

    @property
    def columns(self) -> tuple[str, ...]:
        """The partition columns."""
        return PARTITION_COLUMNS if self.dated else PARTITION_COLUMNS[:-1]

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for partitioned, sorted output. AQE splits a large partition across several tasks."""
        num_buckets = int(
            df.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        partition_exprs = dict(
            zip(
                self.columns,
                (lit(num_buckets), _hash_slot() % num_buckets, F.year("trade_date")),
            )
        )
        sort_keys = (
            (month("trade_date"), "ticker", "trade_date") if self.dated else ("ticker",)
        )
        rebalanced = df.withColumns(partition_exprs).hint(
            "rebalance", *self.columns[1:]
        )
        return rebalanced.sortWithinPartitions(
            *self.columns, *sort_keys
        ).write.partitionBy(*self.columns)

    def select(
        self, df: DataFrame, spans: DataFrame, bucket_counts: set[int]
    ) -> DataFrame:
        """Filter `df` to the rows within `spans`, which has one row per ticker and should be cheap to read twice.

        Spark can't prune files from a join with `spans`, so it is first aggregated per hash slot and turned into a
        partition filter covering each of the `bucket_counts` that the writes used. The filter avoids SQL lambdas:
        Spark prunes several scans concurrently, and their threads would share the lambda variable.
        """
        requested_spans = spans.withColumnRenamed("ticker", "wanted")
        ticker_matches = expr("ticker = wanted")
        if not self.dated:
            slots = [row[0] for row in spans.select(_hash_slot()).distinct().collect()]
            bucket_ids = {
                _bucket_id(slot, num_buckets)
                for slot in slots
                for num_buckets in bucket_counts
            }
            partition_filter = (
                f"{BUCKET_ID_SQL} IN ({', '.join(map(str, bucket_ids))})"
                if bucket_ids
                else "false"
            )
            return df.filter(partition_filter).join(
                requested_spans.select("wanted"), ticker_matches, "left_semi"
            )
        earliest = F.min("first_day")
        latest = F.max("last_day")
        bounds = (
            F.year(earliest),
            F.year(latest),
            unix_date(earliest).alias("first"),
            unix_date(latest).alias("last"),
        )
        slots = spans.groupBy(_hash_slot()).agg(*bounds).collect()
        if not (slots and bucket_counts):
            return df.limit(0)
        min_years, max_years = {}, {}
        for (slot, first_year, last_year, *_), num_buckets in product(
            slots, bucket_counts
        ):
            bucket_id = _bucket_id(slot, num_buckets)
            min_years[bucket_id] = min(first_year, min_years.get(bucket_id, first_year))
            max_years[bucket_id] = max(last_year, max_years.get(bucket_id, last_year))
        partition_filter = f"in_year >= {_bucket_year_sql(min_years)} AND in_year <= {_bucket_year_sql(max_years)}"
        min_day = min(slot.first for slot in slots)
        max_day = max(slot.last for slot in slots)
        date_filter = f"trade_date >= date_from_unix_date({min_day}) AND trade_date <= date_from_unix_date({max_day})"
        join_condition = ticker_matches & expr(
            "trade_date BETWEEN first_day AND last_day"
        )
        return (
            df.filter(partition_filter)
            .filter(date_filter)
            .join(requested_spans, join_condition, "left_semi")
        )


BY_TICKER = PartitionLayout(dated=False)
BY_TICKER_AND_DAY = PartitionLayout(dated=True)


def get_date_spans(df: DataFrame) -> DataFrame:
    """Return each ticker's earliest and latest trade date as `first_day` and `last_day`."""
    return df.groupBy("ticker").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")
    )


def _hash_slot() -> Column:
    return pmod(F.hash("ticker"), lit(NUM_HASH_SLOTS))


def _bucket_id(slot: int, num_buckets: int) -> int:
    return num_buckets * NUM_HASH_SLOTS + slot % num_buckets


def _bucket_year_sql(years: dict[int, int]) -> str:
    return f"try_element_at(map({', '.join(f'{bucket}L, {year}' for bucket, year in years.items())}), {BUCKET_ID_SQL})"
