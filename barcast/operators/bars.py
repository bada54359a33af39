"""Filter raw bars and deduplicate them to one bar per ticker and day.

Downloads can repeat any number of times, so the raw data can be heavily skewed toward one ticker or
even one day. `deduplicate_bars` uses partial aggregation before the shuffle and returns at most one
row per ticker and calendar day. All per-ticker processing runs after it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, pmod, xxhash64

from barcast.schemas import BAR_KEY, BAR_VALUE_COLUMNS

DEDUP_SALT_BUCKETS = 256


def distinct_tickers(universe: DataFrame) -> DataFrame:
    """Return the distinct tickers in the manually maintained universe."""
    return universe.select("ticker").distinct()


def select_bars(
    bars: DataFrame, universe: DataFrame, start: date, end: date
) -> DataFrame:
    """Filter bars to the tickers in `universe`, from `start` (inclusive) to `end` (exclusive)."""
    in_range = (col("trade_date") >= start) & (col("trade_date") < end)
    return bars.filter(in_range).join(universe.select("ticker"), "ticker", "left_semi")


def earliest_record_aggregates() -> list[Column]:
    """Return aggregates that select the row with the lowest `seq`. It is unique, so all values come from the same row."""
    return [
        F.min("seq").alias("seq"),
        *(
            min_by(name, "seq").alias(name)
            for name in (*BAR_VALUE_COLUMNS, "fetched_at")
        ),
    ]


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the row with the lowest `seq` per ticker and day, and count the input rows in `copies`."""
    return bars.groupBy(*BAR_KEY).agg(
        *earliest_record_aggregates(), count("*").alias("copies")
    )


def merge_deduplicated_bars(deduplicated_bars: DataFrame) -> DataFrame:
    """Merge the `deduplicate_bars` output of several batches, deduplicating across them and summing `copies`."""
    return deduplicated_bars.groupBy(*BAR_KEY).agg(
        *earliest_record_aggregates(), F.sum("copies").alias("copies")
    )


def build_bar_versions(bars: DataFrame) -> DataFrame:
    """Return every version of each deduplicated bar, valid from `fetched_at` until `displaced_at`.

    A version is superseded when a row with a lower `seq` is fetched; `displaced_at` is null for the current version.
    A salted first pass drops rows that were never current, so a heavily duplicated day does not skew a partition.
    """
    versions = bars
    for partition_keys in (
        (*BAR_KEY, pmod(xxhash64("seq"), lit(DEDUP_SALT_BUCKETS))),
        BAR_KEY,
    ):
        lower_seq_window = (
            Window.partitionBy(*partition_keys)
            .orderBy("seq")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        versions = versions.withColumn(
            "displaced_at", F.min("fetched_at").over(lower_seq_window)
        ).filter("displaced_at IS NULL OR fetched_at < displaced_at")
    return versions
