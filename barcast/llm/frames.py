"""Small DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Iterable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, from_json, inline, lit

MAX_BROADCAST_ROWS = 1_000_000


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row. Catalyst would otherwise inline it into every filter and lambda that uses it."""
    return explode(array(expr))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `df` has at most `max_rows` rows. Assumes a few numeric columns."""
    return broadcast(df) if df.count() <= max_rows else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Semi-join with `keys_df` if it is small enough to broadcast, so a later join doesn't shuffle unmatched rows."""
    return (
        df.join(broadcast(keys_df.select(key)), key, "left_semi")
        if keys_df.count() <= max_keys
        else df
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single value instead of one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(rows, f"struct<{schema}>"))
    )


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold in (0, 1] to a fraction, so that counts can be compared with it without rounding error."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(10_000)
