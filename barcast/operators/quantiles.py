"""Market-wide quantiles from mergeable sketches, so that no task holds a whole column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    median,
    percentile_approx,
    posexplode,
)

from barcast.schemas import FEATURES

# The sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def compute_bin_edges(df: DataFrame, bins: int = 255) -> DataFrame:
    """Compute the approximate edges that split each feature into `bins` equal-frequency bins."""
    probabilities = expr(
        f"array({', '.join(f'{edge}D / {bins}' for edge in range(1, bins))})"
    )
    quantiles = (
        df.unpivot([], list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("value", probabilities, PERCENTILE_ACCURACY).alias(
                "edges"
            ),
        )
    )
    return quantiles.select(
        "*", posexplode("edges").alias("position", "edge_value")
    ).select(
        "feature", (col("position") + 1).alias("edge_no"), "row_count", "edge_value"
    )


def median_per_model(df: DataFrame, column: str) -> DataFrame:
    """Compute the exact `median_<column>` for each model in two passes.

    Spark's median holds every distinct value of a group in one buffer. To limit its size, approximate percentiles
    first bound the median, and values are then clamped to those bounds, which leaves the median unchanged.
    """
    margin = 2 / PERCENTILE_ACCURACY
    bounds = percentile_approx(
        column, [0.5 - margin, 0.5 + margin], PERCENTILE_ACCURACY
    )
    model_bounds = df.groupBy("model").agg(bounds.alias("bracket"))
    clamped = least(greatest(column, col("bracket")[0]), col("bracket")[1])
    # Safe to broadcast: there is one row for each of the six model families.
    joined = df.dropna(subset=column).join(broadcast(model_bounds), "model")
    return joined.groupBy("model").agg(median(clamped).alias(f"median_{column}"))
