"""Expressions that apply the parameter arrays of a fitted scaler, PCA or linear model to the feature columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barcast.schemas import FEATURES


def standardised_features() -> dict[str, Column]:
    """Standardise each feature column using the row's `scaler`."""
    return {
        name: expr(f"({name} - scaler.means[{i}]) / scaler.scales[{i}]")
        for i, name in enumerate(FEATURES)
    }


def weighted_features(weights: str) -> Column:
    """Return the dot product of the feature columns and an array column, unrolled to enable Spark codegen."""
    return expr(
        " + ".join(f"{name} * {weights}[{i}]" for i, name in enumerate(FEATURES))
    )
