"""Standardisation and principal components, fitted per series on its training rows only."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    zip_with,
)

from barcast.functions.vectors import standardised_features, weighted_features
from barcast.operators.moments import (
    covariance_matrices,
    compute_moments,
    real_deviation,
)
from barcast.schemas import FEATURES, PCA_TYPE, TICKER_KEY
from barcast.session import materialize

MIN_TRAIN_ROWS = 5
VARIANCE_TO_KEEP = 0.95
LOADING_TIE_TOLERANCE = 1e-10
# Eigendecomposition makes several copies of each matrix, so batches are processed in chunks of this size.
MATRIX_BATCH_SIZE = 256


class TrainingSet(NamedTuple):
    """Feature `rows` with a train/test split, and `fits`: the moments, `scaler` and `pca` of each trainable series."""

    rows: DataFrame
    fits: DataFrame
    keys: Sequence[str]


def with_scaler(group_moments: DataFrame) -> DataFrame:
    """Add `scaler`: each feature's mean and scale (its population standard deviation, or 1 if it is constant)."""
    means, stddevs = (
        F.slice(name, 1, len(FEATURES)) for name in ("means", "deviations")
    )
    scales = zip_with(
        means,
        stddevs,
        lambda mean, stddev: coalesce(real_deviation(mean, stddev), lit(1.0)),
    )
    return group_moments.withColumn(
        "scaler", struct(means.alias("means"), scales.alias("scales"))
    )


def scaled_covariances(covariance: pa.Array, scales: pa.Array) -> np.ndarray:
    """Return a batch of covariance matrices with the features scaled and the target unscaled."""
    feature_scales = scales.flatten().to_numpy().reshape(-1, len(FEATURES))
    return covariance_matrices(
        covariance, np.column_stack([feature_scales, np.ones(len(feature_scales))])
    )


def with_components(
    scalers: DataFrame, variance_to_keep: float = VARIANCE_TO_KEEP
) -> DataFrame:
    """Add `pca`: the fewest components that explain more than `variance_to_keep` of the scaled variance.

    Each component's sign is chosen so that its largest-magnitude loading (the first, if tied) is positive.
    """

    def decompose(covariance: pa.Array, scales: pa.Array) -> pa.Array:
        variances, axes = np.linalg.eigh(
            scaled_covariances(covariance, scales)[:, :-1, :-1]
        )
        variances = variances[:, ::-1].clip(min=np.finfo(float).tiny)
        axes = axes.transpose(0, 2, 1)[:, ::-1]
        explained_ratios = variances / variances.sum(axis=1, keepdims=True)
        is_retained = (
            explained_ratios.cumsum(axis=1) - explained_ratios <= variance_to_keep
        )
        loadings = axes[is_retained]
        max_indices = (
            np.abs(loadings)
            >= np.abs(loadings).max(axis=1, keepdims=True) - LOADING_TIE_TOLERANCE
        ).argmax(axis=1)
        loadings *= np.sign(np.take_along_axis(loadings, max_indices[:, None], axis=1))
        offsets = pa.array(np.append(0, is_retained.sum(axis=1).cumsum()), pa.int32())
        fields = (
            pa.array(list(loadings), pa.list_(pa.float64())),
            pa.array(explained_ratios[is_retained]),
        )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, field) for field in fields],
            ["components", "explained"],
        )

    @arrow_udf(PCA_TYPE)
    def fit_pca(covariance: pa.Array, scales: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + MATRIX_BATCH_SIZE)
            for start in range(0, len(scales) or 1, MATRIX_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [decompose(covariance[chunk], scales[chunk]) for chunk in chunks]
        )

    return scalers.withColumn("pca", fit_pca("covariance", "scaler.scales"))


def fit_preprocessing(
    split_df: DataFrame, keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Compute the moments, `scaler` and `pca` for every series with at least `MIN_TRAIN_ROWS` training rows."""
    trainable = compute_moments(split_df.filter("split = 'train'"), keys).filter(
        col("row_count") >= MIN_TRAIN_ROWS
    )
    return with_components(with_scaler(trainable))


def build_training_set(
    split_df: DataFrame, keys: Sequence[str] = TICKER_KEY
) -> TrainingSet:
    """Pair the rows with the preprocessing fitted on them. `split_df` should be cheap to read more than once."""
    return TrainingSet(split_df, fit_preprocessing(split_df, keys), keys)


def prepare_training(
    split_df: DataFrame, keys: Sequence[str] = TICKER_KEY
) -> TrainingSet:
    """Materialize the rows and build a training set, so steps that both fit and transform compute them only once."""
    return build_training_set(materialize(split_df), keys)


def scale_features(
    df: DataFrame, fits: DataFrame, keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Join rows to their series' fit, and standardise their features with its `scaler`."""
    return df.join(fits, list(keys)).withColumns(standardised_features())


def project_onto_components(training: TrainingSet) -> DataFrame:
    """Compute every row's `score` on each retained principal component of its series."""
    df, fits, keys = training
    scaled = scale_features(df, fits.select(*keys, "scaler", "pca.components"), keys)
    return scaled.select(
        "*", posexplode_outer("components").alias("position", "loadings")
    ).select(
        *keys,
        "trade_date",
        (col("position") + 1).alias("component_no"),
        "split",
        weighted_features("loadings").alias("score"),
    )


def explode_scalers(fits: DataFrame, keys: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Explode each scaler into one row per feature."""
    position = col("position")
    return fits.select(
        "*", posexplode(lit(list(FEATURES))).alias("position", "feature")
    ).select(
        *keys,
        "feature",
        (position + 1).alias("feature_no"),
        col("row_count").alias("train_rows"),
        col("scaler.means")[position].alias("mean_value"),
        col("scaler.scales")[position].alias("scale_value"),
    )


def explode_loadings(fits: DataFrame, keys: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Explode each component into one row per loading, with its explained and cumulative variance ratios."""
    components = fits.select(
        "*", posexplode_outer("pca.components").alias("position", "loadings")
    ).select(
        *keys,
        "loadings",
        (col("position") + 1).alias("component_no"),
        expr("pca.explained[position]").alias("explained_ratio"),
        expr(
            "aggregate(slice(pca.explained, 1, position + 1), 0D, (a, b) -> a + b)"
        ).alias("cumulative_ratio"),
    )
    return components.select(
        "*", posexplode("loadings").alias("position", "loading")
    ).select(
        *keys,
        "component_no",
        (col("position") + 1).alias("feature_no"),
        "loading",
        "explained_ratio",
        "cumulative_ratio",
    )
