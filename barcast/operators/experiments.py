"""Backtests and searches that measure how hyperparameters and retraining affect model error."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    trunc,
)

from barcast.learners.neighbours import (
    NEIGHBOURS,
    KnnModel,
    find_approximate_neighbours,
)
from barcast.operators.evaluation import mean_squared_error, r_squared
from barcast.operators.features import (
    select_complete_rows,
    train_size_sql,
    with_indicators,
)
from barcast.operators.moments import compute_moments, compute_prior_moments
from barcast.operators.preprocessing import (
    MIN_TRAIN_ROWS,
    TrainingSet,
    prepare_training,
    with_components,
    with_scaler,
)
from barcast.operators.ridge import (
    ridge_predictions,
    with_ridge,
    with_ridge_on_other_rows,
)
from barcast.operators.training import Learner, Series, apply_per_series
from barcast.schemas import TICKER_KEY
from barcast.session import materialize

MIN_SEARCH_ROWS = 30
MIN_FOLD_ROWS = 30


def build_validation_set(enriched: DataFrame) -> TrainingSet:
    """Split a chronological validation set off the train rows, for tickers with at least 30. Test rows are excluded."""
    train_rows_sql = train_size_sql("feature_rows")
    rows = enriched.filter(f"split = 'train' AND {train_rows_sql} >= {MIN_SEARCH_ROWS}")
    resplit = rows.withColumn(
        "split", expr(f"if(row_no > {train_size_sql(train_rows_sql)}, 'test', 'train')")
    )
    return prepare_training(select_complete_rows(resplit, "split"))


def _select_best_param(predictions: DataFrame, param_col: str) -> DataFrame:
    metrics = predictions.groupBy("ticker", param_col).agg(
        count("*").alias("validation_rows"),
        mean_squared_error("predicted").alias("mse"),
    )
    return metrics.withColumn(
        "is_best",
        row_number().over(Window.partitionBy("ticker").orderBy("mse", param_col)) == 1,
    )


def search_alpha(
    validation: TrainingSet, alphas: Sequence[float] = (0.1, 1.0, 10.0, 100.0, 1000.0)
) -> DataFrame:
    """Compute the validation MSE per ticker and ridge penalty, breaking ties by smallest alpha."""
    candidates = with_ridge(
        validation.fits.withColumn("alpha", explode(lit(list(alphas)))), col("alpha")
    )
    return _select_best_param(
        ridge_predictions(
            validation.rows.filter("split = 'test'"), candidates, carry=["alpha"]
        ),
        "alpha",
    )


def search_neighbours(
    validation: TrainingSet, k_values: Sequence[int] = (1, 3, 5, 10, 20)
) -> DataFrame:
    """Compute the validation MSE per ticker and k, breaking ties by smallest k. One neighbour search is reused for every k."""

    def predict_for_each_k(series: Series) -> dict:
        _, scores, targets = series.rows_from(series.train_rows)
        neighbour_targets = series.fit(KnnModel).nearest_targets(scores, max(k_values))
        return {
            "neighbours": np.repeat(np.int32(k_values), len(targets)),
            "actual": np.tile(targets, len(k_values)),
            "predicted": np.concatenate(
                [neighbour_targets[:, :k].mean(axis=1) for k in k_values]
            ),
        }

    return _select_best_param(
        apply_per_series(
            validation,
            predict_for_each_k,
            "neighbours int, actual double, predicted double",
        ),
        "neighbours",
    )


def find_similar_days(
    training: TrainingSet, k: int = NEIGHBOURS, effort: float = 1.0
) -> DataFrame:
    """Find each test row's approximate nearest neighbours among the train rows.

    Higher `effort` improves recall; see `find_approximate_neighbours`.
    """

    def find_neighbours(series: Series) -> dict:
        dates, scores, _ = series.rows_from(series.train_rows)
        indices, distances = find_approximate_neighbours(
            series.scores[: series.train_rows], scores, k, effort
        )
        return {
            "trade_date": dates.repeat(indices.shape[1]),
            "neighbour_no": np.tile(
                np.arange(1, indices.shape[1] + 1, dtype=np.int32), len(dates)
            ),
            "neighbour_date": series.dates[indices.ravel()],
            "distance": distances.ravel(),
            "neighbour_target": series.targets[indices.ravel()],
        }

    schema = "trade_date date, neighbour_no int, neighbour_date date, distance double, neighbour_target double"
    return apply_per_series(training, find_neighbours, schema)


def compute_learning_curves(training: TrainingSet, booster: Learner) -> DataFrame:
    """Compute each ticker's train and test MSE after every boosting round, starting from the intercept-only model."""

    def compute_curve(series: Series) -> dict:
        model = series.fit(booster)
        train_rows = series.train_rows
        squared_errors = (
            np.vstack(
                [model.intercept - series.targets, model.trees.values(series.scores)]
            ).cumsum(axis=0)
            ** 2
        )
        return {
            "round_no": np.arange(len(squared_errors), dtype=np.int32),
            "train_rows": np.full(len(squared_errors), train_rows),
            "test_rows": np.full(len(squared_errors), len(series.targets) - train_rows),
            "train_mse": squared_errors[:, :train_rows].mean(axis=1),
            "test_mse": squared_errors[:, train_rows:].mean(axis=1),
        }

    schema = "round_no int, train_rows bigint, test_rows bigint, train_mse double, test_mse double"
    return apply_per_series(training, compute_curve, schema, learners=[booster])


def _compute_test_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*keys).agg(
        count("*").alias("test_rows"),
        mean_squared_error("predicted").alias("mse"),
        r_squared("predicted").alias("r2"),
    )


def evaluate_walk_forward(features: DataFrame) -> DataFrame:
    """For each quarter, refit the scaler, PCA and ridge model on all earlier rows and evaluate on that quarter.

    Folds are fitted from cumulative moments, which avoids duplicating train rows across folds.
    """
    fold_keys = ("ticker", "quarter_start")
    rows = materialize(
        features.withColumn("quarter_start", trunc("trade_date", "quarter"))
    )
    prior_moments = compute_prior_moments(rows, TICKER_KEY, "quarter_start").filter(
        col("row_count") >= MIN_FOLD_ROWS
    )
    size_cols = [
        col("row_count").alias("train_rows"),
        size("pca.components").alias("components"),
    ]
    predictions = ridge_predictions(
        rows,
        with_ridge(with_components(with_scaler(prior_moments))),
        fold_keys,
        size_cols,
    )
    return _compute_test_metrics(predictions, (*fold_keys, "train_rows", "components"))


def evaluate_multi_horizon(
    deduplicated_bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Fit and evaluate a ridge model of the close per ticker and horizon (in bars), using the standard PCA scores.

    Train rows whose label date is after the first test day are excluded to prevent leakage from the test period.
    """
    labels_sql = ", ".join(
        f"struct({horizon} AS horizon, lead(close_price, {horizon}) OVER ($series) AS target, "
        f"lead(trade_date, {horizon}) OVER ($series) AS label_date)"
        for horizon in horizons
    )
    rows = select_complete_rows(
        with_indicators(
            deduplicated_bars, TICKER_KEY, [{"labels": f"array({labels_sql})"}]
        ),
        "split",
        "labels",
    )
    first_test_day = expr(
        "min(if(split = 'test', trade_date, NULL)) OVER (PARTITION BY ticker)"
    )
    training = prepare_training(rows.withColumn("first_test_day", first_test_day))

    keys = ("ticker", "horizon")
    labelled = (
        training.rows.drop("target")
        .select("*", inline("labels"))
        .filter("target IS NOT NULL")
    )
    fits = (
        compute_moments(
            labelled.filter("split = 'train' AND label_date <= first_test_day"), keys
        )
        .filter(col("row_count") >= MIN_TRAIN_ROWS)
        .join(training.fits.select("ticker", "scaler", "pca"), "ticker")
    )
    train_rows = col("row_count").alias("train_rows")
    test_set = labelled.filter("split = 'test'")
    predictions = ridge_predictions(
        test_set, with_ridge_on_other_rows(fits), keys, [train_rows]
    )
    return _compute_test_metrics(predictions, (*keys, "train_rows"))
