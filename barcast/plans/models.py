"""Queries for training, evaluating and storing models."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.ingest import seed_merged_bars
from barcast.jobs.nightly import refresh_market
from barcast.jobs.training import (
    METRICS,
    seed_store,
    train_downloads,
    train_listed,
    train_runs,
)
from barcast.operators import experiments
from barcast.operators.bundles import flatten_bundles
from barcast.operators.evaluation import explode_ranking, rank_models
from barcast.operators.features import feature_rows, with_indicators
from barcast.operators.pooled import pooled_predictions
from barcast.operators.preprocessing import TrainingSet, prepare_training
from barcast.operators.ridge import ridge_predictions, with_ridge
from barcast.operators.training import (
    LEARNERS,
    REDUCED_SVR,
    fit_and_predict,
    fit_bundles,
    holdout_predictions,
)
from barcast.plans.inputs import read_deduplicated_bars, load_split_features
from barcast.schemas import BAR_KEY, TICKER_KEY
from barcast.session import new_run_folder
from barcast.sources.tables import read_table


def _training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return prepare_training(load_split_features(spark, data_dir))


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a ridge regression fitted per ticker."""
    rows, fits, _ = _training_set(spark, data_dir)
    return ridge_predictions(rows.filter("split = 'test'"), with_ridge(fits)).select(
        *BAR_KEY, "actual", "predicted"
    )


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout row from its five nearest neighbours in the ticker's training set."""
    return fit_and_predict(
        _training_set(spark, data_dir), LEARNERS["knn"], test_only=True
    ).drop("split")


def svr_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a per-ticker support vector regression (SVR) with an RBF kernel."""
    return fit_and_predict(_training_set(spark, data_dir), LEARNERS["svr"])


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a per-ticker random forest of 100 fully grown trees."""
    return fit_and_predict(_training_set(spark, data_dir), LEARNERS["random_forest"])


def boosted_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from 100 gradient-boosted trees per ticker, grown depth-wise."""
    return fit_and_predict(
        _training_set(spark, data_dir), LEARNERS["boosted_depthwise"]
    )


def boosted_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from 100 gradient-boosted trees per ticker, grown leaf-wise."""
    return fit_and_predict(_training_set(spark, data_dir), LEARNERS["boosted_leafwise"])


def approximate_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from an SVR reduced to 256 weights, for histories too long for an exact fit."""
    return fit_and_predict(_training_set(spark, data_dir), REDUCED_SVR)


def approximate_knn(
    spark: SparkSession, data_dir: str, effort: float = 1.0
) -> DataFrame:
    """Find each holdout row's five approximate nearest training neighbours, searching a fixed number of candidates."""
    return experiments.find_similar_days(_training_set(spark, data_dir), effort=effort)


def pooled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a single gradient-boosted model fitted across all tickers."""
    return pooled_predictions(_training_set(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all six models per ticker and rank them by holdout error."""
    rankings = rank_models(
        holdout_predictions(_training_set(spark, data_dir)), TICKER_KEY
    )
    return explode_ranking(rankings).select("ticker", *METRICS)


def fitted_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models and flatten their scalers, components, trees, points and weights into rows for export."""
    return flatten_bundles(fit_bundles(_training_set(spark, data_dir)))


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout error after each boosting iteration to show where a model stops improving."""
    return experiments.compute_learning_curves(
        _training_set(spark, data_dir), LEARNERS["boosted_depthwise"]
    )


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each ticker's ridge penalty, validating on the last 20% of its training rows."""
    return experiments.search_alpha(
        experiments.build_validation_set(
            with_indicators(read_deduplicated_bars(spark, data_dir))
        )
    )


def knn_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each ticker's number of neighbours, validating on the last 20% of its training rows."""
    return experiments.search_neighbours(
        experiments.build_validation_set(
            with_indicators(read_deduplicated_bars(spark, data_dir))
        )
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of ridge regression, retraining before each quarter."""
    folds = experiments.evaluate_walk_forward(
        feature_rows(read_deduplicated_bars(spark, data_dir))
    )
    return folds.select(
        "ticker", "quarter_start", "train_rows", "test_rows", "components", "mse", "r2"
    )


def multi_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ridge forecasts of the close at horizons of 1, 5 and 20 bars."""
    return experiments.evaluate_multi_horizon(read_deduplicated_bars(spark, data_dir))


def train_universe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full batch pipeline for the ticker universe: audit, export, train, evaluate and store."""
    bars = read_table(spark, data_dir, "daily_bars")
    universe = read_table(spark, data_dir, "ticker_universe")
    return train_listed(bars, universe, output or new_run_folder(spark, "training"))


def train_requested_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train individual tickers on demand and upsert their bundles into a store seeded from `saved_bundles`."""
    output = output or new_run_folder(spark, "training")
    seed_store(read_table(spark, data_dir, "saved_bundles"), f"{output}/models")
    training_requests = read_table(spark, data_dir, "training_requests")
    bars = read_table(spark, data_dir, "daily_bars")
    return train_runs(training_requests, bars, f"{output}/models", output)


def train_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and audit the CSV downloads, then export data and train and store models for each ticker that passes."""
    summary = train_downloads(
        read_table(spark, data_dir, "bar_files"),
        output or new_run_folder(spark, "training"),
    )
    summary_columns = (
        "good_lines",
        "bad_lines",
        "bar_count",
        "status",
        "train_rows",
        "test_rows",
        "components",
    )
    return summary.select(
        "ticker", *summary_columns, "ridge_mse", "knn_mse", "best_model", "best_mse"
    )


def nightly_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the downloads into the history, retrain tickers with new bars or no models, and forecast all tickers."""
    output = output or new_run_folder(spark, "nightly")
    seed_merged_bars(read_table(spark, data_dir, "daily_bars"), output)
    seed_store(read_table(spark, data_dir, "saved_bundles"), f"{output}/models")
    files = read_table(spark, data_dir, "bar_files")
    universe = read_table(spark, data_dir, "ticker_universe")
    return refresh_market(files, universe, output, f"{output}/models", output)
