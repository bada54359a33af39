"""Fit the six model families for every series in parallel.

The scaler, PCA and ridge are fitted from Spark aggregates. The other families need a series' rows, so
Spark cogroups those with the fitted preprocessing and distributes the series across the cluster. A series has
at most one row per calendar day, so groups stay small regardless of input size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barcast.learners.boosting import GradientBoosting
from barcast.learners.bundle_format import (
    Model,
    component_scores,
    model_to_arrow,
    load_models,
)
from barcast.learners.forest import RandomForest
from barcast.learners.neighbours import KnnModel
from barcast.learners.support_vectors import fit_exact, fit_reduced
from barcast.operators.preprocessing import TrainingSet
from barcast.operators.ridge import with_ridge
from barcast.partitioning import repartition_for_compute
from barcast.schemas import FEATURES, FITTED_MODEL_FIELDS, MODELS, double_fields

Learner = Callable[[np.ndarray, np.ndarray], Model]

# Hyperparameters for each model family.
BOOSTING_PARAMS = {"trees": 100, "learning_rate": 0.1, "max_depth": 5}
SVR_PARAMS = {"cost": 100.0, "epsilon": 0.1, "tolerance": 1e-3}
LEARNERS: dict[str, Learner] = {
    "boosted_depthwise": GradientBoosting(
        **BOOSTING_PARAMS, max_leaves=32, max_bins=256, min_leaf_rows=1, l2=1.0
    ),
    "boosted_leafwise": GradientBoosting(
        **BOOSTING_PARAMS, max_leaves=31, max_bins=255, min_leaf_rows=20, l2=0.0
    ),
    "knn": KnnModel,
    "random_forest": RandomForest(trees=100, seed=42),
    "svr": partial(fit_exact, **SVR_PARAMS),
}
REDUCED_SVR: Learner = partial(fit_reduced, **SVR_PARAMS, landmarks=256)

# Series differ in length, so several short tasks per core finish sooner than one long one.
TASKS_PER_CORE = 6

# Series are batched for boosting up to about this many component scores, so that they fit in the CPU cache.
SCORES_PER_GROUP = 50_000
MAX_SERIES_PER_GROUP = 32
SERIES_FIELDS = "dates array<date>, scores array<double>, targets array<double>, first_test_row bigint"


class Series(NamedTuple):
    """One series held in a task's memory, sorted by date. The first `train_rows` rows are the train split."""

    dates: np.ndarray
    scores: np.ndarray
    targets: np.ndarray
    train_rows: int
    prefitted: dict[str, Model]
    boosted: dict[GradientBoosting, Model]

    def train_split(self) -> tuple[np.ndarray, np.ndarray]:
        return self.scores[: self.train_rows], self.targets[: self.train_rows]

    def fit(self, learner: Learner) -> Model:
        if isinstance(learner, GradientBoosting) and learner in self.boosted:
            return self.boosted[learner]
        return learner(*self.train_split())

    def rows_from(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.dates[start:], self.scores[start:], self.targets[start:]


def _serialize_series(group: pa.Table, fit: pa.Table) -> pa.Table:
    """Append a series' data to its single-row `fit` table as the `SERIES_FIELDS` columns."""
    group = group.sort_by("trade_date")
    # Scores are non-finite only where a feature has overflowed. They carry no information, so set them to 0.
    scores = np.nan_to_num(component_scores(group, fit), posinf=0, neginf=0)
    dates = group["trade_date"].to_numpy()
    targets = group["target"].to_numpy()
    for name, values in {
        "dates": dates,
        "scores": scores.ravel(),
        "targets": targets,
    }.items():
        fit = fit.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return fit.append_column(
        "first_test_row", pa.array([int((group["split"].to_numpy() == "train").sum())])
    )


def _deserialize_series(row: pa.Table) -> Series:
    dates, scores, targets = (
        np.asarray(row[name][0].values) for name in ("dates", "scores", "targets")
    )
    train_rows = row["first_test_row"][0].as_py()
    return Series(
        dates, scores.reshape(len(dates), -1), targets, train_rows, load_models(row), {}
    )


def _group_by_component_count(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Table, Series]]]:
    """Yield small groups of (row, series) pairs that have the same number of components."""
    pending_groups = {}
    for batch in batches:
        for row_index in range(batch.num_rows):
            # Copy the row, because a buffered slice would keep its whole batch in memory.
            row = pa.table(batch.take([row_index]))
            series = _deserialize_series(row)
            group = pending_groups.setdefault(series.scores.shape[1], [])
            group.append((row, series))
            if (
                len(group) == MAX_SERIES_PER_GROUP
                or sum(s.scores.size for _, s in group) >= SCORES_PER_GROUP
            ):
                yield pending_groups.pop(series.scores.shape[1])
    yield from pending_groups.values()


def apply_per_series(
    training: TrainingSet,
    func: Callable[[Series], Mapping],
    schema: str,
    carry: Sequence[str] = (),
    learners: Iterable[Learner] = (),
) -> DataFrame:
    """Apply `func` to each trainable series. Return the keys, the `carry` columns, then the columns in `schema`.

    `learners` lists what `func` will fit. Any boosters are prefitted on batches of series, giving identical models.
    """
    df, fits, keys = training
    passthrough = [*keys, *carry]
    boosters = [
        learner for learner in learners if isinstance(learner, GradientBoosting)
    ]
    fits = fits.select(
        *dict.fromkeys(
            [
                *passthrough,
                "scaler",
                "pca",
                *(name for name in MODELS if name in fits.columns),
            ]
        )
    )
    output_schema = StructType(
        [*(fits.schema[name] for name in passthrough), *StructType.fromDDL(schema)]
    )

    def process_series(row: pa.Table, series: Series) -> pa.Table:
        result = pa.table(func(series))
        repeated = row.select(passthrough).take(np.zeros(result.num_rows, np.int64))
        return pa.table(
            [*repeated.columns, *result.columns], [*passthrough, *result.column_names]
        ).select(output_schema.names)

    def process_cogroup(group: pa.Table, fit: pa.Table) -> pa.Table:
        if not fit.num_rows:
            return pa.table({})
        row = _serialize_series(group, fit)
        return row if boosters else process_series(row, _deserialize_series(row))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _group_by_component_count(batches):
            for booster in boosters:
                for (_, series), model in zip(
                    group, booster.fit_each([s.train_split() for _, s in group])
                ):
                    series.boosted[booster] = model
            for row, series in group:
                yield from process_series(row, series).to_batches()

    groups, group_fits = (
        repartition_for_compute(side, *keys, tasks_per_core=TASKS_PER_CORE).groupBy(
            *keys
        )
        for side in (
            df.select(*keys, "trade_date", "split", *FEATURES, "target"),
            fits.toDF(*fits.columns),
        )
    )
    if not boosters:
        return groups.cogroup(group_fits).applyInArrow(process_cogroup, output_schema)
    series_schema = StructType([*fits.schema, *StructType.fromDDL(SERIES_FIELDS)])
    return (
        groups.cogroup(group_fits)
        .applyInArrow(process_cogroup, series_schema)
        .mapInArrow(process_batches, output_schema)
    )


def fit_and_predict(
    training: TrainingSet, learner: Learner, test_only: bool = False
) -> DataFrame:
    """Fit one model per series and return each row's `split`, and its `actual` and `predicted` next close."""

    def predict_series(series: Series) -> dict:
        start = series.train_rows if test_only else 0
        dates, scores, targets = series.rows_from(start)
        split = np.where(
            np.arange(start, len(series.dates)) < series.train_rows, "train", "test"
        )
        predicted = series.fit(learner).predict(scores)
        return {
            "trade_date": dates,
            "split": split,
            "actual": targets,
            "predicted": predicted,
        }

    schema = "trade_date date, split string, actual double, predicted double"
    return apply_per_series(training, predict_series, schema, learners=[learner])


def _fit_all(
    series: Series, learners: Mapping[str, Learner]
) -> tuple[dict[str, Model], dict[str, np.ndarray]]:
    models = series.prefitted | {
        name: series.fit(learner) for name, learner in learners.items()
    }
    dates, scores, targets = series.rows_from(series.train_rows)
    return models, {"trade_date": dates, "actual": targets} | {
        name: models[name].predict(scores) for name in MODELS
    }


def holdout_predictions(
    training: TrainingSet, learners: Mapping[str, Learner] = LEARNERS
) -> DataFrame:
    """Fit all six models per series and return test predictions, one column per model. Models stay in the task."""
    return apply_per_series(
        training._replace(fits=with_ridge(training.fits)),
        lambda series: _fit_all(series, learners)[1],
        f"trade_date date, {double_fields('actual', *MODELS)}",
        learners=learners.values(),
    )


def fit_bundles(
    training: TrainingSet,
    learners: Mapping[str, Learner] = LEARNERS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with its scaler, principal components, training dates and six fitted models.

    `holdout` contains the series' `holdout_predictions` rows, so ranking the models needs no second scoring pass.
    """

    def fit_bundle(series: Series) -> dict:
        models, holdout = _fit_all(series, learners)
        test_rows = pa.record_batch(holdout).to_struct_array()
        return {
            "train_start": series.dates[[0]],
            "train_end": series.dates[[series.train_rows - 1]],
            **{name: model_to_arrow(models[name]) for name in MODELS},
            "holdout": pa.ListArray.from_arrays([0, len(test_rows)], test_rows),
        }

    holdout_type = f"array<struct<trade_date date, {double_fields('actual', *MODELS)}>>"
    return apply_per_series(
        training._replace(fits=with_ridge(training.fits)),
        fit_bundle,
        f"train_start date, train_end date, {FITTED_MODEL_FIELDS}, holdout {holdout_type}",
        carry=(*carry, "scaler", "pca"),
        learners=learners.values(),
    )


def explode_holdout(bundles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the `holdout` predictions from `fit_bundles` into one row per series and test date."""
    return bundles.selectExpr(*keys, "inline(holdout)")
