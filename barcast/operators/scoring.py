"""Score feature rows with saved model bundles. Nothing is fitted here."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.learners.bundle_format import component_scores, load_models
from barcast.operators.features import FEATURE_COLUMNS
from barcast.schemas import FEATURES, MODELS, double_fields

ROWS_PER_CALL = 1024


def score(
    df: DataFrame, bundles: DataFrame, on: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `on` and `carry` columns, `trade_date`, `actual`, and one prediction column per model.

    `bundles` must hold at most one usable bundle per `on` key; rows without one are dropped. A
    prediction is null if the model or any feature is missing. A bundle can be several megabytes,
    so it is cogrouped with its rows instead of being joined to each row or broadcast.
    """
    passthrough_cols = list(dict.fromkeys([*on, *carry, "trade_date", "actual"]))
    df = df.withColumnRenamed("target", "actual")
    df = df.selectExpr(
        *(name for name in passthrough_cols if name not in FEATURES), *FEATURE_COLUMNS
    )

    def predict(group: pa.Table, bundle: pa.Table) -> pa.Table:
        if not (group.num_rows and bundle.num_rows):
            return pa.table({})
        scores = component_scores(group, bundle)
        models = load_models(bundle)
        is_incomplete = np.isnan(scores).any(axis=1)
        complete_indices = np.flatnonzero(~is_incomplete)
        scored = group.select(passthrough_cols)
        for name in MODELS:
            predicted = np.zeros(len(scores))
            if name in models:
                for start in range(0, len(complete_indices), ROWS_PER_CALL):
                    batch_indices = complete_indices[start : start + ROWS_PER_CALL]
                    predicted[batch_indices] = models[name].predict(
                        scores[batch_indices]
                    )
            scored = scored.append_column(
                name, pa.array(predicted, mask=is_incomplete | (name not in models))
            )
        return scored

    models = bundles.select(*on, "scaler", "pca", *MODELS)
    grouped = df.groupBy(*on).cogroup(models.toDF(*models.columns).groupBy(*on))
    return grouped.applyInArrow(
        predict,
        f"{df.select(*passthrough_cols).schema.toDDL()}, {double_fields(*MODELS)}",
    )
