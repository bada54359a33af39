"""Compute holdout metrics and rank the models of each series.

Scored rows have `trade_date`, `actual` and one prediction column per model, which is null if the model is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sort_array

from barcast.schemas import MODELS

# SQL aggregate templates, where {0} is the prediction column. R2 is null when `actual` has zero variance.
MSE = "avg(({0} - actual) * ({0} - actual))"
R2 = f"1 - try_divide({MSE}, var_pop(actual))"
# Minimum calibration set size for a conformal interval with 80% coverage.
MIN_CALIBRATION_ROWS = 4


def mean_squared_error(prediction_col: str) -> Column:
    """Return an aggregate for the mean squared error of a prediction column against `actual`."""
    return expr(MSE.format(prediction_col))


def r_squared(prediction_col: str) -> Column:
    """Return an aggregate for R2, computed as 1 - MSE / variance of `actual`. It can be negative."""
    return expr(R2.format(prediction_col))


def aggregate_model_metrics(**metrics: str) -> Column:
    """Aggregate each available model's `mse`, `model_order`, `model` and extra `metrics` into an array, in model order."""
    extra_fields_sql = "".join(
        f", {metric} AS {name}" for name, metric in metrics.items()
    )
    entry_template = f"struct({MSE} AS mse, {{1}} AS model_order, '{{0}}' AS model{extra_fields_sql})"
    entries_sql = ", ".join(
        entry_template.format(model, position) for position, model in enumerate(MODELS)
    )
    return expr(f"filter(array({entries_sql}), entry -> entry.mse IS NOT NULL)")


def rank_models(
    scored: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    forecasts_from: str = "true",
) -> DataFrame:
    """Return one row per group with `test_rows`, any `extra_aggs`, and `ranking`, its models in ascending order of MSE.

    Only rows with an `actual` are evaluated. Each entry has `model`, `mse`, `r2` and `forecast`, the model's
    prediction on `feature_date`: the last day that has predictions and meets the SQL condition `forecasts_from`.
    """
    scored_day_sql = f"if(({forecasts_from}) AND coalesce({', '.join(MODELS)}) IS NOT NULL, trade_date, NULL)"
    model_metrics = aggregate_model_metrics(r2=R2, forecast="max_by({0}, scored_day)")
    return (
        scored.selectExpr("*", f"{scored_day_sql} AS scored_day")
        .groupBy(*keys)
        .agg(
            count("actual").alias("test_rows"),
            F.max("scored_day").alias("feature_date"),
            sort_array(model_metrics).alias("ranking"),
            *extra_aggs,
        )
    )


def collect_holdout_series() -> Column:
    """Collect a series' rows that have an `actual` into the `holdout` array used by `explode_top_series`."""
    row_sql = f"struct(trade_date, actual, array({', '.join(MODELS)}) AS predictions)"
    return expr(f"collect_list(if(actual IS NULL, NULL, {row_sql})) AS holdout")


def best_model_field(field: str) -> Column:
    """Return a field of the top-ranked model in `ranking`."""
    return expr(f"get(ranking, 0).{field}")


def with_prediction_interval(ranked: DataFrame, coverage_percent: int) -> DataFrame:
    """Add `band` (`model`, `forecast`, `centre`, `margin`), a prediction interval for the next close at the given coverage.

    Uses split conformal prediction (Lei et al., 2018): the first half of `holdout` selects the model and the second
    half calibrates the interval. Residuals are autocorrelated, so the centre is the forecast plus the latest residual,
    and the nonconformity score is the absolute change between consecutive residuals, relative to the price.
    """
    rank_sql = f"(size(changes) + 1) * {coverage_percent / 100}D"
    error_sql = "({0}.actual - {0}.predictions[pick.model_order])".format
    column_exprs = {
        "days": "sort_array(holdout)",
        "picking": f"greatest(least(int(size(days) / 2), size(days) - {MIN_CALIBRATION_ROWS}), 1)",
        "pick": f"""array_min(transform(ranking, pick -> struct(
            aggregate(slice(days, 1, picking), 0D, (sum, day) -> sum + pow({error_sql("day")}, 2)) AS squares,
            pick.model_order AS model_order, pick.model AS model, pick.forecast AS forecast)))""",
        "changes": f"""sort_array(array_compact(transform(slice(days, picking + 1, size(days)), (day, n) ->
            abs(try_divide({error_sql("day")} - {error_sql("days[picking + n - 1]")}, days[picking + n - 1].actual)))))""",
        "below": f"coalesce(get(changes, int({rank_sql}) - 1), 0)",
        "share": f"below + {rank_sql} % 1 * (get(changes, int(ceil({rank_sql})) - 1) - below)",
        "band": f"""struct(pick.model AS model, pick.forecast AS forecast,
            pick.forecast + {error_sql("get(days, size(days) - 1)")} AS centre, share * abs(current_price) AS margin)""",
    }
    for name, sql in column_exprs.items():
        ranked = ranked.selectExpr("*", f"{sql} AS {name}")
    return ranked.drop(*list(column_exprs)[:-1])


def model_mse(model: str) -> Column:
    """Return the MSE of the named model in `ranking`."""
    return expr(f"get(filter(ranking, entry -> entry.model = '{model}'), 0).mse")


def explode_ranking(ranked: DataFrame) -> DataFrame:
    """Explode `ranking` into one row per model, with `model`, `mse`, `r2` and `model_rank`."""
    return (
        ranked.selectExpr("*", "posexplode_outer(ranking) AS (position, entry)")
        .filter("entry IS NOT NULL")
        .selectExpr(
            "*", "entry.model", "entry.mse", "entry.r2", "position + 1 AS model_rank"
        )
        .drop("ranking", "position", "entry")
    )


def explode_top_series(
    ranked: DataFrame, extra_cols: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Explode `holdout` into one row per day and model, for the `top_n` models in `ranking`."""
    return (
        ranked.selectExpr(
            *extra_cols,
            "holdout",
            f"posexplode(slice(ranking, 1, {top_n})) AS (position, entry)",
        )
        .selectExpr(
            *extra_cols,
            "entry.model",
            "entry.model_order",
            "position + 1 AS model_rank",
            "inline_outer(holdout)",
        )
        .selectExpr(
            *extra_cols,
            "model",
            "model_rank",
            "trade_date",
            "actual",
            "predictions[model_order] AS predicted",
        )
    )
