"""Means and covariances of the features and target: the sufficient statistics for scaling, PCA and ridge.

The result has one row per group: `row_count`, `means`, population `deviations`, and `covariance`, which holds each
column's covariances with the columns at `PAIRED_INDEX_EXPRS`. Covariances are computed on values multiplied by
`DOWNSCALE_FACTOR`, because a squared price can overflow a double; read them with `pairwise_covariance` or
`covariance_matrices`. The arrays are in `MOMENT_COLUMNS` order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from barcast.functions.windows import DOWNSCALE_FACTOR
from barcast.schemas import FEATURES

MOMENT_COLUMNS = (*FEATURES, "target")
TARGET_INDEX = len(FEATURES)
CONSTANT_TOLERANCE = 1e-12

# Pairing each column with itself and this many following columns, wrapping around, covers every pair exactly once.
MAX_PAIR_OFFSET = len(MOMENT_COLUMNS) // 2
PAIRED_INDEX_EXPRS = [
    f"(column_no + {step}) % {len(MOMENT_COLUMNS)}"
    for step in range(MAX_PAIR_OFFSET + 1)
]
COLUMN_INDICES = np.arange(len(MOMENT_COLUMNS))[:, None]
PAIRED_INDICES = (COLUMN_INDICES + np.arange(MAX_PAIR_OFFSET + 1)) % len(MOMENT_COLUMNS)


def real_deviation(mean: Column, deviation: Column) -> Column:
    """Return the standard deviation, or null if the column is constant up to rounding error."""
    return when(deviation > CONSTANT_TOLERANCE * F.abs(mean), deviation)


def _covariance_entry(i: Column, j: Column) -> Column:
    offset = pmod(j - i, lit(len(MOMENT_COLUMNS)))
    packed = col("covariance")
    return when(offset <= MAX_PAIR_OFFSET, packed[i][offset]).otherwise(
        packed[j][len(MOMENT_COLUMNS) - offset]
    )


def pairwise_covariance(
    i: Column, j: Column, scale_i: Column, scale_j: Column
) -> Column:
    """Return the covariance of the columns at indices `i` and `j`, after dividing each by its scale."""
    return (
        _covariance_entry(i, j)
        / (scale_i * DOWNSCALE_FACTOR)
        / (scale_j * DOWNSCALE_FACTOR)
    )


def covariance_matrices(covariance: pa.Array, scales: np.ndarray) -> np.ndarray:
    """Return the full scaled covariance matrix for each group in a batch. Entries that overflow are set to 0."""
    packed = (
        covariance.flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, len(MOMENT_COLUMNS), MAX_PAIR_OFFSET + 1)
    )
    matrices = np.empty((len(packed), len(MOMENT_COLUMNS), len(MOMENT_COLUMNS)))
    divisors = scales * DOWNSCALE_FACTOR
    matrices[:, COLUMN_INDICES, PAIRED_INDICES] = matrices[
        :, PAIRED_INDICES, COLUMN_INDICES
    ] = packed
    with np.errstate(all="ignore"):
        return np.nan_to_num(
            matrices / divisors[:, :, None] / divisors[:, None, :], posinf=0, neginf=0
        )


def _to_list_array(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _batch_moments(batch: pa.RecordBatch, keys: list[str]) -> pa.Table:
    """Compute `row_count`, `means` and flattened `covariance` of the downscaled columns per group in one batch."""
    indexed = pa.table(batch.select(keys)).append_column(
        "row_no", pa.array(np.arange(batch.num_rows))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row_no", "list")])
    row_indices = groups["row_no_list"].combine_chunks()
    sizes = row_indices.value_lengths().to_numpy().astype(np.int64)
    starts = sizes.cumsum() - sizes
    values = np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in MOMENT_COLUMNS]
    )
    values = values.take(row_indices.flatten().to_numpy(), axis=1)
    means = np.empty((len(sizes), len(MOMENT_COLUMNS)))
    covariance = np.empty((len(sizes), *PAIRED_INDICES.shape))
    with np.errstate(all="ignore"):
        for group_index, (start, size) in enumerate(zip(starts, sizes)):
            group_values = values[:, start : start + size]
            # Shift by the first value so that a constant column has exactly zero variance at any magnitude.
            origin = np.where(np.isfinite(group_values[:, 0]), group_values[:, 0], 0)
            centred = group_values - origin[:, None]
            offsets = centred.sum(axis=1) / size
            centred -= offsets[:, None]
            means[group_index] = origin + offsets
            covariance[group_index] = (centred @ centred.T)[
                COLUMN_INDICES, PAIRED_INDICES
            ] / size
    moments = {
        "row_count": sizes,
        "means": _to_list_array(means),
        "covariance": _to_list_array(covariance),
    }
    return pa.table({key: groups[key] for key in keys} | moments)


def _partial_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `_batch_moments` to every batch. One matrix product is much cheaper than an aggregate per column pair."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _batch_moments(batch, list(keys)).to_batches()

    moments_schema = StructType.fromDDL(
        "row_count bigint, means array<double>, covariance array<double>"
    )
    downscaled = df.selectExpr(
        *keys, *(f"{name} * {DOWNSCALE_FACTOR} AS {name}" for name in MOMENT_COLUMNS)
    )
    return downscaled.mapInArrow(
        aggregate_batches,
        StructType([*(df.schema[key] for key in keys), *moments_schema]),
    )


def _collect_in_column_order(name: str) -> Column:
    return sort_array(collect_list(struct("column_no", name)))[name]


def _assemble_moments(per_column: DataFrame, keys: Sequence[str]) -> DataFrame:
    rescaled = {
        "mean": col("mean") / DOWNSCALE_FACTOR,
        "deviation": expr("sqrt(greatest(covariances[0], 0))") / DOWNSCALE_FACTOR,
    }
    return (
        per_column.withColumns(rescaled)
        .groupBy(*keys)
        .agg(
            F.max("row_count").alias("row_count"),
            _collect_in_column_order("mean").alias("means"),
            _collect_in_column_order("deviation").alias("deviations"),
            _collect_in_column_order("covariances").alias("covariance"),
        )
    )


def compute_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the moments of each group of complete rows. Only partial aggregates are shuffled, never the rows.

    A group has one partial aggregate per batch it spans. That is usually just one, because computing the
    indicators leaves a series' rows contiguous.
    """

    def weighted_mean_sql(term: str) -> str:
        return f"aggregate(parts, 0D, (so_far, part) -> so_far + part.row_count / row_count * ({term}))"

    def offset_sql(index: str) -> str:
        return f"(part.means[{index}] - parts[0].means[{index}])"

    def per_column_sql(sql: str) -> str:
        return f"transform(sequence(0, {len(MOMENT_COLUMNS) - 1}), column_no -> {sql})"

    paired_index = f"(column_no + step) % {len(MOMENT_COLUMNS)}"
    between_term = " * ".join(
        f"({offset_sql(index)} - mean_offsets[{index}])"
        for index in ("column_no", paired_index)
    )
    cov_entry = weighted_mean_sql(
        f"part.covariance[column_no * {MAX_PAIR_OFFSET + 1} + step] + {between_term}"
    )
    # An infinite mean makes the offset NaN, so fall back to averaging the partial means directly.
    mean = f"nanvl(parts[0].means[column_no] + mean_offsets[column_no], {weighted_mean_sql('part.means[column_no]')})"
    partials = sort_array(collect_list(struct("row_count", "means", "covariance")))
    per_group = (
        _partial_moments(df, keys)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"), partials.alias("parts"))
        .selectExpr(
            "*",
            f"{per_column_sql(weighted_mean_sql(offset_sql('column_no')))} AS mean_offsets",
        )
        .selectExpr(
            "*",
            f"{per_column_sql(f'transform(sequence(0, {MAX_PAIR_OFFSET}), step -> {cov_entry})')} AS covariance",
        )
        .selectExpr(
            *keys,
            "row_count",
            f"{per_column_sql(f'{mean} / {DOWNSCALE_FACTOR}')} AS means",
            f"transform(covariance, own -> sqrt(greatest(own[0], 0)) / {DOWNSCALE_FACTOR}) AS deviations",
            "covariance",
        )
    )
    # This needs no shuffle. It keeps Spark from inlining the nested lambdas into a UDF's arguments, where they fail.
    return per_group.groupBy(*keys).agg(
        *(first(name).alias(name) for name in per_group.columns[len(keys) :])
    )


def compute_prior_moments(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """For each group and each `period` after its first, compute the moments of all rows in earlier periods.

    Rows are aggregated once per period, and the periods are then combined using running sums.
    """
    first_means = first("means").over(Window.partitionBy(*keys).orderBy(period))
    per_column = (
        compute_moments(df, (*keys, period))
        .withColumn("origin", first_means)
        .withColumn(
            "offsets",
            zip_with(
                "means",
                "origin",
                lambda mean, origin: (mean - origin) * DOWNSCALE_FACTOR,
            ),
        )
        .select("*", posexplode("covariance").alias("column_no", "within"))
    )
    prior_window = (
        f"OVER (PARTITION BY {', '.join(keys)}, column_no ORDER BY {period} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

    def running_sums_sql(template: str) -> str:
        terms = (
            template.format(step=step, partner=index)
            for step, index in enumerate(PAIRED_INDEX_EXPRS)
        )
        return f"array({', '.join(f'sum(row_count * ({term})) {prior_window}' for term in terms)})"

    sums = per_column.selectExpr(
        *keys,
        period,
        "column_no",
        f"origin[column_no] * {DOWNSCALE_FACTOR} AS origin",
        f"sum(row_count) {prior_window} AS row_count",
        f"{running_sums_sql('offsets[{partner}]')} AS sums",
        f"{running_sums_sql('within[{step}] + offsets[column_no] * offsets[{partner}]')} AS products",
    )
    count = col("row_count")
    offset = expr("sums[0] / row_count")
    pooled = (
        sums.filter("row_count > 0")
        .withColumn("mean", col("origin") + offset)
        .withColumn(
            "covariances",
            zip_with(
                "products",
                "sums",
                lambda sum_xy, sum_y: (sum_xy - offset * sum_y) / count,
            ),
        )
    )
    return _assemble_moments(pooled, (*keys, period))


def compute_correlations(group_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of distinct columns, or null if either is constant."""
    names = lit(list(MOMENT_COLUMNS))
    stddevs = zip_with("means", "deviations", real_deviation)
    a, b = col("a"), col("b")
    correlation = pairwise_covariance(a, b, col("a_spread"), col("b_spread"))
    return (
        group_moments.select(*keys, "covariance", stddevs.alias("spreads"))
        .select("*", posexplode("spreads").alias("a", "a_spread"))
        .select("*", posexplode("spreads").alias("b", "b_spread"))
        .filter(a < b)
        .select(
            *keys,
            names[a].alias("column_a"),
            names[b].alias("column_b"),
            (correlation / greatest(F.abs(correlation), lit(1.0))).alias("correlation"),
        )
    )
