"""Tests that means and covariances merged across batches match those computed over whole groups."""

import numpy as np
import pyarrow as pa

from barcast.operators.moments import (
    MOMENT_COLUMNS,
    covariance_matrices,
    compute_moments,
)


def test_moments_merge_across_batches_without_exploding_rows(
    spark, small_batches, capsys
):
    rng = np.random.default_rng(0)
    values = 1e6 + rng.normal(size=(200, len(MOMENT_COLUMNS)))
    tickers = rng.choice(["A", "B", None], 200)
    values[:, 3] = 0.1 * 2**300
    df = spark.createDataFrame(
        pa.table({"ticker": tickers, **dict(zip(MOMENT_COLUMNS, values.T))})
    ).repartition(3)
    moments_df = compute_moments(df, ["ticker"])
    moments_df.explain()
    assert "Generate" not in capsys.readouterr().out

    groups = moments_df.collect()
    assert len(groups) == 3
    for group in groups:
        group_values = values[tickers == group.ticker]
        expected_covariance = np.cov((group_values - group_values[0]).T, bias=True)
        [covariance] = covariance_matrices(
            pa.array([group.covariance]), np.ones((1, len(MOMENT_COLUMNS)))
        )
        assert group.row_count == len(group_values)
        np.testing.assert_allclose(group.means, group_values.mean(axis=0), rtol=1e-14)
        np.testing.assert_allclose(
            group.deviations, expected_covariance.diagonal() ** 0.5, atol=1e-9
        )
        np.testing.assert_allclose(covariance, expected_covariance, atol=1e-9)
    assert not compute_moments(df.filter("target < 0"), ["ticker"]).collect()
