"""Scalability tests for query plan shape, data skew and shared storage."""

import re
import tracemalloc
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from barcast.operators import preprocessing
from barcast.operators.bars import build_bar_versions
from barcast.operators.bundles import (
    flatten_bundles,
    get_bundle_replacements,
    get_serving_bundles,
)
from barcast.operators.forecasting import (
    backtest,
    forecast,
    with_bundle_ids,
    with_bundle_ids_as_of,
)
from barcast.operators.quantiles import median_per_model
from barcast.operators.ranges import (
    RANGES_PER_SHARD,
    compute_range_indicators,
    shard_ranges,
)
from barcast.operators.requests import validate_forecast_requests
from barcast.partitioning import shard
from barcast.plans.catalog import QUERIES
from barcast.session import materialize, new_run_folder
from barcast.sources.model_store import load_bundles, save_bundles
from barcast.sources.tables import read_table
from tests import market


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text, root operator first."""

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_push_down_date_filter_and_prune_columns(spark, data_dir, plan):
    assert "LessThan(trade_date,2025-01-01)" in plan(
        QUERIES["universe_bars"](spark, data_dir), "formatted"
    )
    expected_schema = "ReadSchema: struct<seq:bigint,ticker:string,trade_date:date,close_price:double>"
    assert expected_schema in plan(QUERIES["macd"](spark, data_dir), "formatted")


def test_plan_is_independent_of_ticker_count(spark, data_dir, plan):
    def get_plan_operators(ticker_count: int) -> list[str]:
        ranges = spark.range(ticker_count).selectExpr(
            "string(id) AS ticker", "DATE'2024' AS start_date", "DATE'2025' AS end_date"
        )
        plan_text = plan(
            compute_range_indicators(
                shard_ranges(ranges), read_table(spark, data_dir, "daily_bars")
            )
        )
        return re.findall(r"^\W*(\w+)", plan_text, re.MULTILINE)

    assert get_plan_operators(2) == get_plan_operators(100) == get_plan_operators(101)


def test_rolling_windows_run_per_ticker_and_only_running_sums_per_range(
    spark, data_dir, plan
):
    windows = [
        line
        for line in plan(QUERIES["request_features"](spark, data_dir)).splitlines()
        if "Window [" in line
    ]
    range_windows = [line for line in windows if "start_date" in line]
    assert 0 < len(range_windows) <= 4 and not any(
        "lag(" in line for line in range_windows
    )


def test_identical_streamed_requests_share_backtest_until_bars_or_bundle_change(spark):
    rows = market.bars("A", market.random_walk(100, seed=1))
    rows[-1]["fetched_at"] = datetime(2025, 3, 1, 0, 5)
    timestamps = [
        datetime(2025, 3, 1) + timedelta(seconds=seconds) for seconds in range(900)
    ]
    requests = market.make_df(
        spark,
        "forecast_requests",
        [market.make_request("A", received_at=ts) for ts in timestamps],
    )
    bundles = market.make_df(
        spark,
        "saved_bundles",
        [market.make_bundle("A"), market.make_bundle("A", datetime(2025, 3, 1, 0, 10))],
    )
    versions = build_bar_versions(market.make_df(spark, "daily_bars", rows))
    validated = with_bundle_ids_as_of(
        validate_forecast_requests(requests, bundles), bundles, versions
    )
    assert [
        row.bar_count
        for row in backtest(validated, versions, bundles).orderBy("as_of").collect()
    ] == [99, 100, 100]


def test_bundle_selection_prunes_model_columns_from_table_and_store(
    spark, data_dir, plan, tmp_path
):
    saved_bundles = read_table(spark, data_dir, "saved_bundles")
    for ticker in ("RISING", "FLAT"):
        save_bundles(saved_bundles.filter(f"ticker = '{ticker}'"), str(tmp_path))
    for bundles in (saved_bundles, load_bundles(spark, str(tmp_path))):
        for df in (
            get_serving_bundles(bundles).select("bundle_id", "models"),
            get_bundle_replacements(bundles),
        ):
            assert "threshold" not in plan(df, "formatted") and "points" not in plan(
                df, "formatted"
            )


def test_range_bars_are_not_shuffled_between_join_and_scoring(spark, data_dir, plan):
    plan_text = plan(QUERIES["request_backtest"](spark, data_dir))
    join_to_scoring_plan = plan_text.partition("FlatMapCoGroupsInArrow")[2].partition(
        "SortMergeJoin"
    )[0]
    assert "Window" in join_to_scoring_plan and "Exchange" not in join_to_scoring_plan


@pytest.mark.parametrize("name", ["series_gaps", "forecast_outcomes"])
def test_plan_has_no_single_partition_or_cross_join(spark, data_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, data_dir))
    assert not [
        term
        for term in ("SinglePartition", "CartesianProduct", "NestedLoop")
        if term in plan_text
    ]


def test_sharding_distributes_hot_key_and_preserves_join_rows(spark):
    sharded = shard(
        spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id"),
        ["key"],
        100,
    )
    joined = sharded.join(
        spark.range(-1, 3000).selectExpr("id AS key", "explode(array(1, 2)) AS part")
    ).collect()
    assert sorted((row.id, row.part) for row in joined) == [
        (row_id, part) for row_id in range(3000) for part in (1, 2)
    ]
    hot_shard_sizes = Counter(
        row.shard for row in joined if row.key == -1 and row.part == 1
    )
    assert len(hot_shard_sizes) == 10 and max(hot_shard_sizes.values()) < 150


def test_shards_stay_small_under_extreme_skew(spark):
    sharded = shard(spark.range(20_000).selectExpr("0 AS key", "id"), ["key"], 10)
    assert sharded.rows.groupBy("shard").count().agg({"count": "max"}).first()[0] < 30
    assert sorted(
        row.shard for row in sharded.copies(spark.sql("SELECT 0 AS key")).collect()
    ) == list(range(2000))


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing, and lower AQE thresholds so small data counts as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_hot_ticker_gets_forecasts_from_all_shards(spark, data_dir):
    start_dates = [
        str(date(2023, 1, 1) + timedelta(days=days))
        for days in range(4 * RANGES_PER_SHARD)
    ]
    requests = market.make_df(
        spark,
        "forecast_requests",
        [market.make_request("RISING", day) for day in start_dates],
    )
    bars = read_table(spark, data_dir, "daily_bars")
    bundles = read_table(spark, data_dir, "saved_bundles")
    universe = read_table(spark, data_dir, "ticker_universe")
    forecasts = forecast(
        with_bundle_ids(validate_forecast_requests(requests, universe), bundles),
        bars,
        bundles,
    )
    results = forecasts.select(
        "best_model", "best_mse", "next_day_prediction", "current_price"
    ).collect()
    assert results == [("ridge", 1.0, 79.0, 80.0)] * len(start_dates)


def test_bar_versions_drop_duplicates_that_were_never_current(spark):
    [bar] = market.bars("HOT", [5.0], seq=10)
    duplicates = [market.make_redelivered_bar(bar) for _ in range(2000)]
    rows = [*duplicates, bar, bar | {"seq": 1, "fetched_at": datetime(2030, 1, 1)}]
    versions = build_bar_versions(market.make_df(spark, "daily_bars", rows))
    assert sorted(versions.select("seq", "displaced_at").collect()) == [
        (1, None),
        (10, datetime(2030, 1, 1)),
    ]


def test_median_per_model_is_exact(spark):
    df = spark.range(100_001).selectExpr("id % 2 AS model", "double(id * id) AS value")
    assert dict(median_per_model(df, "value").collect()) == {
        0: 50_000**2,
        1: (49_999**2 + 50_001**2) / 2,
    }


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - before
    assert Path(new_run_folder(spark, "job")).parent == checkpoint_dir


def test_flatten_bundles_exports_node_list_trees_from_model_store(spark, tmp_path):
    bundles = [
        market.make_bundle("A"),
        market.make_bundle("B") | {"random_forest": None},
    ]
    save_bundles(market.make_df(spark, "saved_bundles", bundles), str(tmp_path))
    trees = (
        flatten_bundles(load_bundles(spark, str(tmp_path)))
        .filter("model = 'random_forest'")
        .orderBy("part_no")
    )
    leaves_per_tree = [
        [node.get("leaf") for node in tree]
        for tree in bundles[0]["random_forest"]["trees"]
    ]
    assert trees.select("ticker", "leaf").collect() == [
        ("A", leaves) for leaves in leaves_per_tree
    ]


def test_as_of_ranges_avoid_indicator_shuffle_and_preserve_all_shards(spark, plan):
    versions = build_bar_versions(
        market.make_df(spark, "daily_bars", market.bars("A", [1.0, 2.0]))
    )
    hot_count = 300
    ranges = spark.range(hot_count + 1).selectExpr(
        "'A' AS ticker",
        "DATE'2000' + int(id) AS start_date",
        "DATE'2030' AS end_date",
        f"if(id < {hot_count}, TIMESTAMP_NTZ'2030-01-01', TIMESTAMP_NTZ'2031-01-01') AS as_of",
    )
    df = compute_range_indicators(shard_ranges(ranges), versions)
    assert (
        "Exchange"
        not in plan(df)
        .partition("SortMergeJoin")[2]
        .partition("FileScan")[2]
        .partition("Window")[0]
    )
    assert Counter(row.bar_no for row in df.collect()) == {
        1: hot_count + 1,
        2: hot_count + 1,
    }


def test_pca_on_full_batch_of_folds_has_bounded_peak_memory():
    with patch.object(preprocessing.F, "arrow_udf") as mock_udf:
        preprocessing.with_components(Mock())
    [decompose] = mock_udf.return_value.call_args.args
    covariance, scales = (
        pa.repeat(row, 5000) for row in ([[2.0**-800] + [0.0] * 9] * 19, [1.0] * 18)
    )
    tracemalloc.start()
    components = decompose(covariance, scales)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        len(components) == 5000
        and components[0] == components[-1]
        and peak_bytes < 20_000_000
    )
