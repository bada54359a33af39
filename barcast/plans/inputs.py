"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bars import deduplicate_bars
from barcast.operators.features import feature_rows
from barcast.sources.model_store import load_bundles
from barcast.sources.tables import read_table


def read_deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first bar received for each ticker and date, including its fetch timestamp."""
    return deduplicate_bars(read_table(spark, data_dir, "daily_bars"))


def resolve_bundle_path(data_dir: str, store: str | None) -> str:
    """Return the model bundle path: `store` if given, otherwise the `saved_bundles` table in `data_dir`."""
    return store or f"{data_dir}/saved_bundles.parquet"


def saved_bundles(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    """Read the model bundles from the path returned by `resolve_bundle_path`."""
    return load_bundles(spark, resolve_bundle_path(data_dir, store))


def load_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with their train/test split assignment."""
    return feature_rows(read_deduplicated_bars(spark, data_dir), "split")
