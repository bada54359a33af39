"""Model store with one bundle row per ticker, so that an upsert never mixes old and new model artifacts."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bundles import with_bundle_status
from barcast.schemas import BUNDLE_FIELDS, FITTED_MODEL_FIELDS, SAVED_BUNDLES_SCHEMA
from barcast.sources.folders import STRICT_READ_OPTIONS
from barcast.sources.stored_table import StoredTable, latest_write_wins

# The `with_bundle_status` columns are stored too, so that selecting a bundle doesn't require reading its models.
STORED_BUNDLES_SCHEMA = (
    f"{BUNDLE_FIELDS}, {FITTED_MODEL_FIELDS}, status string, models array<string>"
)
# A bundle with a full forest is a very large row. Small row groups keep each read batch within memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def open_model_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the model store at `path`, which need not exist yet."""
    return StoredTable(
        spark,
        path,
        STORED_BUNDLES_SCHEMA,
        latest_write_wins("ticker"),
        write_options=SMALL_ROW_GROUP_OPTIONS,
    )


def save_bundles(bundles: DataFrame, path: str) -> DataFrame:
    """Upsert the bundles by ticker and return them as stored, including any extra columns."""
    return open_model_store(bundles.sparkSession, path).upsert(
        with_bundle_status(bundles)
    )


def load_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read bundles from a model store or a plain Parquet table of saved bundles. Raise if `path` doesn't exist."""
    store = open_model_store(spark, path)
    return (
        store.read()
        if store.exists()
        else spark.read.schema(SAVED_BUNDLES_SCHEMA)
        .options(**STRICT_READ_OPTIONS)
        .parquet(path)
    )
