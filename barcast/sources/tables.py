"""Batch and streaming readers for the input tables, each with an explicit schema.

A data directory holds each table as `<name>.parquet`, either a single file or a directory of files.
The output of a CSV ingest job also works as a data directory, providing the ingested bars and their tickers.
A missing or unreadable table raises an error; it is never treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from barcast import schemas
from barcast.sources.file_store import as_deliveries, file_bar_table
from barcast.sources.folders import STRICT_READ_OPTIONS, exists

TABLE_SCHEMAS = {
    "daily_bars": schemas.DAILY_BARS_SCHEMA,
    "exchange_bars": schemas.DAILY_BARS_SCHEMA,
    "bar_files": schemas.BAR_FILES_SCHEMA,
    "ticker_universe": schemas.TICKER_UNIVERSE_SCHEMA,
    "forecast_requests": schemas.FORECAST_REQUESTS_SCHEMA,
    "training_requests": schemas.TRAINING_REQUESTS_SCHEMA,
    "saved_bundles": schemas.SAVED_BUNDLES_SCHEMA,
}

# Tables that can be derived from ingested downloads as a fallback.
DOWNLOAD_TRANSFORMS = {
    "daily_bars": as_deliveries,
    "ticker_universe": lambda df: df.selectExpr(
        "ticker", "string(NULL) AS company_name"
    ).distinct(),
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, because Spark orders NaN above every price."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return (
        df.withColumns({name: nanvl(name, lit(None)) for name in double_columns})
        if double_columns
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    path = f"{data_dir}/{name}.parquet"
    if (
        name in DOWNLOAD_TRANSFORMS
        and not exists(spark, path)
        and (ingested := file_bar_table(spark, data_dir)).exists()
    ):
        return DOWNLOAD_TRANSFORMS[name](ingested.read())
    return nan_to_null(
        spark.read.schema(TABLE_SCHEMAS[name])
        .options(**STRICT_READ_OPTIONS)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, **STRICT_READ_OPTIONS
    )
    # The file source requires a plain path to be a directory, but a glob can also match a single file.
    return nan_to_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))
