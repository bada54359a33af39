"""Storage for bars ingested from CSV downloads, and their conversion to the `daily_bars` schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id

from barcast.schemas import BAR_KEY, BAR_VALUE_FIELDS, BAR_VALUE_COLUMNS
from barcast.session import stage
from barcast.sources.layout import BY_TICKER_AND_DAY
from barcast.sources.stored_table import StoredTable, latest_write_wins

FILE_BARS_SCHEMA = f"file_id bigint, line_no int, ticker string, trade_date date, {BAR_VALUE_FIELDS}, landed_at timestamp_ntz"
# Number of low-order bits of `seq` reserved for the line offset within a range partition of files.
LINE_BITS = 43


def file_bar_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that stores every valid line of the ingested files."""
    return StoredTable(
        spark,
        f"{folder}/file_bars",
        FILE_BARS_SCHEMA,
        latest_write_wins("file_id", "line_no"),
        BY_TICKER_AND_DAY,
    )


def as_deliveries(lines: DataFrame) -> DataFrame:
    """Convert stored lines to the `daily_bars` schema, with `seq` ordered by `landed_at`, `file_id` and `line_no`.

    Only the file-level rows are sorted. Each range partition is numbered independently, since `seq` may have gaps.
    """
    arrival_order = ["landed_at", "file_id"]
    files = lines.groupBy(*arrival_order).agg(F.max("line_no").alias("lines"))
    partitioned_files = stage(
        files.repartitionByRange(*arrival_order).withColumn(
            "part", spark_partition_id().cast("long")
        )
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("part").orderBy(*arrival_order)
    ) - col("lines")
    file_offsets = partitioned_files.select(
        "file_id", (shiftleft("part", LINE_BITS) + line_offset).alias("first_seq")
    )
    lines_with_offsets = lines.join(file_offsets, "file_id")
    return lines_with_offsets.selectExpr(
        "first_seq + line_no AS seq",
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "landed_at AS fetched_at",
    )
