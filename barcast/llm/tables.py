"""Readers and explicit schemas for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.tables import STRICT_READ_OPTIONS

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or a directory."""
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**STRICT_READ_OPTIONS)
        .parquet(f"{data_dir}/{name}.parquet")
    )


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a short hash that changes whenever a table file is added, removed or rewritten. Reads only metadata."""
    files = spark.read.load(
        [f"{data_dir}/{name}.parquet" for name in names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
