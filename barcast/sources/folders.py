"""File system helpers built on Spark's Hadoop FileSystem API. Requires a classic session, not Spark Connect."""

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Fail the scan on a corrupt or missing file, regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = resolve_hadoop_path(spark, location)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def resolve_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the absolute local path of `location`, or None if it isn't on a local POSIX file system."""
    fs, path = resolve_hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
