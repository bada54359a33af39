"""Merge-on-read tables with upsert support, stored as plain directories of files.

Each write goes to a new numbered directory and is committed once Spark adds its `_SUCCESS` marker. Partial
writes are therefore never visible, readers get snapshot isolation, and an upsert writes only its own rows.
Files are never deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from barcast.sources.folders import STRICT_READ_OPTIONS, exists, list_names
from barcast.sources.layout import PARTITION_COLUMNS, PartitionLayout

Transform = Callable[[DataFrame], DataFrame]


def latest_write_wins(*keys: str) -> Transform:
    """Return a merge function that keeps each key's rows from the latest commit containing that key."""

    def merge(df: DataFrame) -> DataFrame:
        commit_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("commit")))
        return df.withColumn("age", commit_rank).filter("age = 1").drop("age")

    return merge


def build_replacement_rows(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add a tombstone per key, so that a `latest_write_wins` upsert leaves each key only its rows in `df`, if any."""
    return df.unionByName(
        keys_df.withColumn("deleted", lit(True)), allowMissingColumns=True
    )


class _Commit(NamedTuple):
    """A single write. It supersedes earlier commits from `oldest` onward, and `level` is its compaction level."""

    number: int
    oldest: int
    level: int
    batch: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:010}.{self.oldest}.{self.level}.{self.batch}"


@dataclass(frozen=True)
class StoredTable:
    """A table at `path`. On read, `merge` reconciles rows that share a key across commits.

    If the schema has a `deleted` column, rows where it is true are tombstones: merged normally, but never returned.
    Every `fold_size` commits of the same level are compacted into one, which limits the directories to scan.
    A `layout` partitions every write, so that `read_within` can prune most of the table.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Transform | None = None
    layout: PartitionLayout | None = None
    file_format: str = "parquet"
    write_options: dict[str, str] = field(default_factory=dict)
    fold_size: int = 10

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current snapshot, unaffected by later writes. `key_filter` is applied before merging."""
        return drop_tombstones(self._merged(self._live_commits(), key_filter))

    def read_within(
        self, spans: DataFrame, exclude_batch: str | None = None
    ) -> DataFrame:
        """Read the rows of the tickers in `spans`, limited to `first_day` through `last_day` if the layout is dated.

        The commit for `exclude_batch` is skipped, unless it has already been compacted with others.
        """
        live_commits = [
            commit for commit in self._live_commits() if commit.batch != exclude_batch
        ]
        names = (
            name
            for commit in live_commits
            for name in list_names(self.spark, f"{self.path}/{commit.folder}")
        )
        bucket_counts = {
            int(name.removeprefix("of_buckets="))
            for name in names
            if name.startswith("of_buckets=")
        }
        return drop_tombstones(
            self._merged(
                live_commits, lambda df: self.layout.select(df, spans, bucket_counts)
            )
        )

    def upsert(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Upsert `df` and return its rows as stored. The write is idempotent for a named `batch`."""
        batch_commits = [
            commit
            for commit in self._commits()
            if commit.batch == batch and self._is_complete(commit)
        ]
        if not batch_commits:
            self._fold()
            batch_commits = [self._write(df, batch=batch)]
        return self._load(batch_commits, df.schema.toDDL()).select(df.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return its rows as stored."""
        self._write(df, oldest=0)
        return self.read()

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._live_commits())

    def superseded_folders(self) -> list[str]:
        """List the commit directories that no new read will use, for a retention policy to remove."""
        live = self._live_commits()
        superseded = [
            commit
            for commit in self._commits()
            if live and commit < live[0] and commit not in live
        ]
        return [f"{self.path}/{commit.folder}" for commit in superseded]

    def _fold(self) -> None:
        latest_commits = self._live_commits()[: self.fold_size]
        if (
            len(latest_commits) == self.fold_size
            and len({commit.level for commit in latest_commits}) == 1
        ):
            self._write(
                self._merged(latest_commits),
                oldest=latest_commits[-1].oldest,
                level=latest_commits[0].level + 1,
            )
            self._fold()

    def _write(
        self,
        df: DataFrame,
        batch: str | None = None,
        oldest: int | None = None,
        level: int = 0,
    ) -> _Commit:
        number = max((commit.number for commit in self._commits()), default=0) + 1
        commit = _Commit(
            number,
            number if oldest is None else oldest,
            level,
            batch or uuid.uuid4().hex,
        )
        options = self.write_options | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        if self.file_format == "parquet":
            options.setdefault("compression", "zstd")
        writer = self.layout.writer(df) if self.layout else df.write
        writer.format(self.file_format).options(**options).save(
            f"{self.path}/{commit.folder}"
        )
        return commit

    def _merged(
        self, commits: list[_Commit], key_filter: Transform | None = None
    ) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._load(commits, self.schema)
        data_columns = df.drop("commit", *PARTITION_COLUMNS).columns
        df = key_filter(df) if key_filter else df
        return (self.merge(df) if self.merge and len(commits) > 1 else df).select(
            *data_columns
        )

    def _load(self, commits: list[_Commit], schema: str) -> DataFrame:
        partition_fields = [
            f"{name} int" for name in (self.layout.columns if self.layout else ())
        ]
        reader = self.spark.read.format(self.file_format).schema(
            ", ".join([schema, "commit string", *partition_fields])
        )
        return reader.load(
            [f"{self.path}/{commit.folder}" for commit in commits],
            basePath=self.path,
            **STRICT_READ_OPTIONS,
        )

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in sorted(self._commits(), reverse=True):
            if (
                not live_commits or commit.number < live_commits[-1].oldest
            ) and self._is_complete(commit):
                live_commits.append(commit)
        return live_commits

    def _commits(self) -> list[_Commit]:
        names = list_names(self.spark, self.path)
        fields = (
            name.removeprefix("commit=").split(".", 3)
            for name in names
            if name.startswith("commit=")
        )
        return [_Commit(*map(int, numbers), batch) for *numbers, batch in fields]

    def _is_complete(self, commit: _Commit) -> bool:
        return exists(self.spark, f"{self.path}/{commit.folder}/_SUCCESS")


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstone rows and the `deleted` column, if present."""
    return (
        df.filter("deleted IS NOT TRUE").drop("deleted")
        if "deleted" in df.columns
        else df
    )


def overwrite_table(path: str, df: DataFrame) -> DataFrame:
    """Overwrite the table at `path` with `df` and return its rows as stored."""
    return StoredTable(df.sparkSession, path, df.schema.toDDL()).replace(df)


def upsert_into(path: str, df: DataFrame, *keys: str) -> DataFrame:
    """Upsert `df` by `keys` into the table at `path` and return the upserted rows as stored."""
    return drop_tombstones(
        StoredTable(
            df.sparkSession, path, df.schema.toDDL(), latest_write_wins(*keys)
        ).upsert(df)
    )


def has_output(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has a completed commit."""
    return StoredTable(spark, path, "").exists()


def read_output(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """Read a table written by `overwrite_table` or, given its keys, by `upsert_into`."""
    live_commits = StoredTable(spark, path, "")._live_commits()
    if not live_commits:
        raise FileNotFoundError(f"No completed write at {path}.")
    raw_df = spark.read.options(basePath=path).parquet(
        *(f"{path}/{commit.folder}" for commit in live_commits)
    )
    schema = (
        raw_df.drop("commit", *PARTITION_COLUMNS)
        .withColumn("deleted", lit(None).cast("boolean"))
        .schema
    )
    return StoredTable(
        spark, path, schema.toDDL(), latest_write_wins(*keys) if keys else None
    ).read()
