"""Shared streaming job definition: an input stream, a micro-batch handler and the table it maintains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barcast.session import working_tables
from barcast.sources.stored_table import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """Calls `apply_batch` with each micro-batch of `stream`, the `output` directory and a replay-stable batch name.

    Stored table writes are idempotent per batch name, which gives exactly-once semantics across restarts.
    Staging tables are removed after each batch. Each job needs its own output directory.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, str, str], object]
    open_table: Callable[[SparkSession, str], StoredTable]
    output: str
    output_mode: str = "append"

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.open_table(self.stream.sparkSession, self.output).read()

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(batch_df.sparkSession):
            self.apply_batch(batch_df, self.output, f"stream-{batch_id}")
