"""Base class for streaming jobs, providing checkpointing, output tables and exactly-once merges."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagelens.sources.merged_table import MergedTable, Transform


class StreamingJob(ABC):
    """A job that merges each micro-batch into output tables under ``location``.

    On restart, Spark replays the last uncommitted batch with the same batch ID, and each table merges
    an ID only once. Restarting from the same location therefore neither loses nor duplicates input.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._tables: list[MergedTable] = []

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams. Spark computes every output column, even those ``store`` does not use."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge one micro-batch of ``transform`` output into the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval`` or, if omitted, processes all available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, str(batch_id))
            )
            .option("checkpointLocation", posixpath.join(self.location, "progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def compact(self) -> list[str]:
        """Compact each table into a single plain directory and return the paths. Call only between runs."""
        return [table.compact() for table in self._tables]

    def table(
        self,
        name: str,
        schema: str,
        combine: Transform | None = None,
        key_columns: Sequence[str] = (),
    ) -> MergedTable:
        """Register and return an output table for the job."""
        self._tables.append(
            MergedTable(
                self.spark,
                posixpath.join(self.location, name),
                schema,
                combine,
                key_columns,
            )
        )
        return self._tables[-1]
