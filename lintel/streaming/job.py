"""Base classes for streaming jobs: folder layout, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lintel.schema import INPUT_SCHEMAS
from lintel.sources import filesystem
from lintel.sources.parquet import conform_to_schema
from lintel.sources.tables import KeyedTable, Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one folder.

    State is kept in Spark's state store. A batch never reads the output of earlier batches, so
    its cost does not grow with the job's history.
    """

    input_name: ClassVar[str] = "daily_listings"
    arrival_time: ClassVar[str] = "landed_at"
    output_mode: ClassVar[str] = "append"
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.output = f"{folder}/output"

    def read_inbox(
        self, input_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files under ``input_dir``, oldest first, with the declared schema."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.input_name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(input_dir, recursiveFileLookup=True)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, with Spark managing any state."""

    @abstractmethod
    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        """Return the writer for the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.sink(self.prepare(stream)).trigger(**trigger)
        checkpoint = f"{self.folder}/checkpoint"
        return [
            writer.start(outputMode=self.output_mode, checkpointLocation=checkpoint)
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class AppendJob(StreamJob):
    """Appends rows matching ``schema`` through Spark's exactly-once file sink."""

    partition_by: ClassVar[Sequence[str]] = ()

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        writer = conform_to_schema(prepared, self.schema).writeStream.partitionBy(
            *self.partition_by
        )
        return writer.format("parquet").option("path", self.output)

    def stored(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not filesystem.is_folder(self.spark, self.output):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(self.output)


class PublishJob(StreamJob):
    """Overwrites a small table matching ``schema`` after every batch."""

    output_mode = "complete"

    @property
    def table(self) -> Table:
        return Table(self.spark, self.output, self.schema)

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        return prepared.writeStream.foreachBatch(self.publish)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(batch, batch_id)


class UpsertJob(StreamJob):
    """Upserts rows matching ``schema`` by ``keys``. A retried batch replaces its earlier write."""

    keys: ClassVar[Sequence[str]]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            Table(self.spark, self.output, self.schema), self.keys, fold_after=None
        )

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        return prepared.writeStream.foreachBatch(self.table.upsert)

    def fold(self) -> None:
        """Compact the upserts into one table to speed up reads. Call ``catch_up`` first."""
        self.table.fold()
