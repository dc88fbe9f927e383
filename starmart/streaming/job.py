"""The file source, checkpointing and trigger handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.schema import ddl
from starmart.sources.tables import RECORDED_AT, TIME, SourceTable
from starmart.storage.files import Location


@dataclass(frozen=True)
class FileStreamSource:
    """Streams source tables from a folder as new files arrive in each `<table>.parquet`.

    With `since`, rows recorded before that date are skipped because a batch load already has them.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    since: date | None = None

    def stream(self, table: SourceTable) -> DataFrame:
        reader = self.spark.readStream.schema(ddl(table.columns)).options(
            maxFilesPerTrigger=self.files_per_batch,
            # By default, Spark ignores files more than a week older than the latest one.
            maxFileAge="36500d",
        )
        # Use a glob to support single-file tables, since a plain path must be a directory.
        df = reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")
        if self.since:
            return df.filter(col(RECORDED_AT) >= lit(self.since).cast(TIME))
        return df


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder and resumes from it.

    Spark may replay the last micro-batch after a restart, so `apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def changes(self, stream_source: FileStreamSource) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last micro-batch."""

    def start(
        self, stream_source: FileStreamSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, polling for new files every `trigger_interval` (e.g. '1 minute').

        Without an interval, the query processes all available files and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.changes(stream_source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "progress").uri)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_source: FileStreamSource) -> DataFrame:
        """Process all files that have arrived since the last run and return the result."""
        self.start(stream_source).awaitTermination()
        return self.read()
