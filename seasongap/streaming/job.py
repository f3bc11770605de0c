"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seasongap.folders import new_scratch_path, scratch_scope

# Limits the work and state updates per micro-batch when a job starts with a large backlog.
FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """Maintains tables in ``<output_dir>/<name>`` from a stream, resuming from its checkpoint.

    Batch ``n`` reads version ``n`` of the job's tables and writes version ``n + 1``. A batch
    replayed after a restart writes only the tables that have not yet committed that version.
    """

    name: str

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = f"{output_dir or new_scratch_path(spark, 'streams')}/{self.name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit the groups each batch updated."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables from one batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``'1 minute'``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.update(batch_df, batch_id + 1)
