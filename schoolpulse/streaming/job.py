"""Shared file source and restartable sink for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from schoolpulse import schemas

_BATCH_SETTINGS = {
    # A batch writes one file per affected day. AQE coalesces partitions by size only, so by default
    # it would assign hundreds of small daily partitions to one task and leave the other cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Later batches reread the stored timestamps, and the INT96 default is larger and slower.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cached data is unpersisted after each batch, so compressing it is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(schemas.SOURCES[table])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    On restart, Spark replays the unfinished batch with the same batch ID. Each table records the
    batch IDs it has applied, so every batch takes effect exactly once.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an ``interval`` like ``15 minutes``.

        A job's ``as_of`` time is fixed while it runs. Restart such a job for each new ``as_of``
        instead of leaving it running.
        """
        self.set_up()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _run_batch(self, rows: DataFrame, batch: int) -> None:
        # A streaming query runs in its own session, so the caller's settings are unaffected.
        for name, value in _BATCH_SETTINGS.items():
            rows.sparkSession.conf.set(name, value)
        self.apply(rows, batch)

    def set_up(self) -> None:
        """Run any batch work needed before the stream starts or resumes."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, rows: DataFrame, batch: int) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""
