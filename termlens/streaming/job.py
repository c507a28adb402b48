"""Base class for streaming jobs: storage layout, exactly-once batches and restart recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Data may arrive arbitrarily late, so deduplication state never expires. RocksDB keeps that state
# on disk, and changelog checkpointing uploads only the changes from each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    A job restarted with the same folder resumes from the checkpoint. Spark replays the interrupted
    batch with the same batch id, and because ``process`` writes only to batch tables, the replay
    is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stream-level transformations, such as deduplication."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, such as ``"5 minutes"``, until stopped.

        Without an interval, the query processes all available data and then terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _default_state_store_config(stream.sparkSession):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition exactly once, which commits the streaming state.
        batch.persist()
        try:
            if batch.count():
                self.process(batch, batch_id)
        finally:
            batch.unpersist()


@contextmanager
def _default_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
