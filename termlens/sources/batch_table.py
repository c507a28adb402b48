"""Plain Parquet tables with exactly-once writes for incremental jobs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termlens import storage
from termlens.sources.local import create_local_dataframe

COMPACT_EVERY = 16

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BatchTable:
    """A table partitioned by batch ID, with one ``batch=<n>`` directory per batch.

    A batch becomes visible once its write commits. Writes are idempotent, so a job can retry a
    batch after a crash. Each attempt writes to its own directory, and partial output from failed
    attempts is ignored. The cost of an update scales with the batch size, not the table size.

    If ``merge`` is set, batches are deltas that it merges into the current rows on read, with the
    batch ID available in the ``batch`` column. Every ``COMPACT_EVERY`` batches the merged rows are
    compacted into a snapshot, so reads do not slow down as batches accumulate. Files are sorted by
    the ``cluster_by`` column to enable data skipping for filters on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._snapshots = f"{folder}_snapshots"
        self._fields = StructType.fromDDL(schema)
        self._schema = f"{schema}, batch bigint"
        self._merge = merge
        self._cluster_by = cluster_by
        self._own_folders: dict[str, int] = {}

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches still in storage, in ascending order."""
        return sorted(self._finished(self._folder))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as a batch using the table schema, unless the batch is already committed."""
        self._write_once(self._folder, batch_id, df)
        if self._merge:
            snapshot_id = max(self._finished(self._snapshots), default=-1)
            if batch_id - snapshot_id >= COMPACT_EVERY:
                self._write_once(self._snapshots, batch_id, self.read(through=batch_id))
                # Retain the previous snapshot and everything after it for in-flight readers.
                self.forget_before(snapshot_id)

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next batch and return its ID."""
        batch_id = max(self.batches(), default=-1) + 1
        self.write(batch_id, df)
        return batch_id

    def read(self, through: float = math.inf) -> DataFrame:
        """Read the current table, or its state as of batch ``through`` (inclusive)."""
        df, n_parts = self._parts(through)
        merged = self._merge(df) if self._merge and n_parts > 1 else df
        return merged.select(self._fields.names)

    def read_unmerged(self, through: float = math.inf) -> DataFrame:
        """Return the rows that ``read`` would merge, so callers can filter them first."""
        return self._parts(through)[0]

    def read_last(self, through: float = math.inf) -> DataFrame:
        """Read the latest batch up to ``through``, for tables whose batches are full versions."""
        batch_paths = self._finished(self._folder, through)
        return self._scan(
            self._folder, [batch_paths[max(batch_paths)]] if batch_paths else []
        ).drop("batch")

    def forget_before(self, min_batch_id: int) -> None:
        """Delete older directories written by this instance, keeping those from earlier runs."""
        for folder in [
            folder
            for folder, batch_id in self._own_folders.items()
            if batch_id < min_batch_id
        ]:
            storage.delete_owned_folder(self._spark, folder)
            del self._own_folders[folder]

    def keep_last(self, n_batches: int) -> None:
        """Expire all but the latest ``n_batches``, for tables whose batches are full versions."""
        self.forget_before(min(self.batches()[-n_batches:], default=0))

    def _parts(self, through: float) -> tuple[DataFrame, int]:
        """Return the union of the latest snapshot and later batches, and the number of inputs."""
        snapshots = self._finished(self._snapshots, through)
        snapshot_id = max(snapshots, default=-1)
        delta_paths = [
            path
            for n, path in self._finished(self._folder, through).items()
            if n > snapshot_id
        ]
        df = self._scan(self._folder, delta_paths)
        if snapshots:
            df = df.unionByName(self._scan(self._snapshots, [snapshots[snapshot_id]]))
        return df, bool(snapshots) + len(delta_paths)

    def _write_once(self, base_path: str, batch_id: int, df: DataFrame) -> None:
        batch_path = f"{base_path}/batch={batch_id}"
        if storage.find_paths(self._spark, batch_path, "attempt=*/_SUCCESS"):
            return
        n_prior_attempts = len(storage.find_paths(self._spark, batch_path, "attempt=*"))
        attempt_path = f"{batch_path}/attempt={n_prior_attempts}"
        columns = (col(field.name).cast(field.dataType) for field in self._fields)
        df = df.select(*columns)
        if self._cluster_by:
            df = df.sortWithinPartitions(self._cluster_by)
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(attempt_path)
        self._own_folders[attempt_path if n_prior_attempts else batch_path] = batch_id

    def _finished(self, base_path: str, through: float = math.inf) -> dict[int, str]:
        """Map each committed batch ID to the path of its successful attempt."""
        committed = {}
        for marker in storage.find_paths(
            self._spark, base_path, "batch=*/attempt=*/_SUCCESS"
        ):
            batch_dir, attempt_dir, _ = marker.split("/")
            committed[int(batch_dir.removeprefix("batch="))] = (
                f"{base_path}/{batch_dir}/{attempt_dir}"
            )
        return {
            batch_id: path
            for batch_id, path in committed.items()
            if batch_id <= through
        }

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", base_path)
        return reader.parquet(*paths).drop("attempt")
