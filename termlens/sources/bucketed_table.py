"""A write-once bucketed table for joining large datasets without shuffling them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termlens import storage
from termlens.operators.partitioning import get_shuffle_partitions
from termlens.sources.batch_table import SUCCESS_MARKER_OPTIONS
from termlens.sources.local import create_local_dataframe


class BucketedTable:
    """Parquet files in ``folder``, bucketed and sorted by ``key``.

    Spark reads bucketing metadata only from its catalog, so the files are temporarily registered
    as an external table for each read or write. Dropping that table does not delete the files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key

    def write_once(self, df: DataFrame) -> None:
        """Write ``df`` using the table schema, unless an earlier write has committed."""
        if self._finished():
            return
        table_name = _generate_table_name()
        n_buckets = get_shuffle_partitions(df)
        columns = (
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self._schema)
        )
        writer = df.select(*columns).repartition(n_buckets, self._key).write
        writer.bucketBy(n_buckets, self._key).sortBy(self._key).saveAsTable(
            table_name,
            "parquet",
            path=self._location(f"{table_name}/{n_buckets}"),
            **SUCCESS_MARKER_OPTIONS,
        )
        self._spark.sql(f"DROP TABLE {table_name}")

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no write has committed yet."""
        if not (success_markers := self._finished()):
            return create_local_dataframe(self._spark, [], self._schema)
        table_name = _generate_table_name()
        attempt_dir = success_markers[0].removesuffix("/_SUCCESS")
        location = self._location(attempt_dir).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._schema}) USING parquet LOCATION '{location}'"
            f" CLUSTERED BY ({self._key}) SORTED BY ({self._key})"
            f" INTO {int(attempt_dir.split('/')[1])} BUCKETS"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _finished(self) -> list[str]:
        return storage.find_paths(self._spark, self._folder, "bucketed_*/*/_SUCCESS")

    def _location(self, attempt_dir: str) -> str:
        return storage.qualify_path(self._spark, f"{self._folder}/{attempt_dir}")


def _generate_table_name() -> str:
    return f"bucketed_{uuid.uuid4().hex}"
