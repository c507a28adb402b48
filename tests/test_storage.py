"""Tests for the shared storage directory and batch tables."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from termlens import storage
from termlens.sources.batch_table import BatchTable
from termlens.sources.local import create_local_dataframe
from tests.support import collect_sorted_rows

SCHEMA = "key string, n bigint"


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_configured_checkpoint_dir_is_used_unchanged():
    spark = make_mock_session("yarn", "hdfs://cluster/shared/")
    assert storage.new_work_folder(spark, "x").startswith(
        "hdfs://cluster/shared/termlens/x-"
    )
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_mock_session(master, None))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    spark = make_mock_session("local[4]", None)
    storage.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_batch_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.write(0, create_local_dataframe(spark, [("a", 1)], SCHEMA))
    table.write(0, create_local_dataframe(spark, [("a", 1)], SCHEMA))
    create_local_dataframe(spark, [("half", 1)], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "t" / "batch=1" / "attempt=0"))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.append(create_local_dataframe(spark, [("b", 2)], SCHEMA)) == 1
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(through=0)) == [("a", 1)]
    assert collect_sorted_rows(table.read_last()) == [("b", 2)]


def test_compaction_preserves_rows_and_deletes_only_its_own_directories(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return BatchTable(spark, str(tmp_path / "t"), SCHEMA, add_up)

    monkeypatch.setattr("termlens.sources.batch_table.COMPACT_EVERY", 2)
    batch_df = create_local_dataframe(spark, [("a", 1)], SCHEMA)
    open_table().write(0, batch_df)
    table = open_table()
    for batch_id in range(1, 7):
        table.write(batch_id, batch_df)
        assert collect_sorted_rows(open_table().read()) == [("a", batch_id + 1)]
        assert collect_sorted_rows(table.read(through=batch_id - 1)) == [
            ("a", batch_id)
        ]
    assert table.batches() == [0, 3, 4, 5, 6]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
