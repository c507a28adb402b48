"""Helpers for shared storage, reliable checkpoints and file system operations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    On a cluster, it is configured with ``spark.checkpoint.dir``. Only local mode, which runs on a
    single machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termlens-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/termlens/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    filesystem, glob = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in filesystem.globStatus(glob) or ()
    ]
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its file system scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def publish_file(spark: SparkSession, staged_path: str, path: str) -> None:
    """Move a staged file to ``path`` in a single rename, overwriting any existing file."""
    filesystem, target = _resolve(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(hadoop.Path(staged_path), target, options)


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )
