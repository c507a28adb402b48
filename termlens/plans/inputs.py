"""Shared query inputs loaded from a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from termlens.learning.classifier import Classifier
from termlens.operators.documents import prepare_documents
from termlens.operators.partitioning import (
    is_small_input,
    lookup_join,
    repartition_small_input,
)
from termlens.operators.splits import split_dataset
from termlens.profiles import ML, Profile
from termlens.sources.lines import (
    file_key,
    read_lines_with_file_name,
    restore_files,
    write_lines,
)
from termlens.sources.stopwords import collect_stopwords
from termlens.sources.tables import read_table, read_text_table, stream_table
from termlens.storage import checkpoint, new_work_folder


class Inputs:
    """Loads the inputs for a single query from a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self._spark, self._data_dir, name)

    def texts(self, name: str = "reviews") -> DataFrame:
        """Read a table with unique IDs for text processing."""
        return read_text_table(self._spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream."""
        return stream_table(self._spark, self._data_dir, name)

    def text_stream(self, name: str) -> DataFrame:
        """Read a stream for pre-shuffle text processing, repartitioned if small, like ``texts``."""
        stream = self.stream(name)
        cores = self._spark.sparkContext.defaultParallelism
        return stream.repartition(cores) if is_small_input(self.table(name)) else stream

    def files(self, name: str) -> str:
        """Write a table of raw lines as text files for file-based jobs and return the directory."""
        folder = new_work_folder(self._spark, name)
        write_lines(self.table(name), folder)
        return folder

    def original_files(self, name: str) -> str:
        """Write text files like ``files``, preserving each line's source file and position."""
        folder = new_work_folder(self._spark, name)
        restore_files(self.table(name), folder)
        return folder

    def lines_by_file(self, name: str) -> DataFrame:
        """Read ``original_files`` back as ``line`` with the source table's ``file_name``."""
        file_names = self.table(name).select("file_name").distinct()
        file_names = checkpoint(
            file_names.withColumn("file", file_key(col("file_name")))
        )
        join_key = regexp_extract("file_name", r"/file=(\w+)/[^/]+/[^/]+$", 1).alias(
            "file"
        )
        lines = read_lines_with_file_name(
            self._spark, self.original_files(name)
        ).select(join_key, "line")
        return lookup_join(lines, file_names, ["file"], ["line"]).drop("file")

    @cached_property
    def stopwords(self) -> frozenset[str]:
        """The normalized stopword set."""
        return collect_stopwords(self.table("stopword_lines"))

    def stored_model(self) -> Classifier:
        """Load the classifier from the data directory's model tables."""
        return Classifier.load(self._spark, self._data_dir)

    def reviews(
        self, profile: Profile, label_col: str | None = "category"
    ) -> DataFrame:
        """Return the tokenized archive documents."""
        return prepare_documents(self.texts(), profile, self.stopwords, label_col)

    def split_reviews(self) -> DataFrame:
        """Return the archive's ML documents, each assigned to a split by its review ID."""
        return split_dataset(self.reviews(ML), col("review_id"))

    def deliveries(
        self, profile: Profile, label_col: str | None = "category"
    ) -> DataFrame:
        """Return the tokenized feed documents, one row per message delivery (not deduplicated)."""
        feed = repartition_small_input(self.table("review_feed"))
        return prepare_documents(feed, profile, self.stopwords, label_col)
