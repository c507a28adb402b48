"""Ingest reviews from raw export lines and from the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.versions import latest_versions, upsert_revisions
from termlens.sources.batch_table import BatchTable
from termlens.sources.bucketed_table import BucketedTable
from termlens.sources.json_reviews import (
    accepted_reviews,
    rejected_lines,
    validate_json_lines,
)
from termlens.sources.tables import SCHEMAS
from termlens.streaming.job import StreamJob

_SOURCE_LOCATION_SCHEMA = "file_name string, line_no int"
_REVISION_SCHEMA = f"{SCHEMAS['reviews']}, message_id bigint"


class JsonIngest(StreamJob):
    """Routes each numbered export line to either ``reviews`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        fields = "category string, summary string, review_text string"
        self.reviews = BatchTable(
            spark, f"{folder}/reviews", f"{_SOURCE_LOCATION_SCHEMA}, {fields}"
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{_SOURCE_LOCATION_SCHEMA}, outcome string, line string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_json_lines(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.reviews.write(batch_id, accepted_reviews(batch))
        self.quarantine.write(batch_id, rejected_lines(batch))


class ReviewUpsert(StreamJob):
    """Maintains the latest version of each review, starting from a copy of the archive.

    Revisions are spread across the archive, so copy-on-write would rewrite every file on each
    batch. Instead, they are stored separately and merged on read. The archive is bucketed by
    ``review_id``, so the merge shuffles only the revised ids.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._archive = BucketedTable(
            spark, f"{folder}/archive", SCHEMAS["reviews"], "review_id"
        )
        self._revisions = BatchTable(
            spark, f"{folder}/revisions", _REVISION_SCHEMA, latest_versions
        )

    def seed(self, reviews: DataFrame) -> None:
        """Copy the archive into the table, unless a previous run already did."""
        self._archive.write_once(reviews)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._revisions.write(batch_id, latest_versions(batch.drop("received_at")))

    def reviews(self) -> DataFrame:
        """Return one row per review; ``message_id`` is null for unrevised archive rows."""
        return upsert_revisions(self._archive.read(), self._revisions.read())
