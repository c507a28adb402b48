"""Resolve the current version of each review from the archive and the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, row_number

from termlens.operators.partitioning import salted_join


def deduplicate_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``message_id`` and ``extra_cols``, dropping redeliveries, which are exact duplicates.

    Call this after reducing the raw text, since only the selected columns are shuffled.
    """
    return messages.select("message_id", *extra_cols).dropDuplicates(["message_id"])


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return each review's latest message by ``written_at`` (nulls oldest), then ``message_id``.

    Each task keeps one row per review before the shuffle, regardless of the number of revisions.
    """
    newest_first = Window.partitionBy("review_id").orderBy(
        desc_nulls_last("written_at"), desc("message_id")
    )
    ranked = messages.withColumn("_age", row_number().over(newest_first))
    return ranked.filter(col("_age") == 1).drop("_age")


def upsert_revisions(archive: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into ``archive`` by ``review_id``. Expects one revision per review."""
    unchanged = archive.join(revisions.select("review_id"), "review_id", "left_anti")
    return unchanged.unionByName(revisions, allowMissingColumns=True)


def exclude_archived_reviews(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Return messages for reviews not in the archive, using a salted join to handle skew."""
    archived = archive.select("review_id", lit(True).alias("_archived"))
    joined = salted_join(
        messages, archived, ["review_id"], spread_by=["message_id"], how="left"
    )
    return joined.filter(col("_archived").isNull()).drop("_archived")
