"""Update document counters for new and revised reviews without recounting the archive."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termlens.operators.counters import (
    add_counters,
    union_counter_views,
    category_sizes,
    category_term_freq,
    count_documents,
)
from termlens.operators.documents import prepare_documents
from termlens.operators.partitioning import lookup_join
from termlens.operators.versions import latest_versions, upsert_revisions
from termlens.profiles import REPORT
from termlens.sources.batch_table import BatchTable
from termlens.sources.bucketed_table import BucketedTable
from termlens.storage import checkpoint

_REVIEW_SCHEMA = "review_id bigint, category string, summary string, review_text string"
_VERSION_SCHEMA = f"{_REVIEW_SCHEMA}, message_id bigint, written_at timestamp"


class CounterStore:
    """Document counters for an archive, stored in ``folder`` and updated incrementally from feeds.

    Update 0 counts the archive and stores a bucketed copy, so superseded reviews can be looked up
    without a shuffle. Each later update first logs its new versions, then adds their counts and
    subtracts those of the versions they supersede. If an update is interrupted between these
    steps, the next call completes it from the log.
    """

    def __init__(
        self, archive: DataFrame, stopwords: Collection[str], folder: str
    ) -> None:
        spark = archive.sparkSession
        self._source, self._stopwords = archive, stopwords
        self._archive = BucketedTable(
            spark, f"{folder}/archive", _REVIEW_SCHEMA, "review_id"
        )
        self._versions = BatchTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, latest_versions
        )
        self._counters = BatchTable(
            spark,
            f"{folder}/counters",
            "category string, term string, n_docs bigint",
            add_counters,
        )

    def apply(self, feed: DataFrame) -> DataFrame:
        """Merge a feed's messages, ignoring those that are stale or already applied.

        Returns the changed counters, with ``n_before`` and ``n_after``.
        """
        last_id = self._finish_last_update()
        versions = self._versions.read()
        messages = feed.select(versions.columns)
        existing = versions.join(
            messages.select("review_id").distinct(), "review_id", "left_semi"
        )
        latest = latest_versions(messages.unionByName(existing))
        self._versions.write(
            last_id + 1, latest.join(existing, "message_id", "left_anti")
        )
        update_id = self._finish_last_update()

        n_docs = col("n_docs")
        delta = self._counters.read_last(update_id)
        before = _filter_affected_counters(
            delta, self._counters.read_unmerged(last_id).drop("batch")
        )
        combined = before.withColumns(
            {"n_before": n_docs, "n_after": n_docs}
        ).unionByName(delta.withColumns({"n_before": lit(0), "n_after": n_docs}))
        totals = union_counter_views(combined, ["n_before", "n_after"])
        return totals.filter(col("n_before") != col("n_after"))

    def counters(self) -> DataFrame:
        """Return the current counters, excluding those that have dropped to 0."""
        return self._counters.read()

    def _finish_last_update(self) -> int:
        update_id = max(self._versions.batches(), default=0)
        if update_id not in self._counters.batches():
            docs = prepare_documents(
                self._signed_reviews(update_id), REPORT, self._stopwords
            )
            delta = count_documents(docs, weight=col("sign"))
            self._counters.write(update_id, delta.filter(col("n_docs") != 0))
        return update_id

    def _signed_reviews(self, update_id: int) -> DataFrame:
        """Return an update's incoming reviews with ``sign`` 1 and the superseded ones with -1."""
        self._archive.write_once(self._source)
        if update_id == 0:
            return self._archive.read().withColumn("sign", lit(1))
        incoming = self._versions.read_last(update_id)
        corpus = upsert_revisions(
            self._archive.read(), self._versions.read(update_id - 1)
        )
        superseded = corpus.join(incoming.select("review_id"), "review_id", "left_semi")
        return incoming.withColumn("sign", lit(1)).unionByName(
            superseded.withColumn("sign", lit(-1)), allowMissingColumns=True
        )


def _filter_affected_counters(delta: DataFrame, counters: DataFrame) -> DataFrame:
    """Filter ``counters`` to the terms in ``delta``, plus all category sizes."""
    changed_terms = checkpoint(delta.select("term").distinct())
    term_counters = lookup_join(
        category_term_freq(counters), changed_terms, ["term"], ["category"]
    )
    return term_counters.unionByName(category_sizes(counters), allowMissingColumns=True)
