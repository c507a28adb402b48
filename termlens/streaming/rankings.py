"""Streaming term rankings. Only new text is tokenized; earlier data is stored as counters."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens.functions.dates import utc_week
from termlens.operators.counters import add_counters, count_documents
from termlens.operators.documents import prepare_documents, select_documents, tokenize
from termlens.operators.partitioning import repartition_small_input
from termlens.operators.term_scores import (
    TOP_TERMS,
    chi2_scores,
    rank_terms,
    stored_contingency_cells,
    top_terms,
)
from termlens.profiles import REPORT
from termlens.sources.batch_table import BatchTable
from termlens.sources.json_reviews import parse_json_strict
from termlens.streaming.job import StreamJob
from termlens.streaming.redeliveries import drop_redeliveries
from termlens.streaming.weeks import build_week_filter, newest_batch_of_each_week

_COUNTERS_SCHEMA = "category string, term string, n_docs bigint"
_RANKING_SCHEMA = "category string, term string, a bigint, chi2 double, term_rank int"


class LiveTopTerms(StreamJob):
    """Maintains the top terms per category across all raw review lines processed so far.

    Every score depends on the corpus size, so each batch must scan all counters. It writes the
    updated totals, ranks terms from them, and expires versions that no reader can still be using.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: Collection[str],
        k: int = TOP_TERMS,
    ) -> None:
        super().__init__(spark, folder)
        self._stopwords, self._k = stopwords, k
        self.counters = BatchTable(spark, f"{folder}/counter_totals", _COUNTERS_SCHEMA)
        self._rankings = BatchTable(spark, f"{folder}/ranking", _RANKING_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        reviews = parse_json_strict(repartition_small_input(batch))
        docs = prepare_documents(reviews, REPORT, self._stopwords)
        prev_totals = self.counters.read_last(batch_id - 1)
        self.counters.write(
            batch_id, add_counters(prev_totals.unionByName(count_documents(docs)))
        )
        cells = stored_contingency_cells(self.counters.read_last(batch_id))
        self._rankings.write(
            batch_id, top_terms(chi2_scores(cells), ["category"], self._k)
        )
        for table in (self.counters, self._rankings):
            table.keep_last(2)

    def ranking(self) -> DataFrame:
        """Return the latest ranking; ``a`` counts the category's documents containing the term."""
        return self._rankings.read_last()


class WeeklyTopTerms(StreamJob):
    """Maintains the feed's top terms per category and ``written_at`` week.

    Each batch re-ranks only the weeks it affects, regardless of their age.
    """

    _KEYS = ("week_start", "category")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: Collection[str],
        k: int = TOP_TERMS,
    ) -> None:
        super().__init__(spark, folder)
        self._stopwords, self._k = stopwords, k
        self.counters = BatchTable(
            spark,
            f"{folder}/counters",
            f"week_start date, {_COUNTERS_SCHEMA}",
            partial(add_counters, keys=self._KEYS),
            cluster_by="week_start",
        )
        self._rankings = BatchTable(
            spark,
            f"{folder}/ranking",
            f"week_start date, {_RANKING_SCHEMA}",
            newest_batch_of_each_week,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter(col("written_at").isNotNull())
        docs = select_documents(timestamped, REPORT).withColumn(
            "week_start", utc_week("written_at")
        )
        return drop_redeliveries(
            docs.select("message_id", *self._KEYS, "text"), "message_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        docs = tokenize(batch, REPORT, self._stopwords)
        self.counters.write(batch_id, count_documents(docs, self._KEYS))
        affected = self.counters.read(batch_id).filter(build_week_filter(batch))
        self._rankings.write(
            batch_id, rank_terms(affected, within=["week_start"], k=self._k)
        )

    def ranking(self) -> DataFrame:
        """Return the current ranking for every week."""
        return self._rankings.read()
