"""Helpers for tables that are recomputed one week at a time.

Week lists are small enough to collect or broadcast: 10,000 years span about half a million weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from termlens.limits import collect_bounded

_MAX_WEEKS = 530_000


def build_week_filter(batch: DataFrame) -> Column:
    """Build a filter for the weeks in ``batch``, using literals for Parquet predicate pushdown."""
    weeks = collect_bounded(batch.select("week_start").distinct(), _MAX_WEEKS, "weeks")
    return col("week_start").isin(weeks["week_start"].to_pylist())


def newest_batch_of_each_week(rows: DataFrame) -> DataFrame:
    """Merge a batch table by keeping only the rows from the latest batch for each week."""
    latest_batches = rows.groupBy("week_start").agg(F.max("batch").alias("batch"))
    return rows.join(broadcast(latest_batches), ["week_start", "batch"], "left_semi")
