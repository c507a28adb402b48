"""Size-bounded, deterministic samples of whole texts for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    octet_length,
    xxhash64,
)

from termlens.limits import MAX_BROADCAST_ROWS, collect_bounded
from termlens.llm.frames import ROW_OVERHEAD_BYTES, named
from termlens.operators.partitioning import lookup_join
from termlens.storage import checkpoint

# Oversample by this factor, plus a few extra rows, before truncating to the target size.
_OVERSAMPLING_FACTOR = 1.25
_SPARE_ROWS = 32


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int = 100_000
) -> DataFrame:
    """Join each document's ``text`` to its 0/1 label, downsampling if ``labels`` is large.

    Both classes are sampled at the rate that leaves about ``rows_per_class`` rows in the majority
    class, so the labels can be broadcast without shuffling the corpus. Null labels are ignored,
    and a document with multiple labels gets the maximum.
    """
    label = named(label_col)
    labels = labels.filter(label.isNotNull())
    majority_count = labels.groupBy(label).count().agg(F.max("count")).first()[0] or 1
    sampled = labels.filter(
        _hash_to_unit_interval(xxhash64("doc_id")) <= rows_per_class / majority_count
    )
    lookup = checkpoint(sampled.groupBy("doc_id").agg(F.max(label).alias(label_col)))
    return lookup_join(docs.select("doc_id", "text"), lookup, ["doc_id"], ["text"])


def sample_texts(df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample rows of ``label`` and ``text``, splitting ``max_bytes`` equally across labels.

    A label that fits its budget is kept in full; any other exceeds it by at most one text. Sampling
    uses a hash of the text, so it is reproducible on any cluster. Texts are deduplicated within
    each label. ``label_rows`` is the label's row count before sampling.
    """
    row_bytes = octet_length("text") + ROW_OVERHEAD_BYTES
    totals = df.groupBy("label").agg(
        count("*").alias("label_rows"), F.sum(row_bytes).alias("label_bytes")
    )
    totals = collect_bounded(totals, MAX_BROADCAST_ROWS, "labels to sample")
    bytes_per_label = max_bytes / max(1, totals.num_rows)
    fraction = _OVERSAMPLING_FACTOR * bytes_per_label / col(
        "label_bytes"
    ) + _SPARE_ROWS / col("label_rows")
    oversampled = (
        df.select("label", "text", xxhash64("text").alias("draw"))
        .join(broadcast(df.sparkSession.createDataFrame(totals)), "label")
        .filter(_hash_to_unit_interval(col("draw")) <= fraction)
        .select("label", "text", "draw", "label_rows")
        .distinct()
    )
    preceding_bytes = (
        F.sum(row_bytes).over(Window.partitionBy("label").orderBy("draw", "text"))
        - row_bytes
    )
    sample = oversampled.withColumn("before", preceding_bytes).filter(
        col("before") < bytes_per_label
    )
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return sample.repartition(n_partitions, "draw").select(
        "label", "text", "label_rows"
    )


def weighted_sample(text_counts: DataFrame, max_bytes: int) -> DataFrame:
    """Return a weighted sample of about ``max_bytes``, split equally across ``label`` values.

    ``text_counts`` has one row per distinct text, with ``n_bytes``, ``copies`` and a 64-bit
    sampling hash in ``draw``. Inclusion probability grows with ``copies``, so large duplicate
    groups are always sampled. Adds ``stands_for``, the number of rows each sampled text represents.
    """
    total_bytes = col("copies") * (col("n_bytes") + ROW_OVERHEAD_BYTES)
    totals = text_counts.groupBy("label").agg(
        F.sum("copies").alias("label_rows"), F.sum(total_bytes).alias("label_bytes")
    )
    totals = collect_bounded(totals, MAX_BROADCAST_ROWS, "labels to sample")
    bytes_per_label = max_bytes / max(1, totals.num_rows)
    fraction = greatest(
        bytes_per_label / col("label_bytes"), _SPARE_ROWS / col("label_rows")
    )
    return (
        text_counts.join(
            broadcast(text_counts.sparkSession.createDataFrame(totals)), "label"
        )
        .filter(_hash_to_unit_interval(col("draw")) <= fraction * col("copies"))
        .select(
            *text_counts.columns, greatest("copies", 1 / fraction).alias("stands_for")
        )
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5
