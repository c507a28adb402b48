"""Deduplicate redelivered messages in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def drop_redeliveries(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate by id over the stream's lifetime, assuming rows with the same id are identical.

    Streaming deduplication has no map-side step, so a burst of redeliveries of one message would
    skew a single task. To limit this, each scan task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_col]
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )
