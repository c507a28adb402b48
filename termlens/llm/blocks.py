"""Partition a corpus once into blocks of a few megabytes for multi-pass processing.

Between passes, blocks get corpus-wide statistics from shards, each of which owns a hash range.
A block sends each shard one packed row of partial counts for that range and receives one row in
response. The text is therefore shuffled only once, and a hot key costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from termlens.llm.arrays import release_memory
from termlens.llm.dealing import draw_texts
from termlens.operators.partitioning import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20

_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class Blocks:
    """Rows with ``id`` and ``text``, split into ``count`` blocks with an equal number of shards."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int) -> Blocks:
        """Assign rows to blocks of about ``block_bytes``, spreading duplicates like other rows."""
        keyed_df, n_blocks = draw_texts(df, block_bytes)
        block_id = pmod("draw", lit(n_blocks)).cast("int")
        return cls(keyed_df.withColumn("block", block_id).drop("draw"), n_blocks)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block. Row order is deterministic across passes."""
        grouped = self._grouped(self.rows, "block")
        return grouped.applyInArrow(lambda rows: func(_sort_rows(rows)), schema)

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the rows of ``responses`` for each ``block``."""
        # Responses share lineage with the blocks; alias their columns to avoid an ambiguity error.
        responses = responses.toDF(*responses.columns)
        cogrouped = self._grouped(self.rows, "block").cogroup(
            self._grouped(responses, "block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(_sort_rows(left), right), schema
        )

    def ask_shards(
        self, requests: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group ``requests`` by ``shard`` and apply ``func`` to each group."""
        return self._grouped(requests, "shard").applyInArrow(
            lambda rows: func(rows), schema
        )

    def _grouped(self, df: DataFrame, key_col: str) -> GroupedData:
        n_partitions = min(
            self.count, max(get_shuffle_partitions(df), self.count // _BLOCKS_PER_TASK)
        )
        return df.repartitionById(n_partitions, col(key_col)).groupBy(key_col)


def build_shard_messages(
    block: pa.Table, shards: np.ndarray, **payload: pa.Array
) -> pa.Table:
    """Build one message row from ``block`` to each of ``shards``."""
    block_ids = pa.repeat(block["block"][0], len(shards))
    return pa.table({"block": block_ids, "shard": shards.astype(np.int32), **payload})


def _sort_rows(rows: pa.Table) -> pa.Table:
    release_memory()
    return rows.sort_by([("id", "ascending"), ("text", "ascending")])
