"""Top-k selection and row numbering without shuffling an entire group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from termlens.functions.expressions import constant
from termlens.operators.partitioning import salt, get_shuffle_partitions
from termlens.storage import checkpoint

_CANDIDATES_PER_RANK = 32
_IDS_PER_PARTITION = 2**33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_breaker: str,
    k: int,
    rank_col: str,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return each group's top ``k`` rows, ranked from 1 by descending score, then ``tie_breaker``.

    For small ``k``, Spark's window group limit already prunes each partition to ``k`` rows per
    group before the shuffle. Above its threshold, rows are first pruned within progressively fewer
    salt buckets. If ``max_group_rows`` is given, buckets are sized to a few dozen times ``k`` rows.
    """

    def select_top_k(rows: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt_cols).orderBy(
            desc(score_col), tie_breaker
        )
        return rows.withColumn(rank_col, F.row_number().over(window)).filter(
            col(rank_col) <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        n_buckets = get_shuffle_partitions(df)
        if max_group_rows is not None:
            n_buckets = math.ceil(max_group_rows / (_CANDIDATES_PER_RANK * k))
        while n_buckets > 1:
            df = select_top_k(df, salt([tie_breaker], n_buckets))
            n_buckets = math.ceil(n_buckets / _CANDIDATES_PER_RANK)
    return select_top_k(df)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    data_type: str = "int",
) -> DataFrame:
    """Number all rows in the given total order, using a range sort and per-partition offsets."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    sizes = dict(sorted_df.groupBy("_partition").count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = constant(list(accumulate(ordered_sizes, initial=start)), "array<bigint>")
    row_number = offsets[col("_partition")] + col("_place")
    return sorted_df.select(*df.columns, row_number.cast(data_type).alias(output_col))
