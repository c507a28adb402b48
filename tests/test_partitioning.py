"""Tests that skew handling preserves results and distributes hot keys across tasks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import desc, lit, nullif, spark_partition_id

from termlens import limits
from termlens.functions.statistics import repeatable_sum
from termlens.operators.partitioning import (
    find_largest_keys,
    lookup_join,
    salted_join,
    repartition_small_input,
)
from termlens.operators.ranking import number_rows, top_k_per_group
from termlens.sources.local import create_local_dataframe
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

PLAIN_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 9,000 rows with many tied scores, where half of the rows have key 0."""
    return spark.range(9000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key", "id * 7919 % 101 AS score"
    )


@pytest.mark.parametrize(
    ("k", "bound"), [(3, None), (1500, None), (1500, 9000), (1500, 10**7)]
)
def test_top_k_matches_per_group_sort(skewed, k, bound):
    groups = {}
    for id_, key, score in sorted(
        collect_sorted_rows(skewed), key=lambda row: (-row[2], row[0])
    ):
        groups.setdefault(key, []).append((id_, key, score))
    expected = [
        (*row, n) for rows in groups.values() for n, row in enumerate(rows[:k], 1)
    ]
    assert_same_rows(
        top_k_per_group(skewed, ["key"], "score", "id", k, "rank", bound), expected
    )


def test_top_k_applies_partial_limit_before_final_shuffle(skewed):
    small_k_plan = get_physical_plan(
        top_k_per_group(skewed, ["key"], "score", "id", 75, "rank")
    )
    assert "75, Partial" in small_k_plan.split("Exchange")[-1]
    large_k_plan = get_physical_plan(
        top_k_per_group(skewed, ["key"], "score", "id", 50_000, "rank", 10**9)
    )
    assert large_k_plan.count("Exchange") == 3


def test_rows_are_numbered_across_partitions(spark, skewed):
    with session_settings(spark, PLAIN_SHUFFLE_CONFIG):
        numbered_df = number_rows(skewed, [desc("score"), "id"], "n", start=0)
    assert numbered_df.rdd.getNumPartitions() == 8
    sorted_rows = sorted(collect_sorted_rows(skewed), key=lambda row: (-row[2], row[0]))
    assert_same_rows(numbered_df, [(*row, n) for n, row in enumerate(sorted_rows)])


@pytest.mark.parametrize(("limit", "n_kept"), [(0, 0), (2, 2), (99, 3), (100, 100)])
def test_find_largest_keys_respects_limit_with_ties(spark, limit, n_kept):
    sizes = [9000, 500, 20, *[1] * 97]
    key_sizes_df = create_local_dataframe(
        spark, enumerate(sizes), "key int, size bigint"
    )
    assert collect_sorted_rows(find_largest_keys(key_sizes_df, "size", limit)) == [
        *enumerate(sizes[:n_kept])
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, PLAIN_SHUFFLE_CONFIG):
        joined_df = salted_join(skewed, lookup_df, ["key"], ["id"]).select(
            "key", spark_partition_id()
        )
        partition_ids = [
            partition_id
            for key, partition_id in collect_sorted_rows(joined_df)
            if key == 0
        ]
    assert len(partition_ids) == 4500
    assert max(map(partition_ids.count, set(partition_ids))) < 4500 / 3


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    key_sizes_df = spark.range(50).selectExpr(
        "id AS key", "if(id = 0, 100000, 1000) AS count"
    )
    replicated_df = salted_join(
        skewed.limit(0), lookup_df, ["key"], ["id"], "right", key_sizes=key_sizes_df
    )
    replica_counts = dict(collect_sorted_rows(replicated_df.groupBy("key").count()))
    assert replica_counts.pop(0) > 8
    assert replica_counts == dict.fromkeys(range(1, 50), 1)


def test_salted_join_distributes_null_keys_across_partitions(spark, skewed):
    df = skewed.withColumn("key", nullif("key", lit(0)))
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, PLAIN_SHUFFLE_CONFIG):
        joined_df = salted_join(df, lookup_df, ["key"], ["id"], "left")
        rows = collect_sorted_rows(joined_df.select("value", spark_partition_id()))
    partition_ids = [partition_id for value, partition_id in rows if value is None]
    assert len(partition_ids) == 4500
    assert max(map(partition_ids.count, set(partition_ids))) < 4500 / 3


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_lookup_join_broadcasts_only_within_row_limit(
    spark, skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", broadcast_limit)
    lookup_df = spark.range(30).selectExpr("id % 20 AS key", "id AS value")
    with session_settings(spark, PLAIN_SHUFFLE_CONFIG):
        joined_df = lookup_join(skewed, lookup_df, ["key"], ["id"], "left")
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) != bool(
            broadcast_limit
        )
        assert_same_rows(
            joined_df, collect_sorted_rows(skewed.join(lookup_df, "key", "left"))
        )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_small_input(spark.range(100, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(10**12))
    )


def test_repeatable_sum_ignores_row_order(spark):
    rng = random.Random(3)
    rows = [
        (exponent, rng.uniform(-1, 2) * 10.0**exponent)
        for exponent in (0, 9, 20)
        for _ in range(500)
    ]
    df = create_local_dataframe(spark, rows, "size int, x double")
    sums = [
        collect_sorted_rows(df.repartition(n).groupBy("size").agg(repeatable_sum("x")))
        for n in (1, 7)
    ]
    assert sums[0] == sums[1]
    for exponent, total in sums[0]:
        assert total == pytest.approx(
            math.fsum(x for e, x in rows if e == exponent), rel=1e-13
        )
