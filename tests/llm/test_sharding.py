"""Test that the Feistel shuffle is a deterministic permutation and uses no Python UDFs."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termlens.llm.sharding import assign_shards, feistel_permute, write_shards
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, with_extra_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def test_feistel_permute_is_bijective(spark):
    sizes = (1, 2, 3, 5, 16, 17, 99, 1001, 10_101)
    permuted_dfs = (
        spark.range(0, n, 1, 1).select(lit(n), feistel_permute(col("id"), n, 1))
        for n in sizes
    )
    assert collect_sorted_rows(reduce(DataFrame.union, permuted_dfs)) == [
        (n, k) for n in sizes for k in range(n)
    ]


def test_permutation_is_uniform_and_uncorrelated_across_ids_and_seeds(spark):
    permuted_cols = (
        feistel_permute(col("id"), 10**15, seed).alias(f"seed{seed}") for seed in (1, 2)
    )
    _, first, second = np.array(
        collect_sorted_rows(spark.range(5000).select("id", *permuted_cols))
    ).T
    assert len(set(first)) == 5000 and 0 <= first.min() and first.max() < 10**15
    assert np.histogram(first, bins=10, range=(0, 10**15))[0].min() > 400
    assert abs(np.corrcoef([first[1:], first[:-1], second[1:]])[0, 1:]).max() < 0.05


def test_shard_slots_are_unique_and_independent_of_partitioning(spark, tmp_path):
    rows = [(3 * n, f"text {n % 5}") for n in range(200)] + make_edge_case_rows()
    docs = with_extra_columns(
        create_corpus_df(spark, rows), "shard", "SLOT", "place", "number", "_place"
    )
    sharded = assign_shards(docs, 7)
    assert not any(
        node in get_physical_plan(sharded) for node in ("Python", "Arrow", "Pandas")
    )
    assert_same_rows(
        sharded.select("doc_id", "text", "place"), [(*row, "place") for row in rows]
    )
    assert collect_sorted_rows(sharded.select("slot", "shard")) == [
        divmod(n, 7) for n in range(len(rows))
    ]
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 7)
    ) == collect_sorted_rows(sharded)

    write_shards(sharded.select("doc_id", "shard", "slot"), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=3").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(rows[3::7])))


def test_assign_shards_handles_empty_input(spark):
    assert collect_sorted_rows(assign_shards(create_corpus_df(spark, []), 40)) == []
