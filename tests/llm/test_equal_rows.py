"""Tests that exact duplicate rows are distributed across tasks and that none are lost."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, parse_json, size, to_json

from termlens import limits
from termlens.llm import dealing, jaccard_join
from termlens.llm.addresses import ROW_ADDRESS, checkpoint_with_addresses
from termlens.llm.blocks import Blocks
from termlens.llm.packing import pack_documents
from termlens.llm.queries import packing_encoder
from termlens.llm.sharding import assign_shards
from termlens.llm.substring_dedup import remove_repeated_passages
from termlens.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import create_corpus_df, generate_text, with_extra_columns
from tests.support import assert_same_rows, collect_sorted_rows

RNG = random.Random(11)
UNIQUE_ROWS = [(n, generate_text(RNG, 60)) for n in range(100)]
REPEATED_TEXT = generate_text(RNG, 60)
NEAR_DUPLICATE_ROW = (501, f"{REPEATED_TEXT} more")
ROWS = [
    *UNIQUE_ROWS,
    NEAR_DUPLICATE_ROW,
    *[(500, REPEATED_TEXT)] * 401,
    *[(None, None)] * 300,
]
BLOCK_BYTES = 30_000


@pytest.fixture(autouse=True)
def few_repeats_are_heavy(monkeypatch):
    monkeypatch.setattr(dealing, "MAX_REPEAT_BYTES", 5000)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_shuffle_keys_are_unique_and_independent_of_partitioning(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = create_corpus_df(spark, ROWS)
    keyed_rows, coalesced_rows = (
        collect_sorted_rows(dealing.with_shuffle_key(df, lit(0))[0])
        for df in (docs, docs.coalesce(1))
    )
    assert Counter(row[:2] for row in keyed_rows) == Counter(ROWS)
    assert len({row[2] for row in keyed_rows}) == len(ROWS)
    assert set(keyed_rows) == set(coalesced_rows)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_checkpointed_duplicates_preserve_shuffle_keys_and_addresses(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = create_corpus_df(spark, ROWS)
    checkpointed = checkpoint_with_addresses(docs.repartition(5))
    keyed_docs, _ = dealing.with_shuffle_key(checkpointed, lit(0))
    assert collect_sorted_rows(keyed_docs.drop(ROW_ADDRESS)) == collect_sorted_rows(
        dealing.with_shuffle_key(docs, lit(0))[0]
    )
    assert collect_sorted_rows(keyed_docs.drop("draw")) == collect_sorted_rows(
        checkpointed
    )


def test_blocks_stay_near_target_size(spark):
    blocks = Blocks.deal(
        create_corpus_df(spark, ROWS).toDF("id", "text").fillna(""), BLOCK_BYTES
    )
    sizes = dict(
        collect_sorted_rows(
            blocks.rows.groupBy("block").agg(F.sum(octet_length("text")))
        )
    )
    assert max(sizes.values()) < 1.5 * BLOCK_BYTES


def test_substring_dedup_applies_to_every_duplicate_and_preserves_other_columns(spark):
    docs = with_extra_columns(create_corpus_df(spark, ROWS), "draw", "_copies")
    deduplicated = remove_repeated_passages(docs, block_bytes=BLOCK_BYTES)
    expected = [(n, 60 * (n in (500, 501)), "draw", "_copies", 1) for n, _ in ROWS]
    assert_same_rows(
        deduplicated.select("doc_id", "n_removed", "draw", "_copies", size("tags")),
        expected,
    )


def test_jaccard_join_compares_one_representative_of_duplicate_rows(spark, monkeypatch):
    compared_ids = []
    original_similar_sets = jaccard_join.similar_sets

    def similar_sets_spy(sets, *args):
        compared_ids.extend(collect_sorted_rows(sets.select("id")))
        return original_similar_sets(sets, *args)

    monkeypatch.setattr(jaccard_join, "similar_sets", similar_sets_spy)
    components = jaccard_join.jaccard_components(
        create_corpus_df(spark, ROWS), block_bytes=BLOCK_BYTES
    )
    expected = [(n, 500 if n == 501 else n) for n, _ in ROWS]
    assert_same_rows(components.select("doc_id", "component_id"), expected)
    assert compared_ids.count((500,)) == 1


def test_packs_every_duplicate_without_overlap(spark):
    segments = pack_documents(
        create_corpus_df(spark, ROWS), packing_encoder(), capacity=512
    )
    segment_rows = collect_sorted_rows(
        segments.select("sequence_id", "offset", "length", "doc_id", "start")
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length, *_ in segment_rows:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 512
    assert Counter(n for *_, n, start in segment_rows if start == 0) == Counter(
        n for n, _ in ROWS
    )


def test_token_store_distributes_duplicates_across_shards(spark, tmp_path):
    write_token_store(
        create_corpus_df(spark, ROWS), str(tmp_path), packing_encoder(), BLOCK_BYTES
    )
    stored_docs = read_token_store(spark, str(tmp_path)).select(
        "start", "n_tokens", "doc_id"
    )
    starts, token_counts, ids = zip(*collect_sorted_rows(stored_docs))
    assert starts == tuple(accumulate(token_counts[:-1], initial=0))
    assert list(ids) == sorted(
        (n for n, _ in ROWS), key=lambda n: -1 if n is None else n
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    assert index.filter("doc_id = 500").select("shard").distinct().count() > 2


def test_sharding_assigns_every_duplicate_a_slot(spark):
    assignments = collect_sorted_rows(
        assign_shards(create_corpus_df(spark, ROWS), 7).select("slot", "shard")
    )
    assert assignments == [divmod(pos, 7) for pos in range(len(ROWS))]


def test_sharding_preserves_variant_column(spark):
    docs = create_corpus_df(spark, UNIQUE_ROWS).withColumn(
        "meta", parse_json(lit('{"a":1}'))
    )
    sharded = assign_shards(docs, 7).select("doc_id", to_json("meta"))
    assert collect_sorted_rows(sharded) == [(n, '{"a":1}') for n, _ in UNIQUE_ROWS]
