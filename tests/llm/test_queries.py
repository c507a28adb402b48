"""Test the corpus queries on sample tables and the pipeline on documents with injected defects."""

from __future__ import annotations

import random
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from termlens.llm import queries, queries_sql
from termlens.sources.local import create_local_dataframe
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

SQL_BY_QUERY = {
    queries.deduplicated_passages: queries_sql.DEDUPLICATED_PASSAGES,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}

# All of this test data is synthetic, including the toxic term.
RNG = random.Random(8)
CLEAN_DOCS = {n: generate_text(RNG, RNG.randint(60, 300)) for n in range(200)}
TOXIC_DOCS = {
    n: " snarfwit ".join(generate_text(RNG, 30) for _ in range(5))
    for n in range(200, 260)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[5],
    301: CLEAN_DOCS[5].upper(),
    302: CLEAN_DOCS[6] + " and more",
}
PASSAGE = generate_text(RNG, 55)
ITEM = generate_text(RNG, 22)
UNIQUE_TEXTS = {n: generate_text(RNG, 150) + f" end{n}" for n in (400, 401, 402)}
SHARED_PASSAGE_DOCS = {n: f"{text}\n{PASSAGE}" for n, text in UNIQUE_TEXTS.items()} | {
    403: PASSAGE
}
CONTAMINATED_DOCS = {
    500: f"{generate_text(RNG, 90)} {ITEM}",
    501: ITEM.replace(" ", " also ", 1),
}
ALL_DOCS = (
    CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS
)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    docs = create_corpus_df(spark, [*ALL_DOCS.items(), *make_edge_case_rows()])
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS] + [
        (9000, None),
        (None, 1),
        (0, 0),
    ]
    vectors = [(n, [1.0, n % 40 / 8], n % 3 or None) for n in range(90)] + [
        (90, [0.0, 0.0], 1)
    ]
    tables = {
        "documents": with_extra_columns(
            docs, "score", "n_removed", "matches", "others"
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, ITEM), (2, None)], "item_id bigint, text string"
        ),
        "embeddings": create_local_dataframe(
            spark, vectors, "vec_id long, embedding array<float>, label int"
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_column_by_id(data_dir, table, column):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "label", "guess", "fold", "least_accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1), 0.94),
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.96),
        (queries.predicted_languages, "documents", "lang", "lang_pred", (3, 1), 0.98),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, table, label, guess, fold, least_accuracy
):
    rows = collect_sorted_rows(
        query(spark, sample_dir).select("doc_id", "held_out", guess)
    )
    ids = read_column_by_id(sample_dir, "documents", "doc_id")
    true_labels = read_column_by_id(sample_dir, table, label)
    held_out = [
        (n, zlib.crc32(str(n).encode()) % fold[0] == fold[1]) for n in sorted(ids)
    ]
    assert [row[:2] for row in rows] == held_out
    correct = [
        value == true_labels[n]
        for n, is_held_out, value in rows
        if is_held_out and n in true_labels
    ]
    assert sum(correct) >= least_accuracy * len(correct)


def test_shard_metadata_covers_every_document(spark, planted_dir):
    shards = queries.shuffled_shards(spark, planted_dir)
    texts = [
        (n, (text or "").encode())
        for n, text in [*ALL_DOCS.items(), *make_edge_case_rows()]
    ]
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "rows", None) for n, text in texts
    ]
    assert_same_rows(shards.drop("shard", "slot"), expected)


@pytest.mark.parametrize("query", [queries.packed_sequences, queries.stored_token_ids])
def test_missing_text_encodes_to_eos_token_only(spark, planted_dir, query):
    rows = (
        query(spark, planted_dir).filter("doc_id IN (9000, 9001)").select("ids_crc32")
    )
    assert collect_sorted_rows(rows) == [(zlib.crc32(b"\x02\0\0\0"),)] * 2


def test_each_stage_removes_only_its_target_defect(
    spark, planted_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "new_work_folder", lambda *_: str(tmp_path))
    packed = corpus_pipeline.run(spark, planted_dir)
    documents = queries.read_corpus_table(spark, planted_dir, "documents")

    expected = dict(ALL_DOCS)
    stage_changes = [
        (TOXIC_DOCS, {}),
        (DUPLICATE_DOCS, {}),
        ([403], UNIQUE_TEXTS),
        (CONTAMINATED_DOCS, {}),
    ]
    for (name, _), (dropped, rewritten) in zip(corpus_pipeline.STAGES, stage_changes):
        expected = {
            n: text for n, text in expected.items() if n not in dropped
        } | rewritten
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == documents.schema
        assert docs.filter("NOT n_chars <=> len(text) OR others != 'others'").isEmpty()
        actual = collect_sorted_rows(
            docs.filter("doc_id BETWEEN 0 AND 999").select("doc_id", "text")
        )
        assert [(n, split_words(text)) for n, text in actual] == [
            (n, split_words(text)) for n, text in sorted(expected.items())
        ]
        assert (
            docs.filter("doc_id >= 9000").count()
            == documents.filter("doc_id >= 9000").count()
        )
    assert collect_sorted_rows(
        packed.filter("start = 0").select("doc_id")
    ) == collect_sorted_rows(docs.select("doc_id"))
    assert packed.filter(col("offset") + col("length") > 4096).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, planted_dir, name, stage):
    assert (
        collect_sorted_rows(stage(spark, create_corpus_df(spark, []), planted_dir))
        == []
    )
