"""Preprocess raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns. Null and empty
texts pass through and are packed as a single EOS token; empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from termlens.llm.decontamination import drop_contaminated
from termlens.llm.frames import named, columns_except, unwrap_struct, wrap_in_struct
from termlens.llm.jaccard_join import drop_near_duplicates
from termlens.llm.packing import pack_documents
from termlens.llm.queries import (
    SEQUENCE_TOKENS,
    packing_encoder,
    read_corpus_table,
    toxicity_model,
)
from termlens.llm.substring_dedup import remove_repeated_passages
from termlens.llm.toxicity import drop_toxic
from termlens.operators.partitioning import repartition_small_input
from termlens.storage import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        repartition_small_input(docs, "doc_id"), toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more, dropping documents that become empty.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    extra_cols = columns_except(docs, "doc_id", "text")
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", wrap_in_struct(extra_cols).alias("others")), 35
    )
    columns = dict(zip(extra_cols, unwrap_struct("others", extra_cols)))
    if "n_chars" in columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
        columns["n_chars"] = n_chars.alias("n_chars")
    filtered = deduped.filter("n_removed = 0 OR n_removed < n_words")
    return filtered.select(*(columns.get(name, named(name)) for name in docs.columns))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return one row per chunk with its token ids, checksum and position."""
    chunks = pack_documents(docs, packing_encoder(), SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared work folder."""
    work_folder = new_work_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_folder}/{name}")
        docs = spark.read.parquet(f"{work_folder}/{name}")
    return docs
