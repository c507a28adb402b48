"""Queries that run each corpus operator with production settings on a data directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from termlens.llm.decontamination import find_contamination
from termlens.llm.embedding_dedup import embedding_components
from termlens.llm.jaccard_join import jaccard_components
from termlens.llm.language_id import fit_language_model, identify_languages
from termlens.llm.packing import pack_documents
from termlens.llm.quality import fit_quality_model, score_quality
from termlens.llm.sampling import labelled_texts
from termlens.llm.sharding import assign_shards
from termlens.llm.substring_dedup import remove_repeated_passages
from termlens.llm.token_store import read_token_store, write_token_store
from termlens.llm.tokenizing import DocumentEncoder, tokenizer_file
from termlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from termlens.operators.partitioning import repartition_small_input
from termlens.sources.tables import table_path
from termlens.storage import new_work_folder

END_ID = 2
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
STORE_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 40

# Storage overhead per row, in addition to its text.
RECORD_HEADER_BYTES = 16

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def packing_encoder() -> DocumentEncoder:
    """Return the encoder used to build training sequences."""
    return DocumentEncoder(tokenizer_file(PACKING_TOKENIZER), END_ID)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    return fit_toxicity_model(
        _read_labelled_texts(spark, data_dir, "toxic", ~_is_held_out(3, 1))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    chunks_df = pack_documents(
        _read_documents(spark, data_dir), packing_encoder(), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans; return each document's word counts and remaining-text digest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    deduplicated_df = remove_repeated_passages(docs, window=35)
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read it back and return per-document metadata."""
    path = new_work_folder(spark, "token-store")
    encoder = DocumentEncoder(tokenizer_file(STORE_TOKENIZER), END_ID)
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    stored_df = read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, match count and closest match."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    closest_match = get("matches", 0)
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_matches"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edits"].alias("edits"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98; return their degrees and components."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with one third held out from training."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "score", "predicted"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by row count (``law`` is ``rows``)."""
    text = coalesce("text", lit(""))
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(metadata_df, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-trigram Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, threshold=0.9, shingle_words=3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using only positive labels and holding out one quarter."""
    is_held_out = _is_held_out(4, 2)
    trusted_df = _read_labelled_texts(
        spark, data_dir, "quality", ~is_held_out & (col("quality") == 1)
    )
    unlabelled_df = read_corpus_table(spark, data_dir, "documents").filter(~is_held_out)
    scored_df = score_quality(
        _read_documents(spark, data_dir), fit_quality_model(trusted_df, unlabelled_df)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one third held out from training."""
    is_held_out = _is_held_out(3, 1)
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_languages(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_small_input(docs, "doc_id").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_labelled_texts(
    spark: SparkSession, data_dir: str, label_col: str, condition: Column
) -> DataFrame:
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(condition)
    return labelled_texts(
        read_corpus_table(spark, data_dir, "documents"), labels_df, label_col
    )
