"""An exact Jaccard self-join of documents on their word shingles, using PartEnum signatures.

Identical texts are deduplicated to their smallest id. A count-min sketch of all signatures then
identifies the shared ones; most documents have too many unique signatures to match any other and
are pruned. The remaining documents are compared by their shingles wherever they share a signature.

All functions split words on ASCII whitespace and lowercase A-Z. A document's set contains its
distinct shingles of ``shingle_words`` words as 64-bit hashes; a shorter text is a single shingle.
Null or blank texts have an empty set and no edges, and rows with a null id have no edges either.
Rows with the same id are treated as one document with the union of their edges.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, size, struct, unhex

from termlens.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    row_slices,
    unpack_binary,
    whole,
)
from termlens.llm.blocks import BLOCK_BYTES, Blocks
from termlens.llm.components import connected_components, with_root
from termlens.llm.count_min import MERGED_SCHEMA, SKETCH_SCHEMA, CountMin
from termlens.llm.frames import (
    named,
    row_hash,
    text_or_empty,
    unwrap_struct,
    wrap_in_struct,
)
from termlens.llm.part_enum import Signatures
from termlens.llm.set_links import similar_sets
from termlens.llm.words import spaced_words, window_hashes
from termlens.operators.partitioning import lookup_join
from termlens.storage import checkpoint

_THRESHOLD_PRECISION = 10**6


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    The component id is the smallest id reachable over edges with a similarity of at least
    ``threshold``. Other columns are ignored, and empty input produces empty output.
    """
    sizes, edges = _similarity_join(
        docs, threshold, shingle_words, block_bytes, id_col, text_col, False
    )
    labelled = with_root(
        sizes, connected_components(edges), "id", "component_id", "n_shingles"
    )
    return labelled.withColumnRenamed("id", "doc_id")


def jaccard_edges(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each edge as ``doc_id``, a smaller ``other_id`` and their ``jaccard`` similarity.

    An exact duplicate links only to the smallest id with its text, which has all edges to other
    texts. Near-duplicate groups have quadratically many edges; ``jaccard_components`` avoids
    materializing them.
    """
    _, edges = _similarity_join(
        docs, threshold, shingle_words, block_bytes, id_col, text_col, True
    )
    return edges.selectExpr(
        "greatest(a, b) AS doc_id", "least(a, b) AS other_id", "jaccard"
    ).distinct()


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each component, unchanged.

    Ties on id are broken by row hash. All rows with a null id are kept.
    """
    components = jaccard_components(
        docs, threshold, shingle_words, BLOCK_BYTES, id_col, text_col
    )
    duplicate_ids = checkpoint(
        components.filter("doc_id IS NOT NULL")
        .groupBy(
            col("doc_id").alias("id"), expr("doc_id = component_id").alias("is_first")
        )
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    rows = docs.select(
        named(id_col).alias("id"),
        row_hash(docs).alias("tie"),
        wrap_in_struct(docs.columns).alias("row"),
    )
    deduplicated = lookup_join(
        rows, duplicate_ids.select("id"), ["id"], ["tie"], "left_anti"
    )
    if not (tied_ids := duplicate_ids.filter("is_first").select("id")).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("id").orderBy("tie"))
        ranked = lookup_join(rows, tied_ids, ["id"], ["tie"]).withColumn(
            "place", row_number
        )
        deduplicated = deduplicated.unionByName(
            ranked.filter("place = 1").drop("place")
        )
    return deduplicated.select(*unwrap_struct("row", docs.columns))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text, and the per-text offsets."""
    words = spaced_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingle_hashes = np.zeros(len(hashes), np.uint64)
    shingle_hashes[: max(0, len(hashes) - width + 1)] = window_hashes(hashes, width)
    for length in range(1, width):
        starts = words.offsets[:-1][words.counts == length]
        short_text_hashes = hashes[starts[:, None] + np.arange(length)].ravel()
        shingle_hashes[starts] = window_hashes(short_text_hashes, length)[::length]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = shingle_hashes[concat_ranges(words.offsets[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], counts_to_offsets(is_first)[offsets]


class _SignatureBatch(NamedTuple):
    """A batch of documents with their shingles, plus signatures for the non-duplicates."""

    ids: pa.ChunkedArray
    shingles: np.ndarray
    sizes: np.ndarray
    signatures: Signatures

    def shortlist(self, frequencies: np.ndarray) -> pa.Table:
        """Return one row per document, with shingles and signatures only for match candidates."""
        shared_signatures, offsets = self.signatures.shared_prefixes(frequencies)
        is_candidate = np.diff(offsets) > 0
        candidate_shingles = self.shingles[np.repeat(is_candidate, self.sizes)]
        return pa.table(
            {
                "id": self.ids,
                "n_shingles": self.sizes,
                "elements": pack_binary(
                    candidate_shingles, counts_to_offsets(self.sizes * is_candidate)
                ),
                "signatures": to_list_array(shared_signatures.view(np.int64), offsets),
            }
        )


def _similarity_join(
    docs: DataFrame,
    threshold: float,
    width: int,
    block_bytes: int,
    id_col: str,
    text_col: str,
    all_edges: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id`` and ``n_shingles``, and the edges between ids ``a`` and ``b``."""
    exact_threshold = Fraction(threshold).limit_denominator(_THRESHOLD_PRECISION)
    if not 0 < exact_threshold <= 1 or width < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    rows = docs.select(
        named(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    partitioned = Blocks.deal(rows, block_bytes)
    blocks = Blocks(
        partitioned.rows.withColumn("digest", unhex(md5("text"))), partitioned.count
    )
    duplicates = _copies(blocks.rows)
    count_min = CountMin(blocks.count, width=block_bytes)

    def build_signature_batches(
        block: pa.Table, block_duplicates: pa.Table
    ) -> list[_SignatureBatch]:
        seen = set(_row_keys(block_duplicates))
        batches = []
        for batch in (
            block[span]
            for span in row_slices(unpack_binary(block["text"])[1], SLICE_BYTES)
        ):
            shingles, offsets = shingle_sets(whole(batch["text"]), width)
            sizes = np.diff(offsets)
            is_first = _mark_first_occurrences(batch, seen)
            canonical_sets = shingles[np.repeat(is_first, sizes)], counts_to_offsets(
                sizes * is_first
            )
            batches.append(
                _SignatureBatch(
                    batch["id"],
                    shingles,
                    sizes,
                    Signatures(*canonical_sets, exact_threshold),
                )
            )
        return batches

    def build_sketch(block: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                batch.signatures.keys
                for batch in build_signature_batches(block, block_duplicates)
            ]
        )
        return count_min.sketch(block, keys)

    def select_candidates(block: pa.Table, messages: pa.Table) -> pa.Table:
        is_duplicate = pc.is_null(messages["shard"])
        batches = build_signature_batches(block, messages.filter(is_duplicate))
        keys = [batch.signatures.keys for batch in batches]
        frequencies = count_min.estimates(
            np.concatenate(keys), messages.filter(pc.invert(is_duplicate))
        )
        batch_frequencies = np.split(
            frequencies, np.cumsum([len(batch_keys) for batch_keys in keys])[:-1]
        )
        return pa.concat_tables(
            map(_SignatureBatch.shortlist, batches, batch_frequencies)
        )

    duplicate_keys = duplicates.select("block", "id", "digest")
    sketches = blocks.map_with(duplicate_keys, build_sketch, SKETCH_SCHEMA)
    merged = blocks.ask_shards(sketches, count_min.merge, MERGED_SCHEMA)
    sets = checkpoint(
        blocks.map_with(
            merged.unionByName(duplicate_keys, allowMissingColumns=True),
            select_candidates,
            "id bigint, n_shingles bigint, elements binary, signatures array<bigint>",
        )
    )
    edges = similar_sets(
        sets.filter(size("signatures") > 0), exact_threshold, all_edges
    )
    duplicate_edges = duplicates.filter("id != original").select(
        "id", "original", lit(1.0)
    )
    return sets.select("id", "n_shingles"), edges.union(duplicate_edges)


def _copies(rows: DataFrame) -> DataFrame:
    """Return rows whose text also appears under a smaller id, with the smallest as ``original``.

    A row repeated across blocks counts as a duplicate of itself in every block but the first.
    """
    is_valid = col("id").isNotNull() & col("text").rlike(r"[^\x20\x09-\x0D]")
    digests = checkpoint(rows.filter(is_valid).select("block", "id", "digest"))
    sort_key = struct("id", "block")
    first = col("first")
    groups = digests.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    originals = checkpoint(groups.filter("first < last").drop("last"))
    duplicates = lookup_join(digests, originals, ["digest"], ["id", "block"]).filter(
        sort_key > first
    )
    return checkpoint(
        duplicates.select(*digests.columns, first["id"].alias("original"))
    )


def _mark_first_occurrences(rows: pa.Table, seen: set[tuple]) -> np.ndarray:
    """Flag rows with a non-null id whose key is not yet in ``seen``, updating ``seen`` in place."""
    is_first = np.zeros(len(rows), bool)
    for i, key in enumerate(_row_keys(rows)):
        is_first[i] = key[0] is not None and key not in seen
        seen.add(key)
    return is_first


def _row_keys(rows: pa.Table) -> zip:
    return zip(rows["id"].to_pylist(), rows["digest"].to_pylist())
