"""Pack documents into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so packing is planned on a histogram of chunk lengths,
whose size is bounded by the sequence capacity rather than the corpus size. Each chunk's position is
derived from its length and its rank among chunks of that length. Planning does not need the token
ids, so only the positions are shuffled and joined back to the checkpointed chunks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
)

from termlens.llm.addresses import (
    ROW_ADDRESS,
    join_by_address,
    checkpoint_with_addresses,
)
from termlens.llm.arrays import (
    counts_to_segment_ids,
    pack_binary,
    concat_ranges,
    row_slices,
    unpack_binary,
)
from termlens.llm.dealing import rank_in_buckets, with_shuffle_key
from termlens.llm.frames import named, share, text_or_empty
from termlens.llm.tokenizing import ID_DTYPE, DocumentEncoder
from termlens.operators.partitioning import get_shuffle_partitions
from termlens.sources.local import create_local_dataframe
from termlens.storage import checkpoint

_BUCKETS_PER_TASK = 8
_OUTPUT_BATCH_IDS = 2**20
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint"
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, base bigint, stride bigint"


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 4096,
    max_slack: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    zero-based ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian uint32.

    Each document is split into full sequences and one remainder. If the best fit of remainders
    would leave more than ``max_slack`` of a sequence unused, they are concatenated and split again
    at sequence boundaries; ``max_slack=1`` disables this. Null or empty text produces only the EOS
    token. All rows are packed, including those with null or duplicate ids, and other columns are
    ignored. Empty input produces empty output. The result does not depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts_df = docs.select(
        named(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    chunks_df = checkpoint_with_addresses(_split_documents(texts_df, encoder, capacity))
    keyed_df, _ = with_shuffle_key(chunks_df, octet_length("ids"))
    keyed_df = checkpoint(keyed_df.drop("ids"))
    histogram = dict(keyed_df.groupBy("length").count().collect())
    slots_df = create_local_dataframe(
        docs.sparkSession, _plan_slots(histogram, capacity, max_slack), _SLOT_SCHEMA
    )
    slot_rank = "(rank - first_rank)"
    positions_df = (
        _rank_by_length(keyed_df, histogram)
        .join(broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            ROW_ADDRESS,
            f"base + {slot_rank} div copies * stride + {slot_rank} % copies * length AS position",
        )
    )
    return _split_at_sequence_boundaries(
        join_by_address(chunks_df, positions_df), encoder.dtype, capacity
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id``, with padded ``ids`` and chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_DTYPE).tobytes())
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_DTYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)`` pairs that cover a histogram of chunk lengths.

    A pattern is the multiset of lengths in one bin. Each bin starts with the longest remaining
    chunk, and a subset sum over the others fills it as far as possible. A pattern repeats until too
    few chunks remain for one of its lengths, so the number of patterns scales with the number of
    distinct lengths.
    """
    remaining = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], max_sum: int
) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``, preferring long chunks.

    ``reachable`` is a bitset in which bit ``s`` is set if the sum ``s`` is achievable. Copies of a
    length are added in groups of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    candidates = []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        available = min(remaining[length], max_sum // length)
        group_size = 1
        while available:
            copies = min(group_size, available)
            candidates.append((length, copies, reachable))
            reachable |= reachable << length * copies & sum_mask
            available = available - copies
            group_size = 2 * group_size
        if reachable >> max_sum:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, copies, reachable_before in reversed(candidates):
        if not reachable_before >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: float
) -> Iterator[tuple]:
    """Yield ``_SLOT_SCHEMA`` rows mapping each length's rank ranges to global token positions.

    Bins within ``max_slack`` come first, one per sequence. The rest follow without padding.
    """
    bins = []
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        n_tokens = sum(pattern.elements())
        stride = n_tokens if capacity - n_tokens > max_slack * capacity else capacity
        bins.append((stride, pattern, repeats))
    next_rank, position = Counter(), 0
    for stride, pattern, repeats in sorted(bins, key=lambda bin_spec: -bin_spec[0]):
        base = position
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, base, stride
            next_rank[length] += copies * repeats
            base += copies * length
        position += stride * repeats


def _split_documents(
    texts_df: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    broadcast_encoder = share(texts_df.sparkSession, encoder)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs, encoded in broadcast_encoder.value.encode_batches(batches):
            ids, offsets = unpack_binary(encoded, broadcast_encoder.value.dtype)
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = counts_to_segment_ids(n_chunks)
            start = capacity * concat_ranges(0, n_chunks)
            chunk_offsets = np.append(offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": docs["id"].take(doc_idx),
                    "start": start,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": pack_binary(ids, chunk_offsets),
                }
            )

    return texts_df.mapInArrow(tokenize_and_chunk, f"{_PIECE_SCHEMA}, ids binary")


def _rank_by_length(keyed_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign zero-based ranks to the chunks of each length, ordered by shuffle key (``draw``).

    Each length is range-bucketed by shuffle key, with a bucket count proportional to its chunk
    count. The row address breaks ties, so ranks are deterministic across task retries.
    """
    bucket_size = 1 + sum(histogram.values()) // (
        _BUCKETS_PER_TASK * get_shuffle_partitions(keyed_df)
    )
    shifts = [
        (length, 63 - (n // bucket_size).bit_length())
        for length, n in histogram.items()
    ]
    shifts = create_local_dataframe(
        keyed_df.sparkSession, shifts, "length bigint, shift int"
    )
    bucketed_df = (
        keyed_df.join(broadcast(shifts), "length")
        .withColumn("draw", shiftrightunsigned("draw", 1))
        .withColumn("bucket", expr("shiftright(draw, shift)"))
    )
    sort_cols = ("draw", "doc_id", "start", "doc_tokens", ROW_ADDRESS)
    return rank_in_buckets(bucketed_df, "length", "bucket", *sort_cols)


def _split_at_sequence_boundaries(
    positioned_df: DataFrame, dtype: np.dtype, capacity: int
) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting chunks that cross a boundary in two."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(
                unpack_binary(batch["ids"], dtype)[1], _OUTPUT_BATCH_IDS
            ):
                chunks = batch[row_slice]
                ids, offsets = unpack_binary(chunks["ids"], dtype)
                position = chunks["position"].to_numpy()
                remaining_capacity = capacity - position % capacity
                n_parts = 1 + (np.diff(offsets) > remaining_capacity)
                chunk_idx = counts_to_segment_ids(n_parts)
                part_start = concat_ranges(0, n_parts) * remaining_capacity[chunk_idx]
                part_offsets = np.append(offsets[chunk_idx] + part_start, len(ids))
                sequence_id, offset = np.divmod(
                    position[chunk_idx] + part_start, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunks["doc_id"].take(chunk_idx),
                        "start": chunks["start"].to_numpy()[chunk_idx] + part_start,
                        "length": np.diff(part_offsets),
                        "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
                        "sequence_id": sequence_id,
                        "offset": offset,
                        "ids": pack_binary(ids.astype(ID_DTYPE), part_offsets),
                    }
                )

    return positioned_df.mapInArrow(
        split_chunks, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, ids binary"
    )
