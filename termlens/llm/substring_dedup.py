"""Substring deduplication with a count-min sketch as a lossless prefilter.

The first pass adds every sliding window of words to the sketch. The second groups windows by a long
fingerprint, considering only those with an estimated count above one. The sketch never
underestimates, so there are no false negatives. The third removes the confirmed duplicate windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from termlens.llm.arrays import (
    run_length_encode,
    to_list_array,
    counts_to_offsets,
    pack_binary,
    segment_sums,
    hash_to_bucket,
    text_slices,
    unpack_binary,
    whole,
)
from termlens.llm.blocks import BLOCK_BYTES, Blocks, build_shard_messages
from termlens.llm.count_min import MERGED_SCHEMA, SKETCH_SCHEMA, CountMin
from termlens.llm.frames import (
    named,
    columns_except,
    text_or_empty,
    unwrap_struct,
    wrap_in_struct,
)
from termlens.llm.words import Words, spaced_words, window_hashes

_RESULT_COLS = ("n_words", "n_removed", "removed")
_RESULT_SCHEMA = (
    "text binary, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)

# A fingerprint has 96 bits in addition to those that select its shard. ``mark`` is twice the
# window's position in its block, plus 1 if it is duplicated within that block.
_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4"), ("mark", "<u4")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one text, and duplicates are detected on the original input.
    The remaining text keeps its whitespace. Adds ``n_words``, ``n_removed`` and ``removed``, the
    end-exclusive ranges of removed word indices.

    Every row is returned. A null text stays null and has no words, and a text shorter than a
    window is unchanged. Each row is a separate document, even if its id is null or duplicated, so
    duplicate rows have their words removed. Existing columns with the output names are replaced.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    input_cols = columns_except(docs, *_RESULT_COLS)
    passthrough_cols = columns_except(docs, text_col, *_RESULT_COLS)
    rows = docs.select(
        named(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        wrap_in_struct(passthrough_cols)
        .withField("has_text", named(text_col).isNotNull())
        .alias("carried"),
    )
    blocks = Blocks.deal(rows, block_bytes)
    # With one counter per byte of text in each sketch row, the false positive rate is about 2%.
    count_min = CountMin(blocks.count, width=block_bytes, ceiling=2)

    def build_sketch(block: pa.Table) -> pa.Table:
        return count_min.sketch(block, _window_keys(block["text"], window, [0])[0])

    def find_candidates(block: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        keys, check_hashes = _window_keys(block["text"], window, [0, 1])
        positions = np.flatnonzero(count_min.estimates(keys, merged_sketch) > 1)
        return _build_shard_requests(
            block, positions, keys[positions], check_hashes[positions], count_min.shards
        )

    def remove_duplicates(block: pa.Table, confirmed: pa.Table) -> pa.Table:
        positions = np.sort(unpack_binary(confirmed["places"], np.uint32)[0])
        parts = []
        for words in map(spaced_words, text_slices(block["text"])):
            starts = words.window_starts(window)
            in_slice, remaining = np.split(
                positions, [np.searchsorted(positions, len(starts))]
            )
            parts.append(_remove_windows(words, starts[in_slice], window))
            positions = remaining - len(starts)
        return pa.concat_tables(parts).append_column("carried", block["carried"])

    merged_sketch = blocks.ask_shards(
        blocks.map(build_sketch, SKETCH_SCHEMA), count_min.merge, MERGED_SCHEMA
    )
    requests = blocks.map_with(
        merged_sketch,
        find_candidates,
        "block int, shard int, candidates binary, settled binary",
    )
    confirmed = blocks.ask_shards(
        requests, _confirm_duplicates, "block int, places binary"
    )
    result = blocks.map_with(
        confirmed,
        remove_duplicates,
        StructType.fromDDL(_RESULT_SCHEMA).add(rows.schema["carried"]),
    )
    text = when(col("carried.has_text"), col("text").cast("string")).alias(text_col)
    result = result.select(
        *unwrap_struct("carried", passthrough_cols), text, *_RESULT_COLS
    )
    return result.select(*map(named, input_cols), *_RESULT_COLS)


def _window_keys(
    texts: pa.ChunkedArray, window: int, seeds: list[int]
) -> list[np.ndarray]:
    """Return one array of window hashes per seed. A window's position is its array index."""
    parts = []
    for words in map(spaced_words, text_slices(texts)):
        hashes, starts = words.hashes(), words.window_starts(window)
        parts.append([window_hashes(hashes, window, seed)[starts] for seed in seeds])
    return [np.concatenate(keys) for keys in zip(*parts)]


def _build_shard_requests(
    block: pa.Table,
    positions: np.ndarray,
    keys: np.ndarray,
    check_hashes: np.ndarray,
    n_shards: int,
) -> pa.Table:
    """Build requests that send each distinct candidate to its shard once.

    Windows duplicated within the block are already confirmed. Their positions are split evenly
    across the requests and simply passed through to the next pass.
    """
    order = np.argsort(keys)
    positions = positions[order]
    keys = keys[order]
    check_hashes = check_hashes[order]
    run_offsets = _pair_run_offsets(keys, check_hashes)
    run_starts = run_offsets[:-1]
    is_duplicate = np.diff(run_offsets) > 1
    candidates = np.empty(len(run_starts), _CANDIDATE_DTYPE)
    candidates["high"], candidates["low"] = check_hashes[run_starts], keys[
        run_starts
    ].astype(np.uint32)
    candidates["mark"] = 2 * positions[run_starts] + is_duplicate
    shards, shard_offsets = run_length_encode(
        hash_to_bucket(keys[run_starts], n_shards)
    )
    confirmed = positions[np.repeat(is_duplicate, np.diff(run_offsets))].astype(
        np.uint32
    )
    confirmed_offsets = (
        np.arange(len(shard_offsets)) * len(confirmed) // max(1, len(shards))
    )
    return build_shard_messages(
        block,
        shards,
        candidates=pack_binary(candidates, shard_offsets),
        settled=pack_binary(confirmed, confirmed_offsets),
    )


def _confirm_duplicates(requests: pa.Table) -> pa.Table:
    """Group one shard's candidates by fingerprint and return each block's duplicate positions."""
    candidates, offsets = unpack_binary(requests["candidates"], _CANDIDATE_DTYPE)
    order = np.lexsort([candidates["low"], candidates["high"]])
    counts = np.diff(
        _pair_run_offsets(candidates["high"][order], candidates["low"][order])
    )
    is_new_duplicate = np.empty(len(candidates), bool)
    is_new_duplicate[order] = np.repeat(counts > 1, counts)
    is_new_duplicate &= candidates["mark"] % 2 == 0
    new_positions = pack_binary(
        candidates["mark"][is_new_duplicate] // 2,
        counts_to_offsets(is_new_duplicate)[offsets],
    )
    positions = pa.concat_arrays(
        [new_positions, pack_binary(*unpack_binary(requests["settled"]))]
    )
    return pa.table(
        {"block": pa.concat_arrays([whole(requests["block"])] * 2), "places": positions}
    )


def _pair_run_offsets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal ``(first, second)`` pairs."""
    is_boundary = np.ones(len(first) + 1, bool)
    is_boundary[1:-1] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.flatnonzero(is_boundary)


def _remove_windows(words: Words, starts: np.ndarray, window: int) -> pa.Table:
    """Remove windows at the sorted word indices ``starts`` and return ``_RESULT_SCHEMA`` rows."""
    doc_index = np.searchsorted(words.offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(doc_index) > 0)
    span_starts = starts[is_boundary[:-1]]
    span_ends = starts[is_boundary[1:]] + window
    doc_index = doc_index[is_boundary[:-1]]
    span_offsets = np.searchsorted(doc_index, np.arange(len(words.offsets)))

    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    terminators = words.text_offsets[1:] - 1
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], terminators[doc_index]
    )
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[terminators] = False
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - segment_sums(byte_ends - byte_starts, span_offsets, np.int64)
    )

    relative_spans = [
        span_starts - words.offsets[doc_index],
        span_ends - words.offsets[doc_index],
    ]
    return pa.table(
        {
            "text": pack_binary(words.data[keep_mask], counts_to_offsets(sizes)),
            "n_words": words.counts,
            "n_removed": segment_sums(span_ends - span_starts, span_offsets, np.int64),
            "removed": to_list_array(
                pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
                span_offsets,
            ),
        }
    )
