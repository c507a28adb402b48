"""Detect benchmark contamination in documents, tolerating a few word-level edits.

Items are indexed by their CGK keys. Item-sized windows of each document are embedded the same way,
and every item that shares a key with a window is verified by exact edit distance. Windows with too
few of the benchmark's word trigrams cannot match any item and are pruned before embedding.

Keys tolerate only a few edits, so long items are indexed as consecutive segments. Any match within
the allowed edit ratio has at least one segment within that ratio too. The full item is then
verified around each matched segment, using the edit limit for its full length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    substring,
    xxhash64,
)

from termlens.llm.arrays import (
    run_length_encode,
    counts_to_segment_ids,
    pack_binary,
    concat_ranges,
    hash_to_bucket,
    unpack_binary,
)
from termlens.llm.cgk import KEYS_PER_WALK, best_alignment, lsh_keys, walks_for_recall
from termlens.llm.frames import map_texts, named
from termlens.llm.words import split_lowercase_words, window_hashes
from termlens.storage import checkpoint

_MATCH_FIELDS = ("edits", "item_id", "start", "end")
_MATCHES_TYPE = (
    "array<struct<edits: bigint, item_id: bigint, start: bigint, end: bigint>>"
)
_KEYED_SEGMENT_SCHEMA = "digest string, item_id bigint, offset bigint, length bigint, words binary, keys binary"

_SEGMENT_WORDS = 80
_NGRAM_SIZE = 3
_PREFILTER_CELLS_PER_NGRAM = 32
_SLICE_BYTES = 4 * 2**20

# Batch size for embedding windows, in 64-bit cells. Computing one key takes several cells.
_MAX_CELLS_PER_BATCH = 2**22
_CELLS_PER_KEY = 8

# Approximate index size per segment (for its keys) and per word.
_SEGMENT_BYTES = 3000
_WORD_BYTES = 24 + _PREFILTER_CELLS_PER_NGRAM


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: up to ``edit_share`` of an item's words may differ, at any length.

    ``recall`` is the target fraction of matches found when they have the maximum number of edits
    at random positions. Exact matches are always found.
    """

    edit_share: float = 0.15
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall < 1):
            raise ValueError("edit_share must be in [0, 0.3] and recall in (0, 1)")

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance for an item of ``n_words`` words."""
        return math.floor(self.edit_share * n_words + 1e-9)


class SegmentIndex:
    """An LSH index of segments with the same word count. A short item is a single segment."""

    def __init__(self, pieces: pa.Table, tolerance: MatchTolerance) -> None:
        self.items = pieces["item"].to_pylist()
        self.offsets = pieces["offset"].to_pylist()
        words = unpack_binary(pieces["words"], np.uint64)[0]
        self.length = len(words) // len(pieces)
        self.edits = tolerance.edits(self.length)

        keys = unpack_binary(pieces["keys"], np.uint64)[0]
        keys_per_segment = len(keys) // len(pieces)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_pieces = (order // keys_per_segment).astype(np.int32)
        self.walks = np.arange(keys_per_segment // KEYS_PER_WALK)

        # An edit changes at most ``gram_words`` n-grams; this size leaves at least one intact.
        self.gram_words = min(_NGRAM_SIZE, self.length // (self.edits + 1))
        ngrams = window_hashes(words, self.gram_words)
        within_segment = (
            np.arange(len(ngrams)) % self.length <= self.length - self.gram_words
        )
        self.grams = np.unique(ngrams[within_segment])
        # A match starts within a few edits of a window with its n-grams; its own edits add drift.
        self.reach = (self.gram_words + 1) * self.edits

    def promising_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return the starts of windows with enough ``hits``, the positions of indexed n-grams."""
        last_ngram = self.length - self.gram_words
        min_hits = last_ngram + 1 - self.edits * self.gram_words
        last_hits = hits[min_hits - 1 :]
        first_hits = hits[: len(last_hits)]
        min_starts = np.maximum(
            last_hits - last_ngram, np.append(0, first_hits + 1)[: len(first_hits)]
        )
        return concat_ranges(min_starts, np.maximum(first_hits - min_starts + 1, 0))

    def sightings(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator:
        """Find runs of the windows at ``starts`` that share keys with a segment. Return each run's
        text index, segment index, and first and last window start within the text.
        """
        segment_idx, start = np.divmod(
            self._candidates(words, offsets, starts), len(words)
        )
        text_idx = np.searchsorted(offsets, start, "right") - 1
        start -= offsets[text_idx]
        is_boundary = np.ones(len(start) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(segment_idx) > 0)
            | (np.diff(text_idx) > 0)
            | (np.diff(start) > self.length)
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return zip(
            text_idx[is_first], segment_idx[is_first], start[is_first], start[is_last]
        )

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return sorted ``segment * len(words) + start`` for segment-window pairs sharing a key."""
        candidates = []
        cells_per_window = self.length + _CELLS_PER_KEY * KEYS_PER_WALK * len(
            self.walks
        )
        for batch in np.array_split(
            starts, 1 + (len(starts) - 1) * cells_per_window // _MAX_CELLS_PER_BATCH
        ):
            positions = batch[:, None] + np.arange(self.length)
            in_text = (
                positions < offsets[np.searchsorted(offsets, batch, "right"), None]
            )
            keys = lsh_keys(words.take(positions, mode="clip") * in_text, self.walks)
            first = np.searchsorted(self.keys, keys.ravel())
            counts = np.searchsorted(self.keys, keys.ravel(), "right") - first
            segments = self.key_pieces[concat_ranges(first, counts)].astype(np.int64)
            candidates.append(
                np.unique(
                    segments * len(words)
                    + batch[counts_to_segment_ids(counts) // keys.shape[1]]
                )
            )
        return np.sort(np.concatenate(candidates))


class BenchmarkIndex:
    """An index of benchmark items of all lengths, with an n-gram prefilter."""

    def __init__(self, pieces: pa.Table, tolerance: MatchTolerance) -> None:
        self.tolerance = tolerance
        pieces = pieces.sort_by([("digest", "ascending"), ("offset", "ascending")])
        is_first = pieces["offset"].to_numpy() == 0
        self.ids = pieces["item_id"].filter(is_first).to_pylist()
        self.words, segment_offsets = unpack_binary(pieces["words"], np.uint64)
        self.bounds = segment_offsets[np.append(is_first, True)]

        pieces = pieces.append_column("item", [np.cumsum(is_first) - 1]).sort_by(
            "length"
        )
        offsets = run_length_encode(pieces["length"].to_numpy())[1]
        self.groups = [
            SegmentIndex(pieces[start:end], tolerance)
            for start, end in zip(offsets, offsets[1:])
        ]
        self.reach = max(group.reach for group in self.groups)
        self.grams = np.unique(np.concatenate([group.grams for group in self.groups]))
        self.sieve = np.zeros(_PREFILTER_CELLS_PER_NGRAM * len(self.grams), bool)
        self.sieve[hash_to_bucket(self.grams, len(self.sieve))] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches in each text."""
        words = split_lowercase_words(texts)
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        partial_matches = defaultdict(list)

        def align(
            pattern: np.ndarray, text_idx: int, first: int, last: int, margin: int
        ) -> tuple:
            start, end = words.offsets[text_idx : text_idx + 2]
            return best_alignment(
                pattern, hashes[start:end], range(first - margin, last + margin + 1)
            )

        for group, starts in self._promising(hashes):
            for text_idx, segment_idx, first, last in group.sightings(
                hashes, words.offsets, starts
            ):
                item_idx = group.items[segment_idx]
                offset = group.offsets[segment_idx]
                item_words = self._words_of(item_idx)
                edits, *span = align(
                    item_words[offset:][: group.length],
                    text_idx,
                    first,
                    last,
                    group.reach,
                )
                if edits > group.edits:
                    continue
                if len(item_words) == group.length:
                    matches[text_idx].append((edits, self.ids[item_idx], *span))
                else:
                    partial_matches[text_idx, item_idx].append(
                        (first - offset, last - offset)
                    )

        n_words = words.counts
        for (text_idx, item_idx), item_starts in partial_matches.items():
            item_words = self._words_of(item_idx)
            max_edits = self.tolerance.edits(len(item_words))
            if n_words[text_idx] < len(item_words) - max_edits:
                continue
            for first, last in _merge_spans(item_starts, len(item_words)):
                edits, *span = align(
                    item_words, text_idx, first, last, self.reach + max_edits
                )
                if edits <= max_edits:
                    matches[text_idx].append((edits, self.ids[item_idx], *span))
        return pa.array(
            matches, pa.list_(pa.struct([(f, pa.int64()) for f in _MATCH_FIELDS]))
        )

    def _words_of(self, item_idx: int) -> np.ndarray:
        return self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]

    def _promising(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[SegmentIndex, np.ndarray]]:
        """Yield each ``SegmentIndex`` that has candidate windows, with their start positions."""
        hits_by_size = {
            n: self._known_grams(hashes, n) for n in {g.gram_words for g in self.groups}
        }
        for group in self.groups:
            positions, ngrams = hits_by_size[group.gram_words]
            starts = group.promising_starts(
                positions[_isin_sorted(group.grams, ngrams)]
            )
            if len(starts):
                yield group, starts

    def _known_grams(
        self, hashes: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = window_hashes(hashes, n_words)
        positions = np.flatnonzero(self.sieve[hash_to_bucket(ngrams, len(self.sieve))])
        positions = positions[_isin_sorted(self.grams, ngrams[positions])]
        return positions, ngrams[positions]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    max_index_bytes: int = 128 * 2**20,
    text_col: str = "text",
) -> DataFrame:
    """Search for ``items`` (``item_id``, ``text``) and add ``matches`` and ``contaminated``.

    Texts are compared as sequences of lowercase words, ignoring punctuation. Each match has its
    ``edits``, ``item_id`` and an end-exclusive range of word positions. Matches are sorted by edit
    distance, and only the closest of an item's overlapping or adjacent matches is reported.

    The corpus is not shuffled. It is scanned once per ``max_index_bytes`` of index; the default
    fits about 25,000 short items. Null texts and texts without words never match, on either side.
    Items with the same words are deduplicated to their smallest id; there is no minimum length.
    All rows are returned, and existing columns with the output names are replaced.
    """
    docs = docs.withColumn("matches", array().cast(_MATCHES_TYPE))
    for i, index in enumerate(_build_indexes(items, tolerance, max_index_bytes)):
        matches = map_texts(
            docs.sparkSession, index.search, text_col, _MATCHES_TYPE, _SLICE_BYTES
        )
        # Checkpoint between searches so that each task holds only one index in memory.
        docs = checkpoint(docs) if i else docs
        docs = docs.withColumn("matches", sort_array(concat("matches", matches)))
    return docs.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    max_index_bytes: int = 128 * 2**20,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    for i, index in enumerate(_build_indexes(items, tolerance, max_index_bytes)):
        matches = map_texts(
            docs.sparkSession, index.search, text_col, _MATCHES_TYPE, _SLICE_BYTES
        )
        docs = (checkpoint(docs) if i else docs).filter(size(matches) == 0)
    return docs


def _build_indexes(
    items: DataFrame, tolerance: MatchTolerance, max_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Compute LSH keys on the cluster and collect whole items into indexes of about ``max_bytes``."""

    def add_lsh_keys(group: pa.Table) -> pa.Table:
        group = group.sort_by("words")
        words = unpack_binary(group["words"], np.uint64)[0].reshape(len(group), -1)
        n_walks = walks_for_recall(
            words, tolerance.edits(words.shape[1]), tolerance.recall
        )
        keys = lsh_keys(words, np.arange(n_walks))
        offsets = keys.shape[1] * np.arange(len(group) + 1)
        return group.append_column("keys", pack_binary(keys.ravel(), offsets))

    words = map_texts(items.sparkSession, _pack_word_hashes, "text", "binary").alias(
        "words"
    )
    distinct_items = checkpoint(
        items.select(named("item_id").cast("bigint").alias("item_id"), words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("length", expr("octet_length(words) div 8"))
        .withColumn("n_pieces", ceil(col("length") / _SEGMENT_WORDS))
        .withColumn("digest", sha2("words", 256))
    ).filter("length > 0")
    item_bytes = _SEGMENT_BYTES * col("n_pieces") + _WORD_BYTES * col("length")
    total_bytes = distinct_items.agg(F.sum(item_bytes)).first()[0] or 0
    n_partitions = math.ceil(total_bytes / max_bytes)
    cores = items.sparkSession.sparkContext.defaultParallelism
    for partition in range(n_partitions):
        keyed_segments = (
            _pieces(
                distinct_items.filter(
                    pmod(xxhash64("words"), lit(n_partitions)) == partition
                )
            )
            .repartition(cores, "length")
            .groupBy("length")
            .applyInArrow(add_lsh_keys, _KEYED_SEGMENT_SCHEMA)
            .toArrow()
        )
        if keyed_segments.num_rows:
            yield BenchmarkIndex(keyed_segments, tolerance)


def _pieces(items: DataFrame) -> DataFrame:
    """Split items into near-equal segments. Ids may repeat, so ``digest`` identifies an item."""
    offset = expr("piece * length div n_pieces")
    length = expr("(piece + 1) * length div n_pieces") - offset
    return items.withColumn("piece", expr("explode(sequence(0, n_pieces - 1))")).select(
        "digest",
        "item_id",
        offset.alias("offset"),
        length.alias("length"),
        substring("words", 8 * offset + 1, 8 * length).alias("words"),
    )


def _merge_spans(
    spans: list[tuple[int, int]], max_gap: int
) -> Iterator[tuple[int, int]]:
    """Merge spans that are at most ``max_gap`` apart."""
    (start, end), *remaining = sorted(spans)
    for next_start, next_end in remaining:
        if next_start - end > max_gap:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


def _pack_word_hashes(texts: pa.Array) -> pa.Array:
    words = split_lowercase_words(texts)
    return pack_binary(words.hashes(), words.offsets)


def _isin_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, queries), mode="clip")
        == queries
    )
