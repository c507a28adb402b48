"""Document tokenization with caching, so each distinct word is tokenized only once."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from termlens.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    release_memory,
    row_slices,
    text_slices,
    unpack_binary,
)
from termlens.llm.chunk_cache import ChunkCache
from termlens.llm.spelling import CharMapper, supports_char_mapping
from termlens.llm.words import in_byte_range

# The dtype of token ids in the binary values that this package returns.
ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * 2**20
_CACHE_ENTRIES = 600_000
_CACHE_TEXT_BYTES = 12 * 2**20
_TOKENIZER_CALL_BYTES = 2**14

# Every triple of these fragments must encode identically with and without chunking.
_PROBE_FRAGMENTS = (
    "a",
    "The",
    "1",
    "'s",
    ".",
    "é",
    "\u0301",
    " ",
    "\n",
    "\u00a0",
    "\u2003",
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts exactly as a ``tokenizers`` file specifies, and appends ``end_id`` to each.

    Texts are split into chunks where the tokenizer would split them anyway, and a bounded cache
    stores the ids of frequent chunks. Chunking is disabled if a probe text shows that the tokenizer
    merges across chunk boundaries. The vocabulary is serialized with the encoder, so only the
    driver needs the file. Special tokens are not added; one that appears literally in a text is
    encoded as that token unless ``specials_as_text`` is set.

    Rare words miss the cache. Those that ``CharMapper`` supports are passed directly to the
    tokenizer's model.
    """

    def __init__(self, path: str, end_id: int, specials_as_text: bool = False) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.sha256 = hashlib.sha256(self.definition.encode()).hexdigest()
        self.end_id = end_id
        self.specials_as_text = specials_as_text

        # A tokenizer never releases its memory, so build one only in processes that encode.
        config = json.loads(self.definition)
        self.may_spell = supports_char_mapping(config)
        vocabulary = config["model"]["vocab"]
        added_tokens = config.get("added_tokens", ())
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(end_id, *ids, *(token["id"] for token in added_tokens))
        self.dtype = np.dtype("<u2") if max_id < 2**16 else ID_DTYPE

        special_tokens = [token["content"] for token in added_tokens]
        delimiters = set(string.punctuation).difference("'_", *special_tokens)
        self._cuts_before = np.isin(np.arange(256), [ord(char) for char in delimiters])

    @cached_property
    def may_cut(self) -> bool:
        """Whether the probe text encodes to the same ids with and without chunking."""
        probe = pa.array(["".join(map("".join, product(_PROBE_FRAGMENTS, repeat=3)))])
        chunked_ids = unpack_binary(self._tokenize(self._cut(probe)[0]))[0]
        return np.array_equal(chunked_ids, unpack_binary(self._tokenize(probe))[0])

    def __getstate__(self) -> dict:
        transient_attrs = ("_tokenizer", "_speller", "_cache")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in transient_attrs
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of ``self.dtype`` token ids, ending in ``end_id``."""
        ids = self._tokenize_in_chunks(texts) if self.may_cut else self._tokenize(texts)
        return pc.binary_join_element_wise(
            ids, np.array(self.end_id, self.dtype).tobytes(), b""
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Yield batch slices of a few megabytes each, paired with their encoded ``text``."""
        for batch in batches:
            for row_slice in row_slices(unpack_binary(batch["text"])[1], _SLICE_BYTES):
                yield batch[row_slice], self.encode(batch["text"][row_slice])
                release_memory()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer

    @cached_property
    def _speller(self) -> CharMapper:
        return CharMapper(self._tokenizer)

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(_CACHE_ENTRIES, _CACHE_TEXT_BYTES)

    def _tokenize_in_chunks(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = self._cut(texts)
        dict_encoded = pc.dictionary_encode(chunks)
        distinct_ids = self._cache.look_up(dict_encoded.dictionary, self._tokenize_new)
        ids, id_offsets = unpack_binary(distinct_ids.take(dict_encoded.indices))
        return pack_binary(ids, id_offsets[chunk_offsets])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts where whitespace begins and between an ASCII letter and punctuation."""
        data, text_offsets = unpack_binary(texts)
        is_letter = in_byte_range(data | 0x20, "a", "z")
        positions = (
            np.flatnonzero(~is_letter[1:] & (data[1:] < 0x80) & (data[:-1] > 0x20)) + 1
        )
        candidate_bytes = data[positions]
        after_multibyte_space = (data[positions - 1] >= 0x80) & np.isin(
            data[positions - 2], _WIDE_SPACE_BYTES
        )
        is_space_start = (
            (candidate_bytes == ord(" ")) | in_byte_range(candidate_bytes, "\t", "\r")
        ) & ~after_multibyte_space
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = is_space_start | (
            self._cuts_before[candidate_bytes] & is_letter[positions - 1]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, text_offsets
        )

    def _tokenize_new(self, chunks: pa.Array) -> pa.Array:
        if not self.may_spell:
            return self._tokenize(chunks)
        is_plain, words = self._speller.spell(chunks)
        ids = [self._tokenize_spelled(words), self._tokenize(chunks.filter(~is_plain))]
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays(ids).take(indices)

    def _tokenize_spelled(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False)
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pack_binary(np.array(ids, self.dtype), np.array(offsets))

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch in text_slices(texts, _TOKENIZER_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            counts += map(len, encodings)
            ids.append(
                np.array(
                    [id_ for encoding in encodings for id_ in encoding.ids], self.dtype
                )
            )
        return pack_binary(
            np.concatenate(ids), counts_to_offsets(np.array(counts, np.int64))
        )
