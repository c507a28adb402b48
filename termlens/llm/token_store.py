"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

A store is a directory containing:

- ``shards/*.zst``: one checksummed frame of little-endian ids per document, in id order.
- ``dictionary.zstd``: the dictionary, which lets even short documents compress well.
- ``index/``: Parquet rows with each document's shard, byte range and token range.
- ``manifest.json``: the id dtype, the dictionary and tokenizer hashes, and the list of shards.
  It is written last, so a store without it is incomplete.

This layout allows any document to be read with one seek. The directory must be on a file system
that both Spark and PyArrow can access from every executor.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, octet_length

from termlens.limits import MAX_BROADCAST_ROWS
from termlens.llm.arrays import (
    run_length_encode,
    counts_to_offsets,
    pack_binary,
    row_slices,
    unpack_binary,
)
from termlens.llm.dealing import draw_texts
from termlens.llm.frames import map_texts, named, share, text_or_empty
from termlens.llm.sampling import sample_texts
from termlens.llm.tokenizing import ID_DTYPE, DocumentEncoder
from termlens.sources.local import create_local_dataframe

_INDEX_SCHEMA = (
    "doc_id bigint, shard string, byte_offset bigint, n_bytes bigint, token_offset bigint,"
    " n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_READ_BATCH_IDS = 2**20

# Short texts benefit most from the dictionary, so they get half of the training sample budget.
_SHORT_TEXT_BYTES = 2048

# Training needs a minimum number of documents and a sample several times the dictionary's size.
_MIN_SAMPLE_DOCS = 16
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 8
_MIN_DICTIONARY_BYTES = 1024


class CorruptStoreError(ValueError):
    """Raised when a token store's files do not match its manifest or index."""


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_text_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 110 * 2**10,
    max_sample_bytes: int = 4 * 2**20,
    level: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode all documents into a new store at ``path``, which must not already contain one.

    The dictionary is trained on ``max_sample_bytes`` of text, and is empty if the corpus is too
    small to train on. A null or empty text is encoded as just the end id. Null ids sort first, and
    rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored, and
    empty input gives an empty store. Each task attempt writes its own file, and only files listed
    in the committed index belong to the store, so task failures and retries are safe.
    """
    spark = docs.sparkSession
    filesystem, store_dir = _resolve_filesystem(path)
    if filesystem.get_file_info(f"{store_dir}/index").type != fs.FileType.NotFound:
        raise FileExistsError(f"there is already a token store at {path}")
    texts = docs.select(
        named(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    dictionary = _train_dictionary(
        texts, encoder, dictionary_bytes, max_sample_bytes, level
    )
    filesystem.create_dir(f"{store_dir}/shards")
    shared_encoder = share(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        bytes_written = tokens_written = 0
        with filesystem.open_output_stream(
            f"{store_dir}/shards/{name}", compression=None
        ) as file:
            for batch, encoded in shared_encoder.value.encode_batches(
                chain([first_batch], batches)
            ):
                frames = pa.array(
                    [compressor.compress(ids) for ids in encoded.to_pylist()]
                )
                data, byte_offsets = unpack_binary(frames)
                token_offsets = unpack_binary(encoded, shared_encoder.value.dtype)[1]
                file.write(data)
                yield pa.record_batch(
                    {
                        "doc_id": batch["id"],
                        "shard": pa.repeat(name, len(batch)),
                        "byte_offset": bytes_written + byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "token_offset": tokens_written + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
                bytes_written += byte_offsets[-1]
                tokens_written += token_offsets[-1]

    keyed, n_shards = draw_texts(texts, shard_text_bytes)
    partitioned = keyed.repartitionByRange(
        min(n_shards, MAX_BROADCAST_ROWS), "id", "draw"
    )
    index = partitioned.sortWithinPartitions("id", "draw").mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")

    shard_tokens = sorted(
        _read_index(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "dtype": encoder.dtype.str,
        "end_id": encoder.end_id,
        "tokenizer_sha256": encoder.sha256,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shard_tokens": dict(shard_tokens),
    }
    for name, content in (
        ("dictionary.zstd", dictionary),
        ("manifest.json", json.dumps(manifest, indent=1).encode()),
    ):
        with filesystem.open_output_stream(
            f"{store_dir}/{name}", compression=None
        ) as file:
            file.write(content)


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) from a store.

    ``start`` is the document's global token offset. A ``where`` predicate on ``doc_id`` is pushed
    down to the index, so only the matching documents' bytes are read.
    """
    filesystem, store_dir = _resolve_filesystem(path)
    with filesystem.open_input_file(f"{store_dir}/manifest.json") as file:
        manifest = json.loads(file.read())
    with filesystem.open_input_file(f"{store_dir}/dictionary.zstd") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise CorruptStoreError(
            f"{path} was not written with the dictionary that it holds"
        )
    dtype = np.dtype(manifest["dtype"])
    shard_tokens = manifest["shard_tokens"]

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in chain.from_iterable(map(_group_adjacent_frames, batches)):
            shard, byte_offsets = batch["shard"][0].as_py(), counts_to_offsets(
                batch["n_bytes"].to_numpy()
            )
            with filesystem.open_input_file(f"{store_dir}/shards/{shard}") as file:
                data = file.read_at(byte_offsets[-1], batch["byte_offset"][0].as_py())
            frames = (
                data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
            )
            ids, token_offsets = unpack_binary(
                pa.array(map(decompressor.decompress, frames)), dtype
            )
            if not np.array_equal(np.diff(token_offsets), batch["n_tokens"]):
                raise CorruptStoreError(f"the index does not describe {shard}")
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", pack_binary(ids.astype(ID_DTYPE), token_offsets)
            )

    shard_starts = zip(shard_tokens, accumulate(shard_tokens.values(), initial=0))
    shard_starts = create_local_dataframe(
        spark, shard_starts, "shard string, shard_start bigint"
    )
    return (
        _read_index(spark, path)
        .filter(lit(True) if where is None else where)
        .join(broadcast(shard_starts), "shard")
        .withColumn("start", col("shard_start") + col("token_offset"))
        .mapInArrow(read_frames, _DOCUMENT_SCHEMA)
    )


def _train_dictionary(
    texts: DataFrame,
    encoder: DocumentEncoder,
    size: int,
    max_sample_bytes: int,
    level: int,
) -> bytes:
    encoded = map_texts(texts.sparkSession, encoder.encode, "text", "binary")
    is_short = octet_length("text") <= _SHORT_TEXT_BYTES
    sample = sample_texts(texts.withColumn("label", is_short), max_sample_bytes).select(
        encoded
    )
    encoded_docs = sorted(
        sample.toArrow()[0].to_pylist(), key=lambda ids: hashlib.sha256(ids).digest()
    )
    size = min(size, sum(map(len, encoded_docs)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE)
    if len(encoded_docs) < _MIN_SAMPLE_DOCS or size < _MIN_DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(
        size, encoded_docs, k=64, d=6, level=level
    ).as_bytes()


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of index rows whose frames are contiguous and can be fetched in one read."""
    shard_codes = index["shard"].dictionary_encode().indices.to_numpy()
    gaps = (
        index["byte_offset"].to_numpy()
        - counts_to_offsets(index["n_bytes"].to_numpy())[:-1]
    )
    run_offsets = np.union1d(
        run_length_encode(shard_codes)[1], run_length_encode(gaps)[1]
    )
    for start, end in zip(run_offsets, run_offsets[1:]):
        run = index[start:end]
        for row_slice in row_slices(
            counts_to_offsets(run["n_tokens"].to_numpy()), _READ_BATCH_IDS
        ):
            yield run[row_slice]


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which is not URL-encoded, to a PyArrow file system and path."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(path)
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")
