"""Test encoding, packing and the token store against reference tokenization of unsplit texts."""

from __future__ import annotations

import json
import pickle
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from termlens.llm import tokenizing
from termlens.llm.chunk_cache import ChunkCache
from termlens.llm.packing import (
    assemble_sequences,
    minimum_slack_patterns,
    pack_documents,
)
from termlens.llm.token_store import (
    CorruptStoreError,
    read_token_store,
    write_token_store,
)
from termlens.llm.tokenizing import DocumentEncoder, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import (
    assert_same_rows,
    generate_random_texts,
    collect_sorted_rows,
    session_settings,
    measure_shuffle_metric,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = (
    *(
        "a",
        "The",
        "'s",
        "'ll",
        "'",
        "12",
        ".",
        "!!",
        "<|endoftext|>",
        "<|",
        "Σ",
        "İ",
        "é",
        "́",
    ),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "р", "🙂"),
)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(tokenizer_file(BYTE_BPE), end_id=2)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(value: bytes, dtype="<u4") -> list[int]:
    return np.frombuffer(value, dtype).tolist()


def generate_rows(count):
    rng = random.Random(3)
    return [
        (n, generate_text(rng, rng.randint(1, 90)))
        for n in rng.sample(range(5000), count)
    ]


def assert_matches_reference_tokenizer(encoder, path, specials_as_text=False):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    texts = [*generate_random_texts(FRAGMENTS, 4000), *EDGE_CASE_TEXTS[1:]]
    for batch in (texts[:2000], texts[1500:], [""], []):
        reference = (tokenizer.encode(text, add_special_tokens=False) for text in batch)
        expected = [[*encoding.ids, encoder.end_id] for encoding in reference]
        encoded = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        assert [unpack_token_ids(ids, encoder.dtype) for ids in encoded] == expected


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_chunking_and_caching_preserve_token_ids(monkeypatch, name, specials_as_text):
    monkeypatch.setattr(tokenizing, "_CACHE_ENTRIES", 3000)
    encoder = DocumentEncoder(tokenizer_file(name), 2, specials_as_text)
    assert encoder.may_cut
    assert_matches_reference_tokenizer(encoder, tokenizer_file(name), specials_as_text)


def test_chunking_is_disabled_for_boundary_sensitive_tokenizer(tmp_path, encoder):
    definition = json.loads(encoder.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    prefix_space_encoder = DocumentEncoder(str(tmp_path / "spaced.json"), end_id=70_000)
    assert not prefix_space_encoder.may_cut
    assert_matches_reference_tokenizer(
        prefix_space_encoder, str(tmp_path / "spaced.json")
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_rare_alphabetic_words_bypass_tokenizer_pipeline(monkeypatch, name):
    encoder = DocumentEncoder(tokenizer_file(name), 2)
    assert encoder.may_cut
    tokenize, tokenized_chunks = encoder._tokenize, []

    def tokenize_spy(texts):
        tokenized_chunks.extend(texts.to_pylist())
        return tokenize(texts)

    monkeypatch.setattr(encoder, "_tokenize", tokenize_spy)
    encoder.encode(pa.array(["Seldom übliche Слова 42"]))
    assert tokenized_chunks == [" 42"]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_unicode_words_match_reference_token_ids(name):
    letters = [chr(code) for code in range(0x11000) if chr(code).isalpha()]
    words = [f"{a}{b} {a}\n{b}x" for a, b in zip(letters, letters[1:])]
    texts = [" ".join(words[n::50]) for n in range(50)] + [
        "\u1100\u1161\u11a8 \uac00\u11a8 ΟΔΟΣ"
    ]
    encoder = DocumentEncoder(tokenizer_file(name), 2)
    reference = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        texts, add_special_tokens=False
    )
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [unpack_token_ids(ids, encoder.dtype) for ids in encoded] == [
        [*encoding.ids, 2] for encoding in reference
    ]


def test_word_fast_path_is_disabled_when_normalizer_replaces_letter_pairs(
    tmp_path, encoder
):
    definition = json.loads(encoder.definition)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "Th"},
        "content": "Z",
    }
    (tmp_path / "pairs.json").write_text(json.dumps(definition))
    normalizing_encoder = DocumentEncoder(str(tmp_path / "pairs.json"), end_id=2)
    assert normalizing_encoder.may_cut and not normalizing_encoder.may_spell
    assert_matches_reference_tokenizer(
        normalizing_encoder, str(tmp_path / "pairs.json")
    )


@pytest.mark.parametrize(("max_entries", "max_bytes"), [(50, 10**6), (1000, 200)])
def test_cache_is_bounded_and_distinguishes_similar_keys(max_entries, max_bytes):
    cache = ChunkCache(max_entries, max_bytes)
    rng = random.Random(0)
    words = [
        *(f"{n:04}" for n in range(200)),
        *(f"the same {n} at both ends" for n in range(9)),
    ]
    for _ in range(100):
        texts = rng.sample(words, 20)
        values = cache.look_up(
            pa.array(texts), lambda missing: missing.cast(pa.binary())
        )
        assert values.to_pylist() == [text.encode() for text in texts]
        assert 0 < len(cache) <= 50


def test_tokenizer_is_initialized_lazily_after_unpickling(monkeypatch, ids_of):
    with monkeypatch.context() as driver_patch:
        driver_patch.setattr(tokenizing, "Tokenizer", None)
        serialized = pickle.dumps(DocumentEncoder(tokenizer_file(BYTE_BPE), end_id=2))
    (ids,) = pickle.loads(serialized).encode(pa.array(["Two words"])).to_pylist()
    assert unpack_token_ids(ids, "<u2") == ids_of("Two words")


def test_each_packing_pattern_minimizes_slack():
    rng = random.Random(0)
    for _ in range(150):
        remaining = Counter(rng.choices(rng.sample(range(1, 41), 5), k=10))
        for pattern, repeats in minimum_slack_patterns(remaining.copy(), 40):
            *others, longest = sorted(remaining.elements())
            subset_sums = {
                sum(c) for n in range(len(others) + 1) for c in combinations(others, n)
            }
            assert sum(pattern.elements()) == max(
                longest + s for s in subset_sums if longest + s <= 40
            )
            remaining.subtract(
                {length: count * repeats for length, count in pattern.items()}
            )
        assert set(remaining.values()) == {0}


def test_packing_preserves_all_document_tokens(spark, encoder, ids_of):
    rows = generate_rows(400) + make_edge_case_rows()
    docs = with_extra_columns(create_corpus_df(spark, rows), "ids", "length", "offset")
    packed = pack_documents(docs, encoder, capacity=128)
    segments = sorted(
        packed.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    packed_tokens = Counter()
    sequences = defaultdict(list)
    for segment in segments:
        ids = unpack_token_ids(segment.ids)
        assert (segment.offset, segment.length) == (
            len(sequences[segment.sequence_id]),
            len(ids),
        )
        sequences[segment.sequence_id] += ids
        packed_tokens.update(
            (segment.doc_id, segment.doc_tokens, *entry)
            for entry in enumerate(ids, segment.start)
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (id_, len(ids), *entry) for id_, ids in encoded for entry in enumerate(ids)
    )
    assert list(sequences) == list(range(len(sequences)))
    assert packed_tokens.total() > 0.995 * 128 * len(sequences)

    padded = {n: ids + [7] * (128 - len(ids)) for n, ids in sequences.items()}
    assert {
        n: unpack_token_ids(ids)
        for n, ids, _ in collect_sorted_rows(assemble_sequences(packed, 128, 7))
    } == padded
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            pack_documents(docs.repartition(5), encoder, 128)
        ) == collect_sorted_rows(packed)


@pytest.mark.parametrize(("max_slack", "n_sequences"), [(0.02, 66), (1, 128)])
def test_documents_are_split_when_slack_exceeds_limit(
    spark, encoder, max_slack, n_sequences
):
    docs = create_corpus_df(spark, [(doc_id, " a" * 65) for doc_id in range(128)])
    sequence_lengths = (
        pack_documents(docs, encoder, 128, max_slack)
        .groupBy("sequence_id")
        .sum("length")
    )
    assert collect_sorted_rows(sequence_lengths) == [
        (n, 128 * 66 // n_sequences) for n in range(n_sequences)
    ]


def test_packing_does_not_shuffle_token_ids(spark, encoder):
    rng = random.Random(4)
    docs = create_corpus_df(
        spark, [(doc_id, generate_text(rng, 3000)) for doc_id in range(100)]
    )
    ((n_tokens,),) = collect_sorted_rows(
        pack_documents(docs, encoder).agg(F.sum("length"))
    )
    n_bytes = measure_shuffle_metric(lambda: pack_documents(docs, encoder), "dataSize")
    assert 0 < n_bytes < 0.1 * n_tokens * encoder.dtype.itemsize


@pytest.mark.parametrize("n_partitions", [1, 9])
def test_edge_case_packing_is_independent_of_partitioning(spark, encoder, n_partitions):
    docs = create_corpus_df(
        spark, [(None, None), (1, ""), (1, "one two"), (2, "three"), (2, "three")]
    )
    packed = pack_documents(
        docs.repartition(n_partitions, "doc_id"), encoder, capacity=2
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(
        pack_documents(docs, encoder, capacity=2)
    )


def test_packing_and_token_store_handle_empty_input(spark, tmp_path, encoder):
    assert (
        collect_sorted_rows(pack_documents(create_corpus_df(spark, []), encoder)) == []
    )
    write_token_store(create_corpus_df(spark, []), str(tmp_path), encoder)
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == []


@pytest.mark.parametrize("n_plain_rows", [0, 600])
def test_token_store_round_trip_preserves_ids_and_order(
    spark, tmp_path, encoder, ids_of, n_plain_rows
):
    rows = generate_rows(n_plain_rows) + make_edge_case_rows()
    path = str(tmp_path / "a store")
    docs = with_extra_columns(create_corpus_df(spark, rows), "shard", "n_tokens")
    write_token_store(docs, f"file:{path}", encoder, shard_text_bytes=60_000)
    stored = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored],
        [(n, ids_of(text)) for n, text in rows],
    )
    sorted_doc_ids = sorted(n for n, _ in rows if n is not None)
    assert [row.doc_id for row in stored] == [None, None, *sorted_doc_ids]
    assert [row.start for row in stored[1:]] == [
        *accumulate(row.n_tokens for row in stored[:-1])
    ]

    subset = dict(rows[:8:3])
    filtered = read_token_store(spark, path, col("doc_id").isin(*subset)).collect()
    assert {row.doc_id: unpack_token_ids(row.ids) for row in filtered} == {
        n: ids_of(subset[n]) for n in subset
    }


def test_zstd_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path, encoder
):
    def write_and_get_size(name, **options):
        write_token_store(
            create_corpus_df(spark, generate_rows(1500)),
            str(tmp_path / name),
            encoder,
            **options,
        )
        return sum(
            file.stat().st_size for file in (tmp_path / name / "shards").iterdir()
        )

    assert write_and_get_size("with") < 0.8 * write_and_get_size(
        "without", dictionary_bytes=0
    )
    with pytest.raises(FileExistsError):
        write_and_get_size("with")
    # Simulate an orphaned file from a failed write attempt, then a mismatched dictionary.
    (tmp_path / "with" / "shards" / "000000-lost.zst").write_bytes(b"half a frame")
    assert len(read_token_store(spark, str(tmp_path / "with")).collect()) == 1500
    (tmp_path / "with" / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(CorruptStoreError):
        read_token_store(spark, str(tmp_path / "with"))
