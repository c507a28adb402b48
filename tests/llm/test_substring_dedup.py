"""Test substring deduplication against a brute-force n-gram count in Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from termlens.llm.arrays import mix64
from termlens.llm.count_min import CountMin
from termlens.llm.dealing import draw_texts
from termlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def reference_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {start + n for start in starts for n in range(window)}
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, retained_words, len(words), len(removed), sorted(removed)


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(35, 2**23), (35, 9000), (3, 20_000), (1, 2**20)]
)
def test_dedup_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(1)
    passages = [generate_text(rng, n) for n in (34, 35, 36, 90)]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(0, 40)),
                rng.choice(passages),
                generate_text(rng, n % 3 * 9),
            ]
        )
        for n in range(150)
    ]
    repeated = generate_text(rng, 40)
    rare = generate_text(rng, 35)
    texts += [
        f"{repeated} between {repeated}",
        "echo " * 200,
        rare,
        "x\n" + rare.replace(" ", "\t "),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = collect_sorted_rows(
        remove_repeated_passages(create_corpus_df(spark, rows), window, block_bytes)
    )
    actual = [
        (
            doc_id,
            split_words(text),
            *counts,
            [n for span in spans for n in range(*span.values())],
        )
        for doc_id, text, *counts, spans in result
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, window))


def test_block_is_processed_in_slices(spark, monkeypatch):
    monkeypatch.setattr(
        "termlens.llm.blocks.draw_texts", lambda *args: (draw_texts(*args)[0], 2)
    )
    passage = " ".join(f"shared{n}" for n in range(40))
    rows = [
        (n, " ".join(f"w{n}.{k}" for k in range(9000)) + f" {passage}")
        for n in range(40)
    ]
    result = remove_repeated_passages(create_corpus_df(spark, rows))
    spans = [{"start": 9000, "end": 9040}]
    assert collect_sorted_rows(result) == [
        (n, text.removesuffix(passage), 9040, 40, spans) for n, text in rows
    ]


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [(1, " Top\n\na b c\tend\n"), (2, "a  b c"), (3, None), (4, " a b\nC ")]
    docs = with_extra_columns(create_corpus_df(spark, rows), "carried", "N_WORDS")
    result = remove_repeated_passages(docs, window=3)
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_words", "carried", "`a.b`", "tags")
    ) == [
        (*row, "carried", "a.b", [("k", None)])
        for row in [
            (1, " Top\n\nend\n", 5),
            (2, "", 3),
            (3, None, 0),
            (4, " a b\nC ", 3),
        ]
    ]


def test_text_is_shuffled_once(spark):
    result = remove_repeated_passages(
        create_corpus_df(spark, make_edge_case_rows()), block_bytes=50_000
    )
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan")[0].count("ReusedExchange")
        == 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_corpus_without_full_window_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(create_corpus_df(spark, rows)).select(
                "doc_id", "text"
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    ("width", "most_too_high"), [(50, 1), (20_000, 0.02), (2**24, 0)]
)
def test_merged_sketches_never_underestimate(monkeypatch, width, most_too_high):
    monkeypatch.setattr("termlens.llm.count_min._KEYS_AT_ONCE", 1700)
    rng = np.random.default_rng(0)
    count_min = CountMin(shards=3, width=width)
    keys = [
        mix64(np.append(rng.integers(20_000, size=2000), [7] * 200)) for _ in range(4)
    ]
    blocks = [pa.table({"block": [block_id]}) for block_id in range(4)]
    sketches = pa.concat_tables(map(count_min.sketch, blocks, keys))
    merged = pa.concat_tables(
        count_min.merge(sketches.filter(pc.field("shard") == shard))
        for shard in (2, 0, 1)
    )
    merged_by_block = (
        merged.filter(pc.field("block") == block_id) for block_id in range(4)
    )
    estimates = np.concatenate(list(map(count_min.estimates, keys, merged_by_block)))
    _, inverse, counts = np.unique(
        np.concatenate(keys), return_inverse=True, return_counts=True
    )
    true_counts = np.minimum(counts[inverse], 255)
    assert (estimates >= true_counts).all()
    assert (estimates > true_counts).mean() <= most_too_high
