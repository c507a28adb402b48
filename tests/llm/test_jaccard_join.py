"""Tests for the Jaccard similarity join against brute-force pairwise comparison in Python."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from termlens import limits
from termlens.llm import set_links
from termlens.llm.arrays import counts_to_offsets
from termlens.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_edges,
)
from termlens.llm.part_enum import Signatures
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    split_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_join(rows, threshold_percent, width):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    for (a, first), (b, second) in combinations(shingle_sets, 2):
        intersection_size = len(first & second)
        union_size = len(first) + len(second) - intersection_size
        if (
            a != b
            and intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield max(a, b), min(a, b), intersection_size / union_size


def make_near_duplicate_rows():
    """Build near-duplicates above and below the threshold, a chain of edits, and mostly boilerplate texts."""
    rng = random.Random(2)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"]
        return " ".join(words)

    texts = []
    for n_words, n_copies in ((12, 5), (40, 10), (120, 150), (900, 6)):
        base_text = generate_text(rng, n_words)
        texts.append(base_text)
        texts += [
            apply_random_edits(base_text, rng.randint(1, 2 + n_words // 40))
            for _ in range(n_copies)
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1))
    boilerplate = generate_text(rng, 50)
    texts += [f"{boilerplate} own{n} {generate_text(rng, n)}" for n in range(40)]
    texts += [generate_text(rng, 20 + n) for n in range(40)] + [
        "Two Words",
        "two\nwords",
        "É x",
        "é x",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "width", "cramped"),
    [(90, 3, False), (80, 5, True), (50, 2, False), (100, 3, False)],
)
def test_components_match_brute_force(spark, monkeypatch, percent, width, cramped):
    if cramped:
        monkeypatch.setattr(set_links, "HOME_WEIGHT", 8000)
        monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr("termlens.llm.jaccard_join.SLICE_BYTES", 10_000)
    rows = make_near_duplicate_rows()
    rows += [(1000 + n, rows[0][1]) for n in range(100)]
    rows += [(None, rows[0][1]), (999, ""), (998, ""), *make_edge_case_rows()]
    roots = find_connected_components(
        edge[:2] for edge in reference_jaccard_join(rows, percent, width)
    )
    expected = [
        (doc_id, len(shingles(text, width)), roots.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    result = jaccard_components(
        create_corpus_df(spark, rows), percent / 100, width, block_bytes=60_000
    )
    assert_same_rows(result, expected)


def test_edges_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_links, "HOME_WEIGHT", 15_000)
    rows = make_near_duplicate_rows()
    edges = jaccard_edges(create_corpus_df(spark, [*rows, (5000, rows[7][1])]))
    assert_same_rows(edges, [*reference_jaccard_join(rows, 80, 5), (5000, 7, 1.0)])


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(0), 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = with_extra_columns(create_corpus_df(spark, rows), "component_id", "tie")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text"), rows[2:])


def test_empty_input(spark):
    assert collect_sorted_rows(jaccard_components(create_corpus_df(spark, []))) == []


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)])
def test_sets_at_threshold_share_a_signature(threshold):
    rng, sets = np.random.default_rng(0), []
    for union_size in [*range(1, 300)] * 5:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_different = int(union_size * (1 - threshold))
        n_missing = rng.choice([0, rng.integers(n_different + 1)])
        sets += [
            np.sort(elements[n_missing:]),
            np.sort(elements[: union_size - n_different + n_missing]),
        ]
    signatures = Signatures(
        np.concatenate(sets), counts_to_offsets([len(s) for s in sets]), threshold
    )
    _, inverse_indices, counts = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    overestimates = counts + rng.choice([0, 0, 1, 5], len(counts))
    for frequencies in counts, overestimates:
        keys, offsets = signatures.shared_prefixes(frequencies[inverse_indices])
        prefixes = [set(prefix_keys) for prefix_keys in np.split(keys, offsets[1:-1])]
        assert all(
            first & second for first, second in zip(prefixes[::2], prefixes[1::2])
        )
