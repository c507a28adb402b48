"""Tests for benchmark matching against a reference edit distance, and for CGK index recall."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from termlens.llm.cgk import best_alignment
from termlens.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_contamination,
)
from termlens.sources.local import create_local_dataframe
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string").coalesce(
        1
    )


def substring_edit_distance(item, text):
    """Return the minimum edit distance between ``item`` and any substring of ``text``."""
    prev_row = [0] * (len(text) + 1)
    for n, item_symbol in enumerate(item, 1):
        row = [n]
        for pos, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_symbol != text_symbol),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def words_of(text):
    return re.findall(r"\w+", text.lower())


def test_finds_edited_items_at_target_recall_without_false_positives(spark):
    rng = random.Random(5)
    tolerance = MatchTolerance()
    items = [generate_text(rng, n_words) for n_words in (8, 14, 20, 20, 27, 40, 59, 90)]
    rows, expected = [], set()
    for doc_id in range(1200):
        item_id = doc_id % len(items)
        words = words_of(items[item_id])
        max_edits = tolerance.edits(len(words))
        for _ in range(max_edits + 3 * (doc_id % 5 == 0)):
            pos = rng.randrange(len(words))
            edit_type = rng.randrange(3)
            words[pos : pos + (edit_type > 0)] = [f"x{rng.randrange(999)}"] * (
                edit_type < 2
            )
        text = " ".join(
            [
                generate_text(rng, rng.randint(0, 8)),
                *words,
                generate_text(rng, rng.randint(0, 8)),
            ]
        )
        rows.append((doc_id, text))
        if (
            edits := substring_edit_distance(words_of(items[item_id]), words_of(text))
        ) <= max_edits:
            expected.add((doc_id, item_id, edits))
    result = find_contamination(
        create_corpus_df(spark, rows), benchmark(spark, enumerate(items)), tolerance
    )
    matches = result.selectExpr("doc_id", "inline(matches)").select(
        "doc_id", "item_id", "edits"
    )
    actual = set(collect_sorted_rows(matches))
    assert 950 < len(expected) < len(rows)
    assert actual <= expected
    assert len(actual) >= tolerance.recall * len(expected)


@pytest.mark.parametrize("max_index_bytes", [5000, 2**20])
def test_finds_exact_matches_regardless_of_case_and_position(spark, max_index_bytes):
    rng = random.Random(6)
    first = generate_text(rng, 30)
    second = generate_text(rng, 15)
    filler = generate_text(rng, 20_000)
    items = [
        (7, first),
        (4, first.upper()),
        (None, second),
        (1, None),
        (2, "?!"),
        (3, "Zig zag"),
    ]
    rows = [
        (1, f"{filler} “{first.upper()}”"),
        (2, f"{second}\n{filler} {second}"),
        (3, " ".join(first.split()[:15])),
        (4, " ".join(first.split()[15:])),
        (5, "zig-zag"),
    ]
    docs = with_extra_columns(
        create_corpus_df(spark, rows + make_edge_case_rows()), "matches", "contaminated"
    )
    result = find_contamination(
        docs, benchmark(spark, items), max_index_bytes=max_index_bytes
    )
    assert result.count() == len(rows + make_edge_case_rows())
    assert collect_sorted_rows(
        result.filter("contaminated").selectExpr("doc_id", "inline(matches)")
    ) == [
        (1, 0, 4, 20_000, 20_030),
        (2, 0, None, 0, 15),
        (2, 0, None, 20_015, 20_030),
        (5, 0, 3, 0, 2),
    ]


def test_very_long_item_is_compared_without_truncation(spark):
    words = generate_text(random.Random(9), 20_000).split()
    texts = [words[:700] + words[703:], words[:-20] + ["changed"] * 20]
    docs = create_corpus_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    result = find_contamination(docs, benchmark(spark, [(5, " ".join(words))]))
    assert collect_sorted_rows(result.selectExpr("doc_id", "inline(matches)")) == [
        (0, 3, 5, 0, 19_997),
        (1, 20, 5, 0, 19_980),
    ]


def test_edit_tolerance_scales_with_item_length(spark):
    # The items and their corrupted copies are synthetic test data.
    rng = random.Random(10)
    items = [generate_text(rng, n_words) for n_words in (87, 200, 333, 500)]
    rows, expected = [], []
    for item_id, item in enumerate(map(words_of, items)):
        max_edits = 15 * len(item) // 100
        for n in (13, max_edits, max_edits + 1):
            edited = list(item)
            for pos in sorted(rng.sample(range(len(item)), n), reverse=True):
                edit_type = rng.randrange(3)
                edited[pos : pos + (edit_type > 0)] = ["changed"] * (edit_type < 2)
            with_insertions = item[:40] + ["added"] * n + item[40:]
            with_context = ["before"] * 30 + edited + ["after"] * 30
            for words in (
                item[:-n],
                item[n:],
                item[:40] + item[40 + n :],
                with_insertions,
                with_context,
            ):
                if (edits := substring_edit_distance(item, words)) <= max_edits:
                    expected.append((len(rows), item_id, edits))
                rows.append((len(rows), " ".join(words)))
    result = find_contamination(
        create_corpus_df(spark, rows), benchmark(spark, enumerate(items))
    )
    matches = result.selectExpr("doc_id", "inline(matches)").select(
        "doc_id", "item_id", "edits"
    )
    assert 40 <= len(expected) < len(rows)
    assert collect_sorted_rows(matches) == expected


@pytest.mark.parametrize("max_index_bytes", [20_000, 2**20])
def test_long_items_with_same_id_and_prefix_match_once_per_occurrence(
    spark, max_index_bytes
):
    rng = random.Random(11)
    prefix = generate_text(rng, 80)
    filler = generate_text(rng, 300)
    first, second = (f"{prefix} {generate_text(rng, 160)}" for _ in range(2))
    docs = create_corpus_df(
        spark, enumerate([f"{first} {filler} {first}", second, f"{prefix} {filler}"])
    )
    items = benchmark(spark, [(None, first), (None, second)])
    result = find_contamination(docs, items, max_index_bytes=max_index_bytes)
    assert collect_sorted_rows(result.selectExpr("doc_id", "inline(matches)")) == [
        (0, 0, None, 0, 240),
        (0, 0, None, 540, 780),
        (1, 0, None, 0, 240),
    ]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    item = generate_text(random.Random(7), 25)
    docs = with_extra_columns(
        create_corpus_df(spark, [(1, f"See: {item}"), *make_edge_case_rows()]),
        "matches",
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_docs.dtypes == docs.dtypes
    assert "Exchange" not in get_physical_plan(clean_docs)
    assert_same_rows(clean_docs.select("doc_id", "text"), make_edge_case_rows())


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_contamination(create_corpus_df(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, "a b", [], False)]
    assert (
        collect_sorted_rows(
            find_contamination(
                create_corpus_df(spark, []), benchmark(spark, [(1, "a b")])
            )
        )
        == []
    )


def test_best_alignment_minimises_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, text = (
            rng.integers(1, 4, size=rng.integers(1, limit)) for limit in (9, 20)
        )
        edits, start, end = best_alignment(item, text, range(-len(item), len(text) + 1))
        assert (
            edits
            == substring_edit_distance(item, text)
            == substring_edit_distance(item, text[start:end])
        )
