"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from termlens import limits
from termlens.llm.arrays import unpack_binary
from termlens.llm.embedding_dedup import embedding_components, quantise
from termlens.sources.local import create_local_dataframe
from tests.llm.corpora import find_connected_components
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_embedding_dedup(rows, threshold):
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector, _ in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2] and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = Counter(row_index for pair in pairs for row_index in pair)
    roots = find_connected_components((rows[a][0], rows[b][0]) for a, b in pairs)
    for row_index, (vec_id, _, _) in enumerate(rows):
        yield vec_id, degrees[row_index], roots.get(vec_id, vec_id), roots.get(
            vec_id, vec_id
        ) == vec_id


@pytest.mark.parametrize(("block_rows", "broadcast_rows"), [(70, 0), (4096, 10_000)])
def test_edges_near_threshold_match_brute_force(
    spark, monkeypatch, block_rows, broadcast_rows
):
    monkeypatch.setattr(limits, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[np.minimum(rng.geometric(0.3, size=600), 39)]
    vectors = centroids + rng.normal(size=(600, 16)) * rng.uniform(
        0.1, 0.25, size=(600, 1)
    )
    rows = [
        (n, (vector * 3 ** (n % 5)).tolist(), n % 7 // 5)
        for n, vector in enumerate(vectors)
    ]
    rows += [(1000 + n, *rows[3][1:]) for n in range(200)] + [rows[599]]
    null_vector_rows = [(2000 + n, None, 0) for n in range(300)]
    result = embedding_components(
        create_local_dataframe(spark, rows + null_vector_rows, SCHEMA), 0.98, block_rows
    )
    assert_same_rows(
        result,
        [
            *reference_embedding_dedup(rows, 0.98),
            *((n, 0, n, True) for n, _, _ in null_vector_rows),
        ],
    )


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1)]
    matching_rows = [(31, [1e200, 2e200], 1), (30, [1e-200, 2e-200], 1)]
    vectors = create_local_dataframe(spark, rows + matching_rows, SCHEMA).selectExpr(
        "*", "1 id", "2 key", "3 kept"
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(embedding_components(vectors), expected)


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            embedding_components(create_local_dataframe(spark, [], SCHEMA))
        )
        == []
    )


def test_quantised_dot_products_stay_within_error_bounds():
    vectors = np.random.default_rng(1).standard_cauchy((500, 24))
    quantised = quantise(pa.array(vectors.tolist()))
    step = quantised.field("step").to_numpy()
    error = quantised.field("error").to_numpy()
    decoded = (
        unpack_binary(quantised.field("codes"), np.int8)[0].reshape(500, 24)
        * step[:, None]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        abs(decoded @ decoded.T - unit_vectors @ unit_vectors.T)
        <= np.outer(1 + error, 1 + error) - 1
    ).all()
    assert error.max() < 0.02
