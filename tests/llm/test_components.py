"""Tests for connected components against a Python set-merging reference."""

from __future__ import annotations

import random

import pytest

from termlens.llm import components
from termlens.sources.local import create_local_dataframe
from tests.llm.corpora import find_connected_components
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("max_task_links", [20, 10**6])
def test_handles_paths_stars_self_loops_and_null_endpoints(
    spark, monkeypatch, max_task_links
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", max_task_links)
    path = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(1000, 1400)),
        (-1, -2),
        (-2, -1),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, (777, 777), (None, 3), (888, None)], "a bigint, b bigint"
    )
    expected = sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )
    assert collect_sorted_rows(components.connected_components(edges_df)) == expected


def test_final_task_receives_only_contracted_edges_of_small_graph(spark, monkeypatch):
    original_finish = components._finish
    edge_count = spark.sparkContext.accumulator(0)

    def counting_finish(batches):
        batches = list(batches)
        edge_count.add(sum(batch.num_rows for batch in batches))
        return original_finish(batches)

    monkeypatch.setattr(components, "_finish", counting_finish)
    edges = [*((n % 2, n) for n in range(2, 500)), (498, 499)]
    roots = components.connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(roots) == [(n, 0) for n in range(1, 500)]
    assert edge_count.value == 1


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            components.connected_components(
                create_local_dataframe(spark, [], "a long, b long")
            )
        )
        == []
    )
