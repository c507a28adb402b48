"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from termlens.sources.local import create_local_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !!",
    " two\twords\n",
    "İstanbul ΟΔΥΣΣΕΥΣ é no break 漢字 🙂 nul\x00byte",
    "w" * 5000,
)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru ta vo si"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    parts = syllables.split()
    words = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering edge-case and very long texts, duplicate rows, and duplicate, null and negative ids."""
    rng = random.Random(first_id)
    duplicate_row = (first_id - 1, generate_text(rng, 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id - 2, generate_text(rng, 30_000)),
        duplicate_row,
        duplicate_row,
        (first_id - 3, generate_text(rng, 50)),
        (first_id - 3, generate_text(rng, 70)),
        (None, generate_text(rng, 40)),
        (None, None),
        (-(2**62), generate_text(rng, 45)),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, columns named like operator internals, a dotted column and a map column."""
    extra_columns = {
        name: lit(name) for name in (*names, "id", "block", "row", "label", "a.b")
    }
    return docs.withColumns(
        extra_columns | {"tags": create_map(lit("k"), lit(None).cast("int"))}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest id in its component by merging Python sets."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
