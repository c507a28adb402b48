"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from termlens.plans.catalog import named_queries
from termlens.sources.local import create_local_dataframe
from termlens.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_rows(path: Path | str, table: str, rows: Iterable[Sequence]) -> None:
    """Write one Parquet file with the schema of ``table``."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to a data directory; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, ()))
    return str(folder)


def generate_random_texts(fragments: Sequence[str], count: int) -> list[str]:
    """Generate short strings by concatenating random fragments."""
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(count)]


def generate_labelled_corpus(n_docs: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate labelled texts with class imbalance, label noise, repeated terms and empty texts."""
    rng = random.Random(seed)
    topics = ("Book", "Tech", "Toys", "Food")
    suffixes = [a + b for a in "abcde" for b in "abcdef"]
    zipf_weights = [1 / rank for rank in range(1, len(suffixes) + 1)]
    corpus = [("Silent", ""), ("Book", "")]
    while len(corpus) < n_docs:
        (topic,) = rng.choices(topics, weights=(8, 4, 2, 1))
        length = rng.randint(2, 12)
        stems = rng.choices(
            (topic, rng.choice(topics), "any"), weights=(5, 1, 4), k=length
        )
        words = map(
            str.__add__, stems, rng.choices(suffixes, weights=zipf_weights, k=length)
        )
        label = topic if rng.random() < 0.95 else rng.choice(topics)
        corpus.append((label, " ".join(words).lower()))
    return corpus


def documents(spark: SparkSession, rows: Iterable[tuple[str, str]]) -> DataFrame:
    """Build tokenized documents from ``(category, "space separated tokens")``, with ids from 1."""
    records = [
        (doc_id, label, text.split()) for doc_id, (label, text) in enumerate(rows, 1)
    ]
    return create_local_dataframe(
        spark, records, "doc_id bigint, category string, tokens array<string>"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC, sorted with nulls first."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def collect_dense_matrix(vectors: DataFrame) -> np.ndarray:
    """Collect the ``features`` column into a dense matrix ordered by ``doc_id``."""
    return np.array(
        [row.features.toArray() for row in vectors.orderBy("doc_id").collect()]
    )


def weighted_f1(pairs: Sequence[tuple]) -> float:
    """Compute the F1 score of ``(label, prediction)`` pairs, weighted by class support."""
    support, predicted = (Counter(values) for values in zip(*pairs))
    correct = Counter(label for label, prediction in pairs if label == prediction)
    return sum(
        n * 2 * correct[c] / (n + predicted[c]) for c, n in support.items()
    ) / len(pairs)


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a named query, or ``None`` if it has none."""
    module = f"{named_queries()[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order: floats to eight decimal places, other values exactly."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_metric(query: Callable[[], DataFrame], metric: str) -> int:
    """Run a query and sum a metric over the shuffles in its checkpoint and result plans."""
    checkpoint = ClassicDataFrame.checkpoint
    with patch.object(
        ClassicDataFrame, "checkpoint", autospec=True, side_effect=checkpoint
    ) as spy:
        result = query()
    result.collect()
    dfs = [result, *(call.args[0] for call in spy.call_args_list)]
    plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
    return sum(
        node.metrics().apply(metric).value()
        for plan in plans
        for node in _iter_shuffles(plan)
    )


def track_fetched_sum_counts(df: DataFrame, monkeypatch) -> list[int]:
    """Patch ``toArrow`` and return a list that records how many sums each training pass fetches."""
    sum_counts, to_arrow = [], type(df).toArrow

    def to_arrow_spy(frame: DataFrame) -> pa.Table:
        table = to_arrow(frame)
        if ("total", "binary") in frame.dtypes:
            sum_counts.append(
                sum(len(np.frombuffer(row)) for row in table["total"].to_pylist())
            )
        return table

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    return sum_counts


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _iter_shuffles(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    for child_idx in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(child_idx))


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-8)
            if isinstance(x, float) and isinstance(y, float)
            else x == y
        )
        for x, y in zip(actual, expected)
    )


def _sort_key(row: Sequence) -> tuple:
    null_safe_keys = [(value is not None, value) for value in row]
    return [
        (True, 0.0) if isinstance(key[1], float) else key for key in null_safe_keys
    ], null_safe_keys
