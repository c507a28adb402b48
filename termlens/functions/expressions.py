"""Helpers for building large literals and reusing subexpressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how many times ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or across conditional branches.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def constant(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_string_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated SQL list, hex-encoding any that might need escaping."""
    return ", ".join(
        f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
        for value in values
    )
