"""Catalog for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termlens.plans import (
    evaluation,
    features,
    ingest,
    live,
    reports,
    scoring,
    steps,
    terms,
    text,
    training,
)

_MODULES = (
    reports,
    ingest,
    text,
    steps,
    terms,
    features,
    training,
    scoring,
    evaluation,
    live,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
