"""Accessors for Spark ML vectors that avoid conversion to dense format."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)


@cache
def vector_values(vector_col: str) -> Column:
    """Return the stored values of a vector."""
    return unwrap_udt(vector_col)["values"]


@cache
def vector_indices(vector_col: str) -> Column:
    """Return the indices corresponding to ``vector_values``, in ascending order."""
    dense_indices = transform(vector_values(vector_col), lambda _, index: index)
    return coalesce(unwrap_udt(vector_col)["indices"], dense_indices)


@cache
def nonzero_entries(vector_col: str) -> Column:
    """Return a vector's nonzero entries as an array of ``(feature_idx, weight)``."""
    entries = arrays_zip(
        vector_indices(vector_col).alias("feature_idx"),
        vector_values(vector_col).alias("weight"),
    )
    return F.filter(entries, lambda entry: entry["weight"] != 0)


def top_k_entries(indices: Column, values: Column, k: int) -> Column:
    """Return the ``k`` largest positive values as ``(feature_idx, weight, term_rank)``.

    Ties are broken by ascending index.
    """
    sort_keys = zip_with(
        values,
        indices,
        lambda value, index: struct((-value).alias("key"), index.alias("index")),
    )
    top_k = F.slice(
        sort_array(F.filter(sort_keys, lambda entry: entry["key"] < 0)), 1, k
    )
    return transform(
        top_k,
        lambda entry, position: struct(
            entry["index"].alias("feature_idx"),
            (-entry["key"]).alias("weight"),
            (position + 1).alias("term_rank"),
        ),
    )
