"""Deterministic splits, folds and samples based on a hash of each row's key.

Unlike ``randomSplit`` and ``sample``, assignments are stable under repartitioning, task retries
and the addition of other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from termlens.functions.statistics import unit_hash

SEED = 42
SPLIT_WEIGHTS = (0.7, 0.15, 0.15)
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def split_dataset(
    df: DataFrame,
    key: Column,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` (train, validation or test), roughly in proportion to ``weights``."""
    train, validation, _ = (weight / sum(weights) for weight in weights)
    key_hash = unit_hash(key, seed)
    name = (
        when(key_hash < train, TRAIN)
        .when(key_hash < train + validation, VALIDATION)
        .otherwise(TEST)
    )
    return df.withColumn("split_name", name)


def in_split(*names: str) -> Column:
    """Return a predicate matching rows in the named splits."""
    return col("split_name").isin(*names)


def in_training_sample(key: Column, percent: int, seed: int = SEED) -> Column:
    """Match about ``percent``% of the default training split; larger samples contain smaller ones."""
    return unit_hash(key, seed) < SPLIT_WEIGHTS[0] * percent / 100


def assign_fold(key: Column, n_folds: int, seed: int = SEED) -> Column:
    """Return each row's zero-based cross-validation fold."""
    return floor(unit_hash(key, seed) * n_folds).cast("int")


def sample_by_key(
    df: DataFrame, key: Column, fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep each key with probability ``fraction``."""
    return df.filter(unit_hash(key, seed) < fraction)
