"""Size limits for data that is broadcast or collected to the driver.

Only model state is ever collected: stopwords, class names, a capped vocabulary and weights. Each
is checked against its limit first.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

# Larger lookup tables fall back to a salted shuffle join.
MAX_BROADCAST_ROWS = 300_000

# When label or term cardinality grows with the corpus, broadcast only this many top keys.
MAX_COMMON_KEYS = 100_000

# 200 MB of weights. Larger models stay in a table and are trained and applied in blocks of classes.
MAX_WEIGHTS = 25_000_000

# Limits on the size of a stopword list and on a model's class and feature names.
MAX_STOPWORDS = 100_000
MAX_CLASSES = 1_000_000
MAX_FEATURES = 1_000_000


class LimitExceeded(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""


def check_size(size: int, limit: int, description: str) -> None:
    """Raise ``LimitExceeded`` if ``size`` exceeds ``limit``."""
    if size > limit:
        raise LimitExceeded(f"more than {limit:,} {description}")


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df``, or raise ``LimitExceeded`` after fetching at most ``limit + 1`` rows."""
    table = df.limit(limit + 1).toArrow()
    check_size(table.num_rows, limit, description)
    return table


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS
